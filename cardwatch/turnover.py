"""Daily card turnover by city and kind of operation, kept up to date as files arrive.

The mart is partitioned by day. After each load only days of which it does not count all facts are computed
again, from those days' facts. So late rows change earlier days, a file loaded twice changes nothing, and a
run that died between the facts and the mart is made good when its files are loaded again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.plans.nightly import TableFeeds, load_transactions, merge_terminals, new_warehouse, stage_terminals, stage_transactions
from cardwatch.plans.warehouse import Warehouse, run_concurrently
from cardwatch.sources.tables import InputTables


def turnover(facts: DataFrame, terminals: DataFrame) -> DataFrame:
    """Transactions, rejects and money moved per day, city and kind of operation.

    ``terminals`` is the terminal history: the city is that of the transaction's day, or null. Spelling in
    other cases or with outer spaces makes no group of its own. Facts are summed by terminal before they
    meet the history, so a busy terminal is a few rows of the join.
    """
    result = F.col("oper_result")
    by_terminal = facts.groupBy("trans_day", "terminal", F.upper("oper_type").alias("oper_type")).agg(
        F.count("*").alias("transactions"), F.count_if(result == "REJECT").alias("rejected"),
        F.sum(F.when(result == "SUCCESS", F.col("amt"))).alias("amount"))
    versions = terminals.select("terminal_id", "terminal_city", "effective_from", "effective_to")
    held = ((F.col("terminal") == F.col("terminal_id")) & (F.col("effective_from") <= F.col("trans_day"))
            & (F.col("trans_day") < F.col("effective_to")))
    return by_terminal.join(versions, held, "left").groupBy(
        F.col("trans_day").alias("day"), F.upper(F.trim("terminal_city")).alias("city"), "oper_type").agg(
        F.sum("transactions").alias("transactions"), F.sum("rejected").alias("rejected"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount"))


def _among(day: str, days: list) -> Column:
    known = F.col(day).isin([d for d in days if d is not None])
    return known | F.col(day).isNull() if None in days else known


def refresh_turnover(wh: Warehouse, business_date: _dt.date) -> list:
    """Bring the mart up to date after the files of one date are loaded; returns the days computed again.

    These are the days of the last staged batch that lack transactions, and days from ``business_date`` on
    that had facts before, as its terminal file may have moved their terminals. Only these few dates reach the driver.
    """
    facts, mart = wh.read("fact_transactions"), wh.read("mart_turnover")
    staged = [r[0] for r in wh.read("batch_transactions").select(F.to_date("transaction_date")).distinct().collect()]
    early = (F.col("trans_day") >= F.lit(business_date)) & (F.col("file_date") < F.lit(business_date))
    held = facts.where(_among("trans_day", staged) | (F.col("trans_day") >= F.lit(business_date))).groupBy("trans_day").agg(
        F.count("*").alias("n"), F.count_if(early).alias("early"))
    counted = mart.groupBy("day").agg(F.sum("transactions").alias("counted"))
    stale = [r[0] for r in held.join(counted, F.col("trans_day").eqNullSafe(F.col("day")), "left").where(
        (F.col("early") > 0) | ~F.col("n").eqNullSafe(F.col("counted"))).select("trans_day").collect()]
    if stale:
        wh.replace_partitions("mart_turnover", turnover(facts.where(_among("trans_day", stale)), wh.read("dim_terminals")))
    return stale


def load_turnover(wh: Warehouse, feeds: TableFeeds) -> None:
    """Load transaction and terminal files date by date, with the mart up to date after each date."""
    wh.create("fact_transactions", "dim_terminals", "mart_turnover", "batch_transactions")
    files: dict[_dt.date, list] = {}
    for row in feeds.manifest().collect():
        files.setdefault(row["business_date"], []).append((row["feed"], row["file_name"]))
    loads = {config.FEED_TRANSACTIONS: lambda rows: load_transactions(wh, stage_transactions(wh, rows)),
             config.FEED_TERMINALS: lambda rows: merge_terminals(wh, stage_terminals(wh, rows))}
    for business_date in sorted(files):
        run_concurrently([lambda feed=feed, name=name: loads[feed](feeds.rows(feed, [name])) for feed, name in files[business_date]])
        refresh_turnover(wh, business_date)


def turnover_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily card turnover by city and kind of operation, after loading every file in order of their dates."""
    t, wh = InputTables(spark, folder), new_warehouse(spark)
    load_turnover(wh, TableFeeds({config.FEED_TRANSACTIONS: t.txn_feed, config.FEED_TERMINALS: t.terminal_feed}))
    return wh.read("mart_turnover").select(*wh.columns("mart_turnover"))
