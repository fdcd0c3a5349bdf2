"""The nightly job: bank extracts into history, dated feed files into the warehouse, fraud into the report.

One run:

1. creates the warehouse tables that are missing;
2. merges the bank's current client, account and card tables into their history
   dimensions (all three or none) and builds the card-owner lookup once;
3. lists the feed files not yet in the ledger, stages and validates them (replacing
   the previous batch), merges terminals into history, appends new blacklist and
   transaction facts, stores the feed watermarks and records the files in the ledger;
4. runs the four rules for every new business date and appends the report rows not
   yet reported.

Every step is a no-op when replayed, and watermarks and ledger are written after the
loads, so a run that dies is simply run again.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions import date_from_name, fail, too_long
from cardwatch.operators.history import insert_if_absent, merge_extracts
from cardwatch.operators.owners import known_card_keys, owners_from_dimensions
from cardwatch.operators.prepare import file_date, typed_rows, validated_transactions
from cardwatch.plans import backlog
from cardwatch.plans.warehouse import Warehouse, add_missing_watermarks, advance_watermark, run_concurrently
from cardwatch.session import shared_dir, small_table

BANK_SPECS = (config.ACCOUNTS, config.CARDS, config.CLIENTS)


# ---------------------------------------------------------------- feeds

class TableFeeds:
    """Feed rows held as tables: the rows read from each file, with its name in ``source_file``.

    ``feeds`` maps a feed name (transactions, terminals, blacklist) to its rows.
    """

    def __init__(self, feeds: dict, name_col: str = "source_file"):
        self.feeds = feeds
        self.name_col = name_col

    def manifest(self) -> DataFrame:
        """One row per file: file_name, feed, business_date."""
        out = None
        for feed, df in self.feeds.items():
            part = df.select(F.col(self.name_col).alias("file_name")).distinct().select(
                "file_name", F.lit(feed).alias("feed"),
                date_from_name(F.col("file_name")).alias("business_date"))
            out = part if out is None else out.unionByName(part)
        return out

    def rows(self, feed: str, file_names: list) -> DataFrame:
        df = self.feeds[feed]
        return df.where(F.col(self.name_col).isin(file_names))


def pending_files(feeds, ledger: DataFrame) -> list:
    """Files not yet in the ledger, as (business_date, feed, file_name), oldest first.

    Two different files for one feed and date stop the run. Only the file list
    reaches the driver.
    """
    todo = feeds.manifest().join(ledger.select("file_name"), "file_name", "left_anti")
    rows = todo.orderBy("business_date", "feed", "file_name").collect()
    seen = {}
    for r in rows:
        k = (r["business_date"], r["feed"])
        if k in seen and seen[k] != r["file_name"]:
            raise ValueError(f"two files for feed {r['feed']} on {r['business_date']}")
        seen[k] = r["file_name"]
    return [(d, f, n) for (d, f), n in seen.items()]


# ---------------------------------------------------------------- bank dimensions

def load_bank_dimensions(wh: Warehouse, bank: dict, day_col: str | None = None) -> None:
    """Stage and merge the bank's clients, accounts and cards into their history dimensions.

    ``bank`` maps 'clients', 'accounts', 'cards' to the source tables as they stand now, or, with
    ``day_col``, to any number of extracts told apart by that column. All three merges are computed
    and written to pending folders first; the new versions are published only when all three succeeded.
    """
    merged = {}
    for spec in BANK_SPECS:
        table = bank[spec.name].withColumn("_day", F.col(day_col) if day_col else F.lit(config.UNKNOWN_START))
        merged[f"dim_{spec.name}"] = merge_extracts(wh.read(f"dim_{spec.name}"), stage(wh, f"stg_{spec.name}", table, "_day"), spec, "_day")
    wh.replace_all(merged)


def owner_lookup(wh: Warehouse) -> DataFrame:
    """Card owners from the current dimensions, written once per run and read back."""
    owners = owners_from_dimensions(wh.read("dim_cards"), wh.read("dim_accounts"),
                                    wh.read("dim_clients"))
    return wh.replace("lk_owners", owners)


# ---------------------------------------------------------------- loads

def stage(wh: Warehouse, name: str, batch: DataFrame, *more: str) -> DataFrame:
    """Make ``batch`` the session's staging table ``name``, replacing the previous batch.

    These staging tables are session views: the landed files are the durable copy, and their
    consumers read a batch once, so writing it out would only add a pass.
    """
    view = f"{name}_{wh.token}"
    batch.select(*wh.columns(name), *more).createOrReplaceTempView(view)
    return wh.spark.table(view)


def stage_transactions(wh: Warehouse, rows: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Validate transaction rows of any number of files and write them as the staged batch.

    The load looks at a batch twice, for its ids and for its rows, so it is computed once and stored.
    """
    return wh.replace("batch_transactions", validated_transactions(rows, name_col))


def stage_blacklist(wh: Warehouse, rows: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Validate blacklist rows (no NULLs, passport within its limit) and stage them with their file dates."""
    limit = config.BLACKLIST_LIMITS["passport"]
    checked = rows.select(
        F.when(F.col("date").isNull(), fail("blacklist entry without a date")).otherwise(F.col("date"))
        .alias("date"),
        F.when(F.col("passport").isNull(), fail("blacklist entry without a passport"))
        .when(too_long("passport", limit), fail("passport over its length limit"))
        .otherwise(F.col("passport")).alias("passport"), file_date(name_col).alias("file_date"))
    return stage(wh, "stg_blacklist", checked, "file_date")


def stage_terminals(wh: Warehouse, rows: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Stage terminal files with the business date taken from each file's name."""
    return stage(wh, "stg_terminals", typed_rows(rows, wh.schemas["stg_terminals"], name_col))


def load_transactions(wh: Warehouse, staged: DataFrame) -> None:
    """Append staged transactions that are not already facts; a changed fact stops the load.

    New facts record the date of the file that first brought them. An equal fact lies on the same day, so
    of the facts of other days only the ids are read.
    """
    mapping = config.TRANSACTION_MAPPING
    batch = staged.select(*[F.col(s).alias(d) for s, d in mapping.items()], "file_date")
    days = [r[0] for r in staged.select(F.to_date("transaction_date")).distinct().collect()]
    near = F.when(F.col("trans_day").isNull(), None in days).otherwise(F.col("trans_day").isin([d for d in days if d is not None]))
    new = insert_if_absent(wh.read("fact_transactions"), batch, "trans_id", list(mapping.values()), ("file_date",), near)
    wh.append("fact_transactions", new.withColumn("trans_day", F.to_date("trans_date")))


def load_blacklist(wh: Warehouse, staged: DataFrame) -> None:
    """Append staged blacklist entries that are not already facts, with the date of their first file."""
    batch = staged.groupBy(F.col("passport").alias("passport_num"), F.col("date").alias("entry_dt")).agg(
        F.min("file_date").alias("file_date"))
    held = wh.read("fact_blacklist").select("passport_num", "entry_dt")
    wh.append("fact_blacklist", batch.join(held, ["passport_num", "entry_dt"], "left_anti"))


def load_terminal_cities(wh: Warehouse, staged: DataFrame) -> None:
    """Keep the city each file gives its terminals, missing ones too, which the history passes over."""
    batch = staged.where(F.col("terminal_id").isNotNull()).select(
        "terminal_id", "terminal_city", F.col("date").alias("file_date")).distinct()
    held = wh.read("fact_terminal_cities").select("terminal_id", "file_date")
    wh.append("fact_terminal_cities", batch.join(held, ["terminal_id", "file_date"], "left_anti"))


def merge_terminals(wh: Warehouse, staged: DataFrame) -> None:
    """Merge staged terminal files into the terminal history; what is older than a terminal's version is passed over."""
    wh.replace("dim_terminals", merge_extracts(wh.read("dim_terminals"), staged, config.TERMINALS, "date", skip_older=True))


def fact_rows_as_feed(facts: DataFrame) -> DataFrame:
    """Transaction facts under the feed's column names, as the rules expect them."""
    return facts.select(*[F.col(d).alias(s) for s, d in config.TRANSACTION_MAPPING.items()])


def load_files(wh: Warehouse, feeds, files: list, run_no: int) -> None:
    """Stage and load all given files, (business_date, feed, file_name), then store watermarks and ledger rows.

    However many dates are pending, each feed is read, shuffled and written once: facts carry the date
    of their file, and the terminal history folds its files in order of their dates. The feeds write
    different tables, so they load concurrently.
    """
    if not files:
        return
    names = {feed: [name for _, f, name in files if f == feed] for feed in config.FEED_ORDER}
    steps = []
    if names[config.FEED_TRANSACTIONS]:
        steps.append(lambda: load_transactions(wh, stage_transactions(wh, feeds.rows(config.FEED_TRANSACTIONS, names[config.FEED_TRANSACTIONS]))))
    if names[config.FEED_BLACKLIST]:
        steps.append(lambda: load_blacklist(wh, stage_blacklist(wh, feeds.rows(config.FEED_BLACKLIST, names[config.FEED_BLACKLIST]))))
    if names[config.FEED_TERMINALS]:
        terminals = stage_terminals(wh, feeds.rows(config.FEED_TERMINALS, names[config.FEED_TERMINALS]))
        steps += [lambda: load_terminal_cities(wh, terminals), lambda: merge_terminals(wh, terminals)]
    run_concurrently(steps)

    meta = wh.read("meta_watermarks")
    for feed in config.FEED_ORDER:
        if names[feed]:
            meta = advance_watermark(meta, feed, max(day for day, f, _ in files if f == feed))
    ledger = small_table(wh.spark, [(name, feed, day, run_no) for day, feed, name in files], wh.schemas["meta_ledger"])
    new_files = ledger.join(wh.read("meta_ledger").select("file_name"), "file_name", "left_anti")
    run_concurrently([lambda: wh.replace("meta_watermarks", meta), lambda: wh.append("meta_ledger", new_files)])


def current_card_keys(wh: Warehouse) -> DataFrame:
    """Trimmed numbers of the cards currently known to the bank."""
    cards = wh.read("dim_cards").where(~F.col("deleted_flg")).select(F.col("cards_num").alias("card_num"))
    return known_card_keys(cards)


# ---------------------------------------------------------------- whole run

def run_nightly(spark: SparkSession, wh: Warehouse, feeds, bank: dict | None,
                report_dt: _dt.datetime | None = None, lookback: bool = False,
                with_rules: bool = True, tuning: config.Tuning = config.DEFAULT_TUNING) -> int:
    """Run the nightly job over every pending file; returns the number of business dates loaded.

    ``bank`` maps 'clients', 'accounts', 'cards' to the bank's current tables
    (None skips the bank load, as when only feeds are loaded). ``report_dt`` is
    written to new report rows; by default it is today.
    """
    report_dt = report_dt or _dt.datetime.combine(_dt.date.today(), _dt.time())
    wh.create_tables()
    wh.replace("meta_watermarks", add_missing_watermarks(wh.read("meta_watermarks"), spark))
    if bank is not None:
        load_bank_dimensions(wh, bank)
    owners = owner_lookup(wh)
    known = current_card_keys(wh)
    ledger = wh.read("meta_ledger")
    run_no = (ledger.agg(F.max("run_no")).first()[0] or 0) + 1
    todo = pending_files(feeds, ledger)
    load_files(wh, feeds, todo, run_no)
    if with_rules:
        report_backlog(wh, owners, known, report_dt, lookback, tuning)
    return len({day for day, _, _ in todo})


def unreported_files(wh: Warehouse) -> list:
    """Loaded files that no report has covered yet: (business_date, feed, file_name)."""
    return [tuple(r) for r in wh.read("meta_ledger").join(wh.read("meta_reported"), "file_name", "left_anti").select(
        "business_date", "feed", "file_name").collect()]


def report_rows_for(wh: Warehouse, owners: DataFrame, known: DataFrame, days: list, files: list,
                    report_dt: _dt.datetime, lookback: bool = False,
                    tuning: config.Tuning = config.DEFAULT_TUNING) -> DataFrame:
    """Report rows the given loaded dates add beyond the report, each date judged as of its night.

    ``files`` are the :func:`unreported_files`.
    """
    txn_days = {r[0] for r in wh.read("meta_ledger").where(F.col("feed") == config.FEED_TRANSACTIONS).select(
        "business_date").distinct().collect()}
    dates = backlog.report_dates(days, txn_days, lookback)
    earliest = min(d["earliest"] for d in dates)
    facts = wh.transactions_since(earliest).select(
        *[F.col(d).alias(s) for s, d in config.TRANSACTION_MAPPING.items()], "file_date")
    blacklist = wh.read("fact_blacklist").select(F.col("passport_num").alias("passport"),
                                                 F.col("entry_dt").alias("date"), "file_date")
    new_files = {feed: [d for d, f, _ in files if f == feed] for feed in config.FEED_ORDER}
    hits = backlog.backlog_hits(facts, owners, known, blacklist, wh.read("fact_terminal_cities"), dates,
                                new_files, report_dt, tuning)
    return backlog.rows_to_add(hits, wh.read("rep_fraud"), report_dt, earliest)


def report_backlog(wh: Warehouse, owners: DataFrame, known: DataFrame, report_dt: _dt.datetime,
                   lookback: bool = False, tuning: config.Tuning = config.DEFAULT_TUNING,
                   before: _dt.date | None = None) -> None:
    """Report, in one pass, every loaded business date (before ``before``) that is new or has gained
    a file since it was last reported.

    Each date is judged as its own night would have judged it (see
    :mod:`cardwatch.plans.backlog`). The files are marked after the rows are
    appended, so a run that dies in between reports them again, adding nothing.
    """
    files = unreported_files(wh)
    todo = [f for f in files if before is None or f[0] < before]
    if not todo:
        return
    days = sorted({d for d, _, _ in todo})
    wh.append("rep_fraud", report_rows_for(wh, owners, known, days, files, report_dt, lookback, tuning))
    wh.append("meta_reported", small_table(wh.spark, [(name,) for _, _, name in todo], "file_name string"))


def new_warehouse(spark: SparkSession, root: str | None = None) -> Warehouse:
    """A warehouse under ``root``, or under a fresh folder in the session's shared folder."""
    return Warehouse(spark, root or f"{shared_dir(spark)}/cardwatch-warehouse-{uuid.uuid4().hex[:12]}")
