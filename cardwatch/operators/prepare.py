"""Feed preparation: mapping, cleaning, file dates, validation and daily batching.

A feed arrives as rows read from dated files with the file's name alongside.
Before anything is written, rows are mapped to warehouse names, amounts are
cleaned, the business date is taken from the file name, and the batch is
validated (keys, NULLs, lengths, numbers): either the load stops, or bad rows
are set aside with a reason.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions import clean_amount, date_from_name, fail, parsed_amount, too_long
from cardwatch.operators.keys import conflicting_keys, one_row_per_key

VALUE_COLUMNS = [c for c in config.TRANSACTION_COLUMNS if c != "transaction_id"]


def project_mapping(df: DataFrame, mapping: dict) -> DataFrame:
    """Select and rename columns by a ``{source: target}`` mapping."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def file_date(name_col: str) -> Column:
    """The business date in each row's file name; a missing or bad date stops the job."""
    return F.when(F.col(name_col).isNull(), fail("row without a file name")).otherwise(
        date_from_name(F.col(name_col)))


def typed_rows(rows: DataFrame, columns: str, name_col: str = "source_file") -> DataFrame:
    """Feed rows with exactly the given columns, stated as Spark DDL such as ``amount decimal(18,2)``.

    Texts wanted as decimals are cleaned as amounts. A date column that the
    rows lack is the business date of their file.
    """
    have = dict(rows.dtypes)
    out = []
    for name, wanted in (column.split(" ") for column in columns.split(", ")):
        if name not in have and wanted == "date":
            out.append(file_date(name_col).alias(name))
        elif wanted.startswith("decimal") and have[name] == "string":
            out.append(clean_amount(name).alias(name))
        else:
            out.append(F.col(name).cast(wanted).alias(name))
    return rows.select(*out)


# ---------------------------------------------------------------- validation

def constraint_violations(feed: DataFrame) -> DataFrame:
    """Violation counts of the transaction feed, one row per (check, column), zeros included."""
    limits = config.TRANSACTION_LIMITS
    bad_amount = parsed_amount("amount").isNull()
    counts = feed.agg(
        F.count_if(F.col("transaction_id").isNull()).alias("nn"),
        F.count_if(bad_amount).alias("parse"),
        *[F.count_if(too_long(c, n)).alias(f"len_{c}") for c, n in limits.items()])
    rows = [("not_null", "transaction_id", F.col("nn"))]
    rows += [("length", c, F.col(f"len_{c}")) for c in limits]
    rows += [("parse", "amount", F.col("parse"))]
    conflicts = conflicting_keys(feed.where(F.col("transaction_id").isNotNull()),
                                 ["transaction_id"], VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    unique = conflicts.select(F.lit("unique").alias("check_name"),
                              F.lit("transaction_id").alias("column_name"),
                              F.col("n").cast("long").alias("violations"))
    return _stack(counts, rows).unionByName(unique)


def _stack(wide: DataFrame, rows) -> DataFrame:
    # One output row per (check, column) from a single-row table of counts.
    stacked = F.explode(F.array(*[F.struct(F.lit(a).alias("check_name"), F.lit(b).alias("column_name"),
                                           v.cast("long").alias("violations")) for a, b, v in rows]))
    return wide.select(stacked.alias("_r")).select("_r.*")


def quarantine_rows(feed: DataFrame) -> DataFrame:
    """Bad transaction rows with a reason, one row per bad row and reason, repeats kept.

    Reasons: null_id, null_date, bad_amount, too_long, conflict (the id carries
    another, different row in the feed).
    """
    limits = config.TRANSACTION_LIMITS
    conflicts = conflicting_keys(feed.where(F.col("transaction_id").isNotNull()),
                                 ["transaction_id"], VALUE_COLUMNS).withColumn("_conflict", F.lit(True))
    long_cond = None
    for c, n in limits.items():
        long_cond = too_long(c, n) if long_cond is None else (long_cond | too_long(c, n))
    reasons = F.array_compact(F.array(
        F.when(F.col("transaction_id").isNull(), F.lit("null_id")),
        F.when(F.col("transaction_date").isNull(), F.lit("null_date")),
        F.when(parsed_amount("amount").isNull(), F.lit("bad_amount")),
        F.when(long_cond, F.lit("too_long")),
        F.when(F.col("_conflict"), F.lit("conflict"))))
    tagged = feed.join(conflicts, "transaction_id", "left")
    return tagged.select("transaction_id", "source_file", F.explode(reasons).alias("reason"))


def good_rows(feed: DataFrame, quarantined: DataFrame | None = None) -> DataFrame:
    """Transaction rows that pass every check of :func:`quarantine_rows`.

    ``quarantined`` are that function's rows if they are already stored; otherwise they are computed here.
    """
    bad = (quarantine_rows(feed) if quarantined is None else quarantined).select("transaction_id").distinct()
    ok = feed.where(F.col("transaction_id").isNotNull() & F.col("transaction_date").isNotNull()
                    & parsed_amount("amount").isNotNull())
    for c, n in config.TRANSACTION_LIMITS.items():
        ok = ok.where(~too_long(c, n))
    return ok.join(bad, "transaction_id", "left_anti")


def validated_transactions(batch: DataFrame, name_col: str | None = None) -> DataFrame:
    """A transaction batch typed for the warehouse, one row per id.

    With ``name_col``, the rows' file names, ``file_date`` is the date of the first file holding the id.

    Stops the job on a NULL id, a value over its length limit, an amount that
    does not parse, or an id carrying two different rows; exact repeats collapse.
    """
    limits = config.TRANSACTION_LIMITS
    long_cond = None
    for c, n in limits.items():
        long_cond = too_long(c, n) if long_cond is None else (long_cond | too_long(c, n))
    checked = batch.select(
        F.when(F.col("transaction_id").isNull(), fail("transaction without an id"))
        .when(long_cond, fail("transaction value over its length limit"))
        .otherwise(F.col("transaction_id")).alias("transaction_id"),
        "transaction_date", clean_amount("amount").alias("amount"), "card_num", "oper_type",
        "oper_result", "terminal", *([file_date(name_col).alias("file_date")] if name_col else []))
    return one_row_per_key(checked, ["transaction_id"], VALUE_COLUMNS, "transaction", "file_date" if name_col else None)


def new_fact_rows(feed: DataFrame, split: _dt.date) -> DataFrame:
    """Rows of files dated after ``split`` that equal no row of the files up to it.

    One aggregation per id answers both questions: the id's rows must all be
    equal (otherwise the job stops), and the earliest file holding it tells
    whether it is already a fact.
    """
    mapped = feed.select(*[F.col(s).alias(d) for s, d in config.TRANSACTION_MAPPING.items()],
                         date_from_name(F.col("source_file")).alias("_file_date"))
    mapped = mapped.withColumn("amt", clean_amount("amt"))
    values = [d for d in config.TRANSACTION_MAPPING.values() if d != "trans_id"]
    row = F.struct(*values)
    g = mapped.groupBy("trans_id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                                       F.min("_file_date").alias("_first"))
    # The check is part of the filter, so that it also covers ids that are facts already.
    new = F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.col("_first") > F.lit(split)).otherwise(
        fail("transaction: one id carries two different rows"))
    return (g.where(new).select("trans_id", "_lo.*").select(*config.TRANSACTION_MAPPING.values()))


# ---------------------------------------------------------------- daily batches

def daily_batches(feeds: dict, name_col: str = "source_file") -> DataFrame:
    """One row per (business_date, feed): its file, row count and batch number.

    ``feeds`` maps a feed name to its rows. Two different files for one feed and
    date stop the job. batch_no numbers the distinct business dates of all
    feeds from 1, oldest first; it is computed over the file list, one row per file.
    """
    per_file = None
    for feed, df in feeds.items():
        part = df.groupBy(name_col).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(feed).alias("feed"), F.col(name_col).alias("file_name"), "row_count")
        per_file = part if per_file is None else per_file.unionByName(part)
    per_file = per_file.withColumn("business_date", date_from_name(F.col("file_name")))
    g = per_file.groupBy("business_date", "feed").agg(
        F.min("file_name").alias("_lo"), F.max("file_name").alias("_hi"),
        F.sum("row_count").alias("row_count"))
    one_file = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        fail("two files for one feed and business date"))
    batch = F.dense_rank().over(Window.orderBy("business_date"))
    return g.select("business_date", "feed", one_file.alias("file_name"),
                    F.col("row_count").cast("long"), batch.cast("long").alias("batch_no"))
