"""Reading the raw inputs: the three feed tables and the three bank extracts.

The feed tables hold the rows read from the dated files with the file name
alongside (``source_file``); the extract tables hold the daily copies of the
bank's operational tables with their ``snapshot_date``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions import date_from_name

FEED_TABLES = ("txn_feed", "terminal_feed", "blacklist_feed")
EXTRACT_TABLES = ("client_snapshot", "account_snapshot", "card_snapshot")
INPUT_TABLES = FEED_TABLES + EXTRACT_TABLES

# Schemas of the input tables: reading with them skips schema inference from file footers.
INPUT_SCHEMAS = {
    "txn_feed": "transaction_id string, transaction_date timestamp_ntz, amount string, card_num string, "
                "oper_type string, oper_result string, terminal string, source_file string",
    "terminal_feed": "terminal_id string, terminal_type string, terminal_city string, "
                     "terminal_address string, source_file string",
    "blacklist_feed": "date date, passport string, source_file string",
    "client_snapshot": "client_id string, last_name string, first_name string, patronymic string, "
                       "date_of_birth date, passport_num string, passport_valid_to date, phone string, "
                       "create_dt timestamp_ntz, update_dt timestamp_ntz, snapshot_date date",
    "account_snapshot": "account string, valid_to date, client string, create_dt timestamp_ntz, "
                        "update_dt timestamp_ntz, snapshot_date date",
    "card_snapshot": "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz, "
                     "snapshot_date date",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as Parquet under ``folder``, read with its known schema."""
    reader = spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class InputTables:
    """The six input tables of one data folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def latest_extract(df: DataFrame, date_col: str = "snapshot_date", drop: bool = True) -> DataFrame:
    """Rows of the latest extract: the source table as it stands now.

    The latest date is a scalar subquery of the same query, so nothing runs
    while the plan is built, and its value still reaches the scan as a pushed
    filter (row-group skipping, or partition pruning on a date-partitioned table).
    """
    latest = df.select(F.max(date_col)).scalar()
    out = df.where(F.col(date_col) == latest)
    return out.drop(date_col) if drop else out


def extract_dates(df: DataFrame, date_col: str = "snapshot_date") -> list:
    """Extract dates of a table in ascending order (a handful of values)."""
    return [r[0] for r in df.select(date_col).distinct().orderBy(date_col).collect()]


def up_to(df: DataFrame, cutoff: _dt.date | None, name_col: str = "source_file") -> DataFrame:
    """Rows of files dated on or before ``cutoff`` (all rows when ``cutoff`` is None)."""
    if cutoff is None:
        return df
    return df.where(date_from_name(F.col(name_col)) <= F.lit(cutoff))
