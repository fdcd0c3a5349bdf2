"""Helpers that several corpus operators use: written intermediate tables and shipped code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import cardwatch
from cardwatch.session import new_run_dir, ship_package


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in the cluster's shared folder and read it again.

    Cuts the lineage: an executor lost later costs a read of these files, not the work before
    them. Later steps read only the columns that they name.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Column that tells rows apart where their ids repeat or are null.
ROW = "number of the row"


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a number each in ``ROW``, written down so that every later use sees the same numbers."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def on_workers(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers."""
    ship_package(spark, cardwatch)
