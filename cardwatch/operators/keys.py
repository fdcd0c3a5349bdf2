"""Key checks: one row per key, and the keys that break it.

Feeds repeat rows (a re-sent transaction, a row written twice in one file);
exact repeats are harmless and collapse, but a key that carries two different
rows is a data error that must stop the load. Both are answered by one
aggregation: the smallest and the largest row of each key are equal exactly
when the key has a single distinct row. The aggregation combines map-side, so
repeats are dropped before the shuffle, and a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import fail


def one_row_per_key(df: DataFrame, keys, values, what: str = "row", first: str | None = None) -> DataFrame:
    """Collapse exact repeats to one row per key; a key with two different rows stops the job.

    The check is part of the plan: it fails the query that reads the result, on
    whichever rows the query needs, without a separate pass over the input. Copies may
    differ in the column ``first``, of which the smallest value is kept.
    """
    keys, values = list(keys), list(values)
    row = F.struct(*values)
    kept = [first] if first else []
    grouped = df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"), *[F.min(c).alias(c) for c in kept])
    checked = F.when(F.col("_lo").eqNullSafe(F.col("_hi")), F.col("_lo")).otherwise(
        fail(f"{what}: one key carries two different rows"))
    return grouped.select(*keys, checked.alias("_row"), *kept).select(*keys, "_row.*", *kept)


def conflicting_keys(df: DataFrame, keys, values) -> DataFrame:
    """Keys that carry two or more different rows (NULLs equal to NULLs)."""
    keys, values = list(keys), list(values)
    row = F.struct(*values)
    return (df.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
            .where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*keys))
