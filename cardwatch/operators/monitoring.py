"""Feed monitoring: approximate volumes and amount quantiles.

Sketch-based aggregates (HyperLogLog++ for distinct counts, the Greenwald-Khanna
summary behind ``percentile_approx`` for quantiles) merge map-side, so their
cost per group is a fixed-size sketch whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import card_key, clean_amount, date_from_name

# Relative standard deviation of the distinct-count sketches; 1% keeps every
# daily count well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def feed_volume(feed: DataFrame, name_col: str = "source_file") -> DataFrame:
    """Per business date: exact row count, approximate distinct cards and terminals."""
    return feed.groupBy(date_from_name(F.col(name_col)).alias("business_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(card_key("card_num"), DISTINCT_RSD).alias("cards"),
        F.approx_count_distinct("terminal", DISTINCT_RSD).alias("terminals"))


def amount_quantiles(txns: DataFrame) -> DataFrame:
    """Per operation type: exact count and approximate p50, p90, p99 of the cleaned amount."""
    q = F.percentile_approx(clean_amount("amount").cast("double"), [0.5, 0.9, 0.99],
                            QUANTILE_ACCURACY)
    return txns.groupBy("oper_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "oper_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"))
