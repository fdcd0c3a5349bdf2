"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import new_run_dir


def _centres(links: DataFrame) -> DataFrame:
    """Each link with ``m``, the smallest neighbour of its ``a`` end (or ``a`` itself)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns a, b) that has a neighbour and isn't the
    root itself; the root is the smallest node of the component.

    Alternates two contractions until nothing changes: larger neighbours move to a node's smallest
    neighbour, then smaller ones do. Components turn into stars after a number of rounds that grows
    with the logarithm of their size. Only minima are grouped, so a node with very many links costs
    no single task all of them. Links to null or to the node itself are ignored.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(
        F.col("a") > F.col("b")).distinct()
    seen = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_centres(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                  .filter("a > b").distinct())
        centred = _centres(larger)
        smaller = (centred.select("a", F.col("m").alias("b"))
                   .union(centred.filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        path = new_run_dir(spark, "components")
        smaller.write.parquet(path)
        links = spark.read.schema(smaller.schema).parquet(path)
        now = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(20,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
