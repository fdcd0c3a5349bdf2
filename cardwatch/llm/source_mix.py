"""Mix sources to target weights by hash thresholds, without sorting the documents.

Each document has a fixed hash. A source whose target is ``c`` whole passes and a rest takes every
document ``c`` times, and once more those whose hash lies below a threshold. The threshold comes
from a histogram of words by source and leading hash bits; only the bucket that the budget ends in
is split again by the next bits, until it holds a single document, of which the rest is taken.
Thresholds are nested: a larger budget takes all documents of a smaller one.

Defined results: a null text has no words; a null source is a source of its own; empty documents
and sources take nothing; documents with equal ids share a hash and split the rest by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.shared import stored

#: Leading hash bits that each histogram looks at, and how often a bucket can be split.
BITS, LEVELS = 12, 5


def word_count(text: Column) -> Column:
    """Number of words, which are runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, most: float) -> DataFrame:
    """Share out the words of all sources by ``weight``, none above ``most`` times its own size.

    ``sources`` has one row per source: source, source_size, weight. What a capped source can't
    take goes to the others by weight. Taken in the order in which they reach their cap, the
    capped sources are those whose cap is below the share that the words then left would give.
    """
    full = F.when(F.col("weight") > 0, most * F.col("source_size") / F.col("weight"))
    order = Window.orderBy(full.asc_nulls_last(), F.col("source").asc_nulls_last())
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    left = everything - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0.0))
    return (sources.withColumn("full", full)
            .withColumn("level", F.try_divide(left, F.sum("weight").over(onward).cast("double")))
            .withColumn("uncapped_level", F.first(F.when(F.col("full") > F.col("level"), F.col("level")), ignorenulls=True)
                        .over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("target", F.when(F.col("weight") <= 0, 0.0).otherwise(F.least(
                most * F.col("source_size"),
                F.coalesce(F.col("uncapped_level") * F.col("weight"), most * F.col("source_size")))))
            .select("source", "source_size", "target"))


def _bucket(level: int) -> Column:
    """The leading ``level * BITS`` bits of the document's hash."""
    return F.shiftrightunsigned("hash", 64 - level * BITS)


def _thresholds(sized: DataFrame, budgets: DataFrame) -> tuple[DataFrame, int]:
    """Per source with a budget: ``cut`` (leading hash bits), ``rest`` (words still to take from the
    documents at the cut) and ``cut_size`` (their words); and the level that the cuts are at."""
    cuts = budgets.select("source", "rest", F.lit(0).cast("long").alias("cut"))
    for level in range(1, LEVELS + 1):
        at = F.lit(True) if level == 1 else _bucket(level - 1) == F.col("c.cut")
        words = (sized.alias("d").join(cuts.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")) & at)
                 .groupBy("d.source", _bucket(level).alias("cut"))
                 .agg(F.sum("size").alias("cut_size"), F.count("*").alias("docs"), F.first("rest").alias("rest")))
        below = F.sum("cut_size").over(Window.partitionBy("source").orderBy("cut")) - F.col("cut_size")
        cuts = stored(words.withColumn("rest", F.col("rest") - below)
                      .filter((F.col("rest") >= 0) & (F.col("rest") < F.col("cut_size"))), "mix-cuts")
        if (cuts.agg(F.max("docs")).first()[0] or 0) <= 1:
            break
    return cuts, level


def _sized(docs: DataFrame, id_column: str, *columns: Column) -> DataFrame:
    """What decides how much of a document is taken: its source, size and hash; and the given columns."""
    return docs.select(*columns, F.col("source"), word_count(F.col("text")).alias("size"), F.xxhash64(F.col(id_column)).alias("hash"))


def _plan(sized: DataFrame, weights: DataFrame, most: float) -> tuple[DataFrame, Column]:
    """A row per source that tells what to take of it, and the words that it takes of a document."""
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = (sources.alias("s").join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left")
               .select("s.source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")))
    targets = stored(capped_targets(weighed, most)
                     .withColumn("words", F.round("target").cast("long"))
                     .withColumn("passes", F.when(F.col("source_size") > 0, F.expr("words div source_size")).otherwise(0))
                     .withColumn("rest", F.col("words") - F.col("passes") * F.col("source_size")),
                     "mix-targets")
    cuts, level = _thresholds(sized.filter("size > 0"), targets.filter("rest > 0"))
    plan = (targets.alias("t").join(cuts.alias("c"), F.col("t.source").eqNullSafe(F.col("c.source")), "left")
            .select("t.source", "source_size", "target", "passes", "cut", "c.rest", "cut_size"))
    more = (F.when(_bucket(level) < F.col("cut"), F.col("size"))
            .when(_bucket(level) == F.col("cut"), F.round(F.col("size") * F.col("rest") / F.col("cut_size")).cast("long"))
            .otherwise(F.lit(0)))
    return plan, (F.col("size") * F.col("passes") + more).cast("long")


def mix_sources(docs: DataFrame, weights: DataFrame, most: float = 3.0, id_column: str = "doc_id") -> DataFrame:
    """Choose how many words of each document a mix takes that is as large as ``docs``.

    ``weights`` has source and weight, one row per source. Returns id, size (words), source_size,
    target (words the mix wants of the source) and taken (words of this document, repeats counted,
    at most ``most`` times its size). A source's taken words equal its target but for rounding.
    """
    sized = stored(_sized(docs, id_column, F.col(id_column).alias("id")), "mix-sizes")
    plan, taken = _plan(sized, weights, most)
    return (sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select(F.col("id").alias(id_column), "size", "source_size", "target", taken.alias("taken")))


def repeat_to_mix(docs: DataFrame, weights: DataFrame, most: float = 3.0, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them; a part of a document counts as the nearest
    whole number of copies, so texts stay whole. Empty documents take no words and are left out.

    A document's own source, size and hash decide, so texts are read but neither shuffled nor stored."""
    plan, taken = _plan(stored(_sized(docs, id_column), "mix-sizes"), weights, most)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return (_sized(docs, id_column, row).alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .withColumn("taken", taken).filter("taken > 0")
            .select("row", F.explode(F.array_repeat(F.lit(1), copies)).alias("copy")).select("row.*"))
