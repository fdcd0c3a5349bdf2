"""Exact deduplication by merging sorted runs of text digests up a tree.

Every input partition makes one run: its distinct digests with the best document and the number of
copies of each. In each round, groups of ``fan_in`` runs exchange their digests and merge, so after
``log(partitions) / log(fan_in)`` rounds one run, spread over the cluster by digest, is left. A text
with very many copies is thus merged from at most ``fan_in`` rows per round, never from all copies.

Defined results: null texts count as empty; all empty and all-white-space texts are equal; ties go
to the smallest id, null ids last; rows that repeat an id with an equal text are one document and share
its fate, but for ``drop_equal_texts``, which keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shared import ROW, numbered, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """One round: every ``fan_in`` neighbouring runs become one, keeping the best document per digest."""
    return (runs.groupBy(F.floor(F.col("run") / fan_in).alias("run"), "digest")
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                fan_in: int = 16, row_column: str | None = None) -> DataFrame:
    """Per row of ``docs``: id, ``keep_id`` (the longest original text, then the smallest id, of its
    equal texts), ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.

    The digest is SHA-256, so equal digests mean equal texts. With ``row_column``, a number for every
    row, just one row of each group is kept, and the number is returned as well.
    """
    row = F.col(row_column) if row_column else F.lit(0).cast("long")
    digests = stored(docs.select(
        F.col(id_column).alias("id"), row.alias("row"),
        F.spark_partition_id().cast("long").alias("run"),
        F.unhex(F.sha2(without_white_space(F.col(text_column)), 256)).alias("digest"),
        (-F.coalesce(F.length(text_column), F.lit(0))).alias("shorter")), "digests")
    best = F.min(F.struct("shorter", F.col("id").isNull().alias("unnamed"), "id", "row")).alias("best")
    runs = digests.groupBy("run", "digest").agg(best, F.count("*").alias("copies"))
    left = (digests.agg(F.max("run")).first()[0] or 0) + 1
    while left > 1:
        runs = merge_runs(runs, fan_in)
        left = -(-left // fan_in)
    texts = runs.select("digest", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"), F.col("copies").alias("group_size"))
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("row") == F.col("keep_row"))
    return digests.join(texts, "digest").select(
        F.col("id").alias(id_column), "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
        *([F.col("row").alias(row_column)] if row_column else []))


def drop_equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of equal texts, with all its columns, whether ids repeat or are null."""
    rows = numbered(docs)
    dropped = equal_texts(rows, id_column, text_column, row_column=ROW).filter(~F.col("kept")).select(ROW)
    return rows.join(dropped, ROW, "left_anti").select(docs.columns)
