"""Group spelling variants: words that differ by one edit, found with blocked Gram matrices.

Two words can be one edit apart only if their lengths differ by one at most and if they share their
first or their second half. So words are dealt to buckets of two adjacent lengths by a hash of either
half. Blocks of a bucket are multiplied as matrices of letter counts, which gives the squared distance
of every two words: 1 for an inserted letter and 2 for a replaced one, or for letters in another
order. Pairs within 2 are then compared letter by letter. A large bucket is spread over tasks as pairs
of blocks, and a task returns one row per word, not its pairs.

A word's form is its near word with the highest count, if that is far enough above the word's own.
Following forms to the last gives the root; counts grow on the way, so this ends.

Words are runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. Defined results: null and
empty texts have no words; of near words with equal counts, the first in code-point order counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shared import on_workers, stored
from cardwatch.llm.text_arrays import text_slices

#: Words that a bucket should hold, that a block of a larger one holds, and rows multiplied at once.
BUCKET, BLOCK, ROWS = 1024, 4096, 512
#: Words gathered before they are counted.
COUNTED_AT_ONCE = 4_000_000

_LETTERS = np.zeros(256, bool)
_LETTERS[65:91] = _LETTERS[97:123] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: First byte of the characters U+00C0 to U+00FF.
_LATIN = 0xC3


def find_words(offsets: np.ndarray, data: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in order, in lower case, and the byte at which each begins."""
    latin = data == _LATIN
    inside = _LETTERS[data] | latin
    inside[1:] |= latin[:-1]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    packed = _LOWER[data[inside]]
    cuts = np.append(np.flatnonzero(begins[inside]), len(packed))
    return pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(packed)]), np.flatnonzero(begins)


def count_words(docs: DataFrame, shortest: int, text_column: str = "text") -> DataFrame:
    """word and n: how often each word of at least ``shortest`` letters occurs in all texts."""
    def counted(words: list[pa.Array]) -> pa.RecordBatch:
        found = pa.chunked_array(words).value_counts()
        return pa.record_batch([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, offsets, data in text_slices(batch["text"]):
                words, _ = find_words(offsets, data)
                held.append(words.filter(pc.greater_equal(pc.utf8_length(words), shortest)))
                size += len(held[-1])
                if size >= COUNTED_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        if size:
            yield counted(held)

    return (docs.select(F.col(text_column).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def letter_rows(words: list[str], width: int) -> np.ndarray:
    """The words' letters, a byte each, in rows of one width filled up with zeros."""
    return np.frombuffer(b"".join(word.encode("latin-1").ljust(width, b"\0") for word in words), np.uint8).reshape(len(words), width)


def one_edit(short: np.ndarray, long: np.ndarray, lengths: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether one replaced letter, or where ``longer`` one inserted letter, turns each row of ``short`` into that of ``long``."""
    differ = short != long
    after = np.arange(short.shape[1] - 1) >= np.where(differ.any(1), differ.argmax(1), short.shape[1])[:, None]
    moved = (short[:, :-1] != long[:, 1:]) & after & (np.arange(short.shape[1] - 1) < lengths[:, None])
    return np.where(longer, ~moved.any(1), differ.sum(1) == 1)


def near_pairs(letters: np.ndarray, lengths: np.ndarray, x_rows: np.ndarray, y_rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one row of ``x_rows`` and one of ``y_rows`` that are one edit apart, the shorter word first.

    The squared distance |x|^2 + |y|^2 - 2xy of all pairs is one matrix product.
    """
    present = np.flatnonzero(np.bincount(letters.ravel(), minlength=256)[1:]) + 1
    column = np.zeros(256, np.int64)
    column[present] = np.arange(1, len(present) + 1)
    kinds = len(present) + 1
    counts = np.bincount((column[letters] + kinds * np.arange(len(letters))[:, None]).ravel(), minlength=kinds * len(letters))
    counts = counts.reshape(len(letters), kinds)[:, 1:].astype(np.float32 if letters.shape[1] < 2000 else np.float64)
    squares, ones = (counts * counts).sum(1, keepdims=True), np.ones((len(letters), 1), counts.dtype)
    left, right = np.hstack([counts, squares, ones]), np.hstack([-2 * counts, ones, squares])[y_rows].T
    found = [np.zeros((2, 0), np.int64)]
    for first in range(0, len(x_rows), ROWS):
        x, y = np.nonzero(left[x_rows[first:first + ROWS]] @ right < 2.5)
        x, y = x_rows[first + x], y_rows[y]
        x, y = np.where(lengths[x] <= lengths[y], x, y), np.where(lengths[x] <= lengths[y], y, x)
        near = one_edit(letters[x], letters[y], lengths[x], lengths[x] < lengths[y])
        found.append(np.stack([x[near], y[near]]))
    x, y = np.concatenate(found, axis=1)
    return x, y


def _near_in_bucket(table: pa.Table) -> pa.Table:
    """Per word of a bucket: its near words here that no other bucket counts, and the best of them."""
    table = table.sort_by("word")
    base, side, i, j = (table[c][0].as_py() for c in ("base", "side", "i", "j"))
    words, n, own = table["word"].to_pylist(), table["n"].to_numpy(), table["own"].to_numpy()
    letters, lengths = letter_rows(words, base + 1), np.fromiter(map(len, words), np.int64, len(words))
    x, y = near_pairs(letters, lengths, np.flatnonzero(own == i), np.flatnonzero(own == j))
    # Two of the longer words meet in the next bucket; words with both halves alike meet at the first half.
    alike = (letters[x, :base // 2] == letters[y, :base // 2]).all(1)
    counts = (lengths[x] == base) & (alike == (side == 0))
    if i == j:
        counts &= (lengths[x] < lengths[y]) | (x < y)
        # Both orders of a pair of unequal lengths are in the product of a block with itself.
        x, y = np.unique(np.stack([x[counts], y[counts]]), axis=1)
    else:
        x, y = x[counts], y[counts]
    word, partner = np.concatenate([x, y]), np.concatenate([y, x])
    order = np.lexsort((partner, -n[partner], word))
    word, first, near = np.unique(word[order], return_index=True, return_counts=True)
    best = partner[order][first]
    return pa.table([table["word"].take(pa.array(word)), pa.array(near), table["word"].take(pa.array(best)), pa.array(n[best])],
                    ["word", "near", "form", "form_n"])


def near_words(words: DataFrame) -> DataFrame:
    """Per word that has any: ``n_near``, the words one edit away, and ``form`` and ``form_n``, the most frequent of them.

    ``words`` has one row per word: word, n.
    """
    shortest = F.lit(words.agg(F.min(F.length("word"))).first()[0] or 0)
    length, base = F.length("word"), F.col("base")
    halves = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("base")).filter(base >= shortest)
              .select("word", "n", "base", F.posexplode(F.array(
                  F.substring("word", F.lit(1), F.floor(base / 2).cast("int")),
                  F.substring("word", length - F.ceil(base / 2).cast("int") + 1, F.ceil(base / 2).cast("int")))).alias("side", "half")))
    sizes = halves.groupBy("base", "side").agg(F.ceil(F.count("*") / BUCKET).alias("buckets"))
    dealt = halves.join(sizes, ["base", "side"]).withColumn("bucket", F.pmod(F.xxhash64("half"), "buckets")).drop("half", "buckets")
    large = (dealt.groupBy("base", "side", "bucket").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).filter("blocks > 1"))
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (dealt.join(large, ["base", "side", "bucket"], "left")
              .withColumn("own", F.pmod(F.xxhash64("word"), blocks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
              .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("blocks", "other"))
    found = placed.groupBy("base", "side", "bucket", "i", "j").applyInArrow(_near_in_bucket, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5, text_column: str = "text") -> DataFrame:
    """Words of at least ``shortest`` letters that occur ``least`` times in all texts, with their likely right forms.

    Per word: word, ``n`` (occurrences), ``n_near`` (words one edit away), ``form`` (the most frequent of these if it
    occurs ``ratio`` times as often, else null), ``form_n`` and ``root`` (the last form reached from form to form).
    """
    on_workers(docs.sparkSession)
    words = stored(count_words(docs, shortest, text_column).filter(F.col("n") >= least), "words")
    often = F.col("form_n") >= ratio * F.col("n")
    found = stored(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(often, F.col("form")).alias("form"),
        F.when(often, F.col("form_n")).alias("form_n")), "near-words")
    roots, most = found.filter("form is not null").select("word", F.col("form").alias("root")), found.agg(F.max("n")).first()[0] or 1
    # Each turn doubles the steps taken; a path has as many as the ratio fits into the highest count.
    for _ in range(ceil(log2(max(1.0, log(most, ratio)))) if ratio > 1 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
