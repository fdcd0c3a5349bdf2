"""Mine collocations: phrases of 2 to 4 words that occur more often than their parts would suggest.

A phrase can only be frequent if its parts are, so texts are read four times, each time for less:

1. words are counted;
2. pairs of frequent words are counted by fingerprint. Prefix sums of the words' hashes, each times a
   power of an odd base, give the fingerprint of every phrase by one subtraction (Rabin and Karp);
3. so are three words of which both pairs are frequent;
4. phrases that are frequent by fingerprint, or whose parts are, are counted. Each distinct fingerprint points to one occurrence in the
   texts at hand. All others are compared with it word by word, and only it is turned into text, by
   which the counts are then summed. So no collision of fingerprints reaches a result.

What is frequent is passed on as a bit table of fixed size, however much text there is. Phrases that
it lets through by chance are dropped by their counts.

Words are anything between spaces, tabs and the signs that end a piece of text; A-Z count as a-z, and
phrases stay within a piece. Defined results: null texts are empty; a null language is ``und``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.shared import on_workers, stored
from cardwatch.llm.text_arrays import hash_runs, mix64, text_slices

LONGEST = 4
#: Bits of a fingerprint that choose its place in a bit table.
TABLE_BITS = 27
#: Counts held by a task before they are summed and passed on.
ROWS_AT_ONCE = 2_000_000

_BREAK = np.zeros(256, bool)
_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(max(count, 1), base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)[:count]


@dataclass
class Pieces:
    """Words of some texts: number of each in ``names``, its piece, its language, and the prefix polynomials."""

    words: np.ndarray
    names: pa.Array
    piece: np.ndarray
    lang: np.ndarray
    sums: np.ndarray

    def fingerprints(self, size: int) -> np.ndarray:
        """Fingerprint of the ``size`` words from each word on, whatever pieces they are in."""
        count = max(0, len(self.words) - size + 1)
        return mix64((self.sums[size:] - self.sums[:count]) * _powers(_INVERSE, count) + np.uint64(size))

    def whole(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each word on are in one piece."""
        count = max(0, len(self.words) - size + 1)
        return self.piece[:count] == self.piece[len(self.piece) - count:]


def read_pieces(offsets: np.ndarray, data: np.ndarray, langs: np.ndarray, lang_hashes: np.ndarray) -> Pieces | None:
    """The words of some texts; ``langs`` numbers each text's language, and ``lang_hashes`` has the hash of each."""
    inside = ~_GAP[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return None
    packed = _LOWER[data[inside]]
    cuts = np.append(np.flatnonzero(begins[inside]), len(packed))
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(cuts), pa.py_buffer(packed)]).dictionary_encode()
    numbers, names = words.indices.to_numpy(), words.dictionary
    hashes, _ = hash_runs(np.frombuffer(names.buffers()[2], np.uint8)[:int(np.frombuffer(names.buffers()[1], np.int64)[len(names)])],
                          np.frombuffer(names.buffers()[1], np.int64)[:len(names)])
    text = np.searchsorted(offsets, starts, "right") - 1
    values = mix64(hashes[numbers] ^ lang_hashes[langs[text]])
    sums = np.append(np.uint64(0), np.cumsum(values * _powers(_BASE, len(values)), dtype=np.uint64))
    return Pieces(numbers, names, np.cumsum(_BREAK[data])[starts] + text, langs[text], sums)


def frequent_table(fingerprints: DataFrame) -> np.ndarray:
    """A table of 2^27 bits in which the bit of every fingerprint (column ``fingerprint``) is set."""
    bit = F.shiftrightunsigned("fingerprint", 64 - TABLE_BITS)
    rows = (fingerprints.groupBy(F.shiftrightunsigned(bit, 6).alias("place"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(fingerprint, {64 - TABLE_BITS}) & 63))")).alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[rows["place"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def is_frequent(fingerprints: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether the fingerprints' bits are set."""
    bit = fingerprints >> np.uint64(64 - TABLE_BITS)
    return (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count(docs: DataFrame, count: Callable[[Pieces, pa.Array], pa.Table], keys: dict[str, str]) -> DataFrame:
    """Sum the ``n`` that ``count`` gives for the words of some texts at a time, by its columns ``keys``."""
    def summed(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        total = pa.concat_tables(tables).group_by(list(keys)).aggregate([("n", "sum")])
        yield from total.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches(max_chunksize=100_000)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            langs = batch["lang"].fill_null("und").dictionary_encode()
            hashes = mix64(np.array([zlib.crc32(lang.encode()) for lang in langs.dictionary.to_pylist()], np.uint64) + np.uint64(1))
            for first, offsets, data in text_slices(batch["text"]):
                pieces = read_pieces(offsets, data, langs.indices.to_numpy()[first:first + len(offsets) - 1], hashes)
                if pieces is None:
                    continue
                held.append(count(pieces, langs.dictionary))
                size += len(held[-1])
                if size >= ROWS_AT_ONCE:
                    yield from summed(held)
                    held, size = [], 0
        if held:
            yield from summed(held)

    kinds = ", ".join(f"{name} {kind}" for name, kind in keys.items())
    return docs.mapInArrow(counted, f"{kinds}, n long").groupBy(*keys).agg(F.sum("n").alias("n"))


def _words(pieces: Pieces, langs: pa.Array) -> pa.Table:
    both, first, n = np.unique(pieces.lang.astype(np.int64) * len(pieces.names) + pieces.words, return_index=True, return_counts=True)
    return pa.table({"lang": langs.take(pa.array(both // len(pieces.names))), "phrase": pieces.names.take(pa.array(both % len(pieces.names))).cast(pa.string()),
                     "fingerprint": pieces.fingerprints(1)[first].view(np.int64), "n": n})


def _runs(pieces: Pieces, size: int, shorter: np.ndarray) -> pa.Table:
    # Runs of ``size`` words, both parts of which, one word shorter, are in the table ``shorter``.
    known = is_frequent(pieces.fingerprints(size - 1), shorter)
    found, n = np.unique(pieces.fingerprints(size)[pieces.whole(size) & known[:-1] & known[1:]], return_counts=True)
    return pa.table({"fingerprint": found.view(np.int64), "n": n})


def _phrases(pieces: Pieces, langs: pa.Array, frequent: dict[int, np.ndarray]) -> pa.Table:
    tables, known = [], np.ones(len(pieces.words), bool)
    for size in range(2, LONGEST + 1):
        known = known[:-1] & known[1:] & pieces.whole(size)
        if size in frequent:
            known &= is_frequent(pieces.fingerprints(size), frequent[size])
        at = np.flatnonzero(known)
        _, first, which = np.unique(pieces.fingerprints(size)[at], return_index=True, return_inverse=True)
        words = np.stack([pieces.lang[at], *(pieces.words[at + k] for k in range(size))], axis=1)
        if (words != words[first][which]).any():  # two phrases with one fingerprint
            _, first, which = np.unique(words, axis=0, return_index=True, return_inverse=True)
        words, n = words[first], np.bincount(which.ravel(), minlength=len(first))
        names = [pieces.names.take(pa.array(words[:, 1 + k])) for k in range(size)]
        text = pc.binary_join_element_wise(*names, pa.scalar(b" ", pa.large_binary()))
        tables.append(pa.table({"lang": langs.take(pa.array(words[:, 0])), "phrase": text.cast(pa.string()), "n": n}))
    return pa.concat_tables(tables)


def count_phrases(docs: DataFrame, least: int, text_column: str = "text", lang_column: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to 4 words that occur ``least`` times in a language (lang, phrase, n), and each language's words (lang, n)."""
    spark = docs.sparkSession
    on_workers(spark)
    texts = docs.select(F.col(text_column).alias("text"), F.col(lang_column).cast("string").alias("lang"))
    words = stored(_count(texts, _words, {"lang": "string", "phrase": "string", "fingerprint": "long"}), "words")
    frequent = words.filter(F.col("n") >= least)
    shorter, tables = spark.sparkContext.broadcast(frequent_table(frequent)), {}
    for size in range(2, LONGEST):
        runs = _count(texts, lambda pieces, _, size=size, shorter=shorter: _runs(pieces, size, shorter.value), {"fingerprint": "long"})
        shorter = tables[size] = spark.sparkContext.broadcast(frequent_table(runs.filter(F.col("n") >= least)))
    phrases = _count(texts, lambda pieces, langs: _phrases(pieces, langs, {size: table.value for size, table in tables.items()}),
                     {"lang": "string", "phrase": "string"})
    return (stored(frequent.select("lang", "phrase", "n").unionByName(phrases.filter(F.col("n") >= least)), "phrases"),
            words.groupBy("lang").agg(F.sum("n").alias("n")))


def _part(words: Column, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(words, first, count), " ")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, scale: int = 2_000_000, inside_percent: int = 80,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``top`` collocations of each language by score.

    A phrase of 2 to 4 words with ``a`` occurrences, ``least`` or more, scores ``scale * a / (l + r)``, rounded down, where
    ``l`` and ``r`` count its two parts, cut where that is least. Phrases that mostly occur inside a longer one, in
    ``inside_percent`` of cases or more, are left out. ``n`` counts the language's words. Ties go by ``a``, then by phrase.
    """
    counted, sizes = count_phrases(docs, least, text_column, lang_column)
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    phrases = counted.filter(size > 1).withColumn("words", words)
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), "words").select(
        "lang", "phrase", "a", "k", _part(F.col("words"), F.lit(1), F.col("k")).alias("left"),
        _part(F.col("words"), F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr(f"cast({scale} as decimal(17, 0)) * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # Every phrase within a longer one, with the longer one's count.
    spans = [(first, count) for count in range(2, LONGEST) for first in range(1, LONGEST - count + 2)]
    inner = F.explode(F.array_compact(F.array(*(
        F.when(F.size("words") >= max(first + count - 1, count + 1), _part(F.col("words"), first, count)) for first, count in spans))))
    longer = phrases.select("lang", inner.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    apart = F.expr(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {inside_percent} * cast(a as decimal(20, 0))")
    ranked = scored.join(longer, ["lang", "phrase"], "left").filter(apart).drop("longer")
    order = (F.desc("score"), F.desc("a"), "phrase")
    # The best of each part of a language first, so that no task gets all of its phrases.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).filter(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
