"""Similarity join of texts on sets of five-word shingles, with Bayesian candidate pruning.

1. Texts with equal shingle sets form a class; one text per class goes on.
2. Texts that agree in a band of MinHash values are candidates. Their values are compared a few at
   a time; a pair is dropped once the posterior probability that its Jaccard similarity reaches the
   threshold is below ``TOLERANCE``.
3. Pairs that are left are verified on the shingle sets themselves.

Pairs never become rows: a task compares a bucket, or two blocks of a large one, and returns one
row per text with the number of its links and one text that it is connected to. A pair is counted
only in the first band in which it agrees.

Defined results: texts of fewer than five words are one shingle; texts without words (null, empty,
white space) are equal to one another and to nothing else; rows that repeat an id are copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shared import ROW, numbered, on_workers, stored
from cardwatch.llm.text_arrays import NOT_SPACE, hash_words, mix64, text_slices
from cardwatch.operators.components import connected_components

SHINGLE_WORDS = 5
#: A pair with similarity 0.8 agrees in a band with probability 0.9997.
BANDS, ROWS = 20, 5
VALUES = BANDS * ROWS
TOLERANCE = 1e-5
#: Texts in a block; two blocks are compared in one task.
BLOCK = 512
#: Pairs, and columns of shingles, held in memory at once.
PAIRS, COLUMNS = 100_000, 4096

_ODD = np.uint64(0x9E3779B97F4A7C15)
_seeds = np.random.default_rng(11)
_FLIPS = _seeds.integers(0, 2**32, VALUES, dtype=np.uint32)
_FACTORS = _seeds.integers(0, 2**32, VALUES, dtype=np.uint32) | np.uint32(1)


def shingle_sets(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct 32-bit shingle hashes of each text, and where each text's begin."""
    words = hash_words(offsets, data, NOT_SPACE, lower=False)
    counts, total = np.diff(words.offsets), len(words.hashes)
    padded = np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    texts = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(words.offsets[1:], counts) - np.arange(total)
    value = np.zeros(total, np.uint64)
    for k in range(SHINGLE_WORDS):
        value = value * _ODD + np.where(left > k, padded[k:k + total], np.uint64(0))
    first = np.zeros(total, bool)
    first[words.offsets[:-1][counts > 0]] = True
    value, texts = mix64(value)[(left >= SHINGLE_WORDS) | first], texts[(left >= SHINGLE_WORDS) | first]
    keys = np.unique((texts.astype(np.uint64) << np.uint64(32)) | (value >> np.uint64(32)))
    begins = np.searchsorted(keys, np.arange(len(counts) + 1, dtype=np.uint64) << np.uint64(32))
    return keys.astype(np.uint32), begins


def signatures(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """MinHash values, cut to 16 bits, of each text; texts without shingles have zeros."""
    filled = begins[:-1] < begins[1:]
    out = np.zeros((len(begins) - 1, VALUES), np.uint16)
    if filled.any():
        for k in range(VALUES):
            least = np.minimum.reduceat((shingles ^ _FLIPS[k]) * _FACTORS[k], begins[:-1][filled])
            out[filled, k] = mix64(least.astype(np.uint64)) >> np.uint64(48)
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each text and band."""
    bands, key = values.reshape(len(values), BANDS, ROWS).astype(np.uint64), np.arange(BANDS, dtype=np.uint64) + _ODD
    for k in range(ROWS):
        key = mix64(key * _ODD + bands[:, :, k])
    return key.view(np.int64)


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """By number of values compared: matches needed for the pair to stay a candidate.

    With a uniform prior, the similarity after m matches of n has a Beta(m + 1, n - m + 1)
    posterior, which exceeds t as often as n + 1 draws of probability t give m successes or fewer.
    """
    needed = {}
    for n in range(2 * ROWS, VALUES + 1, 2 * ROWS):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)
        needed[n] = m
    return needed


def candidate_pairs(group: np.ndarray, side: np.ndarray, band: np.ndarray, values: np.ndarray,
                    needed: dict[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of rows of one group (rows are sorted by group) that survive the comparison.

    ``side`` is 0 for all rows of a group that is one block; a group of two blocks has sides 1 and 2,
    and pairs within one side belong to another group.
    """
    ends = np.searchsorted(group, group, "right")
    partners = ends - np.arange(len(group)) - 1
    reached = np.cumsum(partners)
    start = 0
    while start < len(group):
        before = reached[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(reached, before + PAIRS, "right")))
        count = partners[start:stop]
        x = np.repeat(np.arange(start, stop), count)
        y = x + 1 + np.arange(len(x)) - np.repeat(np.cumsum(count) - count, count)
        keep = (side[x] == 0) | (side[x] != side[y])
        x, y, matches, done = x[keep], y[keep], 0, 0
        for n, least in needed.items():
            matches = matches + (values[x, done:n] == values[y, done:n]).sum(1)
            alive = matches >= least
            x, y, matches, done = x[alive], y[alive], matches[alive], n
        agree = (values[x] == values[y]).reshape(len(x), BANDS, ROWS).all(2)
        first = agree.argmax(1) == band[x]
        if first.any():
            yield x[first], y[first]
        start = stop


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[inverse]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        inside = (column >= first) & (column < first + COLUMNS)
        present = np.zeros((len(sets), COLUMNS), np.float32)
        present[row[inside], column[inside] - first] = 1
        out += present @ present.T
    return out


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by key, i, j, cut between groups instead of within them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        groups = _group_numbers(table)
        last = int(np.searchsorted(groups, groups[-1])) if len(groups) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last).combine_chunks()
    if rest is not None and len(rest):
        yield rest


def _group_numbers(table: pa.Table) -> np.ndarray:
    keys = np.stack([table[c].to_numpy() for c in ("key", "i", "j")])
    return np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(0))]) if len(table) else np.zeros(0, int)


def _values(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, VALUES)


def _sketches(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_slices(batch.column("text")):
                shingles, begins = shingle_sets(offsets, data)
                sums = np.zeros((2, len(begins)), np.uint64)
                for k, salt in enumerate((1 << 32, 1 << 33)):
                    sums[k, 1:] = np.cumsum(mix64(shingles.astype(np.uint64) + np.uint64(salt)))[begins[1:] - 1] if len(shingles) else 0
                    sums[k, begins == 0] = 0
                digest = np.diff(sums).view(np.int64)
                values, n = signatures(shingles, begins), len(begins) - 1
                cut = lambda array, at: pa.array([array[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
                yield pa.record_batch([
                    batch.column("id").slice(first, n), pa.array(digest[0]), pa.array(digest[1]),
                    pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, pa.array(band_keys(values).ravel())),
                    cut(values, np.arange(n + 1)), cut(shingles, begins)],
                    ["id", "set_a", "set_b", "bands", "values", "shingles"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(sketch, f"id {texts.schema['id'].dataType.simpleString()}, set_a long, set_b long, "
                                    "bands array<long>, values binary, shingles binary")


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")


def similar_texts(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Per row: id, ``class_id`` (smallest id among all texts that links connect it to) and
    ``n_links``, the number of other documents whose similarity is ``threshold`` or more."""
    if threshold < 0.8:
        raise ValueError("the bands would miss pairs below a similarity of 0.8")
    on_workers(docs.sparkSession)
    needed = least_matches(threshold)
    sketches = stored(_sketches(docs, id_column, text_column), "sketches")
    id_type = sketches.schema["id"].dataType.simpleString()
    sets = stored(sketches.groupBy("set_a", "set_b").agg(F.min("id").alias("text_id"), F.count("*").alias("copies")), "sets")
    texts = stored(sketches.select("id", "bands", "values").join(
        sets.filter("set_a != 0 or set_b != 0").select(F.col("text_id").alias("id"), "copies"), "id"), "texts")

    banded = texts.select("id", F.posexplode("bands").alias("band", "key"))
    buckets = banded.groupBy("key").agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    members = (banded.join(buckets, "key").withColumn("own", own)
               .select("key", "band", "id", "own", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
               .select("key", "band", "id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("side")))

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            found = np.zeros(len(table), bool)
            for x, y in candidate_pairs(_group_numbers(table), table["side"].to_numpy(), table["band"].to_numpy(),
                                        _values(table["values"]), needed):
                found[x] = found[y] = True
            yield from table.filter(pa.array(found)).drop(["values"]).to_batches()

    kinds = f"key long, band int, id {id_type}, i int, j int, side int"
    ready = stored(_grouped(members.join(texts.select("id", "values"), "id").select(*members.columns, "values"))
                   .mapInArrow(promising, kinds), "candidates")

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            groups, ids = _group_numbers(table), table["id"]
            copies = table["copies"].to_numpy()
            shingles = [np.frombuffer(x, np.uint32) for x in table["shingles"].to_pylist()]
            links, centre = np.zeros(len(table), np.int64), np.arange(len(table))
            pairs = list(candidate_pairs(groups, table["side"].to_numpy(), table["band"].to_numpy(), _values(table["values"]), needed))
            x, y = (np.concatenate(p) for p in zip(*pairs)) if pairs else (np.zeros(0, int), np.zeros(0, int))
            order = np.argsort(groups[x], kind="stable")
            x, y = x[order], y[order]
            for part in np.split(np.arange(len(x)), np.flatnonzero(np.diff(groups[x])) + 1):
                if not len(part):
                    continue
                a, b = x[part], y[part]
                rows = np.unique(np.concatenate([a, b]))
                common = shared_shingles([shingles[r] for r in rows])[np.searchsorted(rows, a), np.searchsorted(rows, b)]
                sizes = np.array([len(shingles[r]) for r in rows])
                total = sizes[np.searchsorted(rows, a)] + sizes[np.searchsorted(rows, b)] - common
                linked = common >= threshold * total - 1e-6 * total
                a, b = a[linked], b[linked]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                while (centre[a] != centre[b]).any():
                    least = np.minimum(centre[a], centre[b])
                    np.minimum.at(centre, a, least)
                    np.minimum.at(centre, b, least)
            found = np.flatnonzero(links)
            yield pa.record_batch([ids.take(found).combine_chunks(), ids.take(centre[found]).combine_chunks(), pa.array(links[found])],
                                  ["id", "linked_to", "links"])

    whole = (ready.join(texts.select("id", "copies", "values"), "id").join(sketches.select("id", "shingles"), "id")
             .select("key", "i", "j", "band", "id", "side", "copies", "values", "shingles"))
    links = stored(_grouped(whole).mapInArrow(verified, f"id {id_type}, linked_to {id_type}, links long"), "links")

    roots = connected_components(links.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (sets.join(roots.withColumnRenamed("node", "text_id"), "text_id", "left")
               .join(counts.withColumnRenamed("id", "text_id"), "text_id", "left")
               .select("set_a", "set_b", F.coalesce("root", "text_id").alias("class_id"),
                       (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return sketches.select("id", "set_a", "set_b").join(classes, ["set_a", "set_b"]).select(
        F.col("id").alias(id_column), "class_id", "n_links")


def keep_one_of_similar(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each class of similar texts, that with the smallest id, null ids last."""
    rows = numbered(docs)
    classes = similar_texts(rows, threshold, ROW, text_column).join(rows.select(ROW, F.col(id_column).alias("id")), ROW)
    kept = classes.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", ROW))[ROW].alias(ROW))
    return rows.join(kept.select(ROW), ROW, "left_semi").select(docs.columns)
