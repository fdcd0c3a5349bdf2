"""Score texts by a recurrent language model and by word frequencies of the whole training corpus.

Word counts cover every training document. A table of at most ``COMMON`` common words goes to all
workers; occurrences of other words meet their counts in a join, which no hot key can skew, since
the hot words are in the table. The recurrent model predicts common words themselves and, for the
rest, the form of the word; the word within its form follows the corpus counts. So the model's
probabilities cover any text. It learns from every training document: in each of ``ROUNDS`` rounds
all partitions go on from the same weights with their part of the documents, and the weights that
they reach are averaged by the number of tokens read. A small corpus is read in more than one round.

Defined results: null counts as empty; an empty text is its end token alone; without training
documents all counts are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.gated_model import FORMS, WORDS, GatedModel
from cardwatch.llm.shared import on_workers, stored
from cardwatch.llm.text_arrays import NOT_SPACE, hash_words, text_slices

COMMON, SLOTS = 1 << 19, 1 << 21
#: Rounds of training, and parts that the documents are dealt to for them.
ROUNDS, PARTS = 8, 4096
#: Tokens that a round reads at least, if there are as many; least in a partition; held at once in training.
ROUND_TOKENS, PARTITION_TOKENS, CHUNK_TOKENS = 2_000_000, 1_000_000, 1_000_000
#: Stands for the end of a text among the word hashes.
END = np.uint64(1)


def read_tokens(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and form of each token of some texts, an end token after each, and where the texts begin.

    A word's form is given by its last two bytes.
    """
    words = hash_words(offsets, data, NOT_SPACE, lower=True)
    begins = words.offsets + np.arange(len(offsets))
    hashes = np.full(begins[-1], END)
    forms = np.zeros(begins[-1], np.uint8)
    at = np.arange(len(words.hashes)) + np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
    last = words.starts + words.lengths - 1
    before = np.where(words.lengths > 1, data[np.maximum(last - 1, 0)], 0).astype(np.uint32)
    hashes[at] = words.hashes
    forms[at] = ((data[last].astype(np.uint32) * 257 + before) * np.uint32(2654435761)) >> np.uint32(26)
    return hashes, forms, begins


class CommonWords:
    """Counts and tokens of common words by hash. Where two share a slot, the rarer is left out."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, form_totals: np.ndarray):
        order = np.lexsort((hashes, counts))
        hashes, counts = hashes[order], counts[order]
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        self.hashes, self.logs = np.zeros(SLOTS, np.uint64), np.zeros(SLOTS, np.float32)
        self.tokens = np.full(SLOTS, -1, np.int16)
        self.hashes[slot], self.logs[slot] = hashes, np.log10(counts + 0.1)
        top = np.flatnonzero(self.hashes[slot] == hashes)[::-1]
        top = np.concatenate([top[hashes[top] == END], top[hashes[top] != END]])[:WORDS]
        self.tokens[slot[top]] = np.arange(len(top))
        self.size, self.form_logs = len(top), np.log10(form_totals)

    def find(self, hashes: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word: whether it is in the table, log10 of its count + 0.1 there, and its token."""
        slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
        known = self.hashes[slot] == hashes
        token = np.where(known, self.tokens[slot], -1).astype(np.int64)
        return known, np.where(known, self.logs[slot], 0), np.where(token < 0, WORDS + forms.astype(np.int64), token)


def count_words(docs: DataFrame) -> DataFrame:
    """hash, form and n, the occurrences of each distinct token of all texts of ``docs``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, offsets, data in text_slices(batch.column("text")):
                hashes, forms, _ = read_tokens(offsets, data)
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                parts.append((words, forms[first], n))
            if parts:
                hashes, forms, n = (np.concatenate(x) for x in zip(*parts))
                words, first, which = np.unique(hashes, return_index=True, return_inverse=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(forms[first].astype(np.int32)),
                                       pa.array(np.bincount(which, n).astype(np.int64))], ["hash", "form", "n"])

    return (docs.select("text").mapInArrow(counted, "hash long, form int, n long")
            .groupBy("hash").agg(F.max("form").alias("form"), F.sum("n").alias("n")))


def _common(counts: DataFrame) -> CommonWords:
    """The common words: all with a count of at least some bound, which leaves ``COMMON`` or fewer."""
    size = F.floor(F.log2("n") * 16)
    least, words = 0, 0
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        words += row["count"]
        if words > COMMON:
            least = row["size"] + 1
            break
    rows = counts.filter(size >= least).select("hash", "n").toArrow()
    totals = np.full(FORMS, 0.1)
    hashes, n = rows["hash"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    table = CommonWords(hashes, n, totals)
    # What the forms stand for: every word that has no token of its own.
    named = table.hashes[table.tokens >= 0].view(np.int64).tolist()
    by_form = counts.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    for row in by_form:
        totals[row["form"]] += row["n"] + 0.1 * row["words"]
    for row in counts.filter(F.col("hash").isin(named)).select("form", "n").collect() if named else []:
        totals[row["form"]] -= row["n"] + 0.1
    return CommonWords(hashes, n, np.maximum(totals, 0.1))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The tokens of whole texts, about ``CHUNK_TOKENS`` at a time."""
    texts, size = [], 0
    for batch in batches:
        for text in batch.column("tokens"):
            texts.append(np.frombuffer(text.as_buffer(), np.int16))
            size += len(texts[-1])
            if size >= CHUNK_TOKENS:
                yield np.concatenate(texts).astype(np.int64)
                texts, size = [], 0
    if texts:
        yield np.concatenate(texts).astype(np.int64)


def train_model(texts: DataFrame, total: int, words: int, end: int) -> GatedModel:
    """Fit the recurrent model to all ``texts`` (id, tokens), which have ``total`` tokens."""
    spark, model = texts.sparkSession, GatedModel(words)
    if not total:
        return model
    partitions = max(1, min(total // PARTITION_TOKENS, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    place = F.xxhash64("id", "tokens")
    dealt = stored(texts.select(F.pmod(place, F.lit(PARTS)).alias("part"), place.alias("place"), "tokens")
                   .repartition(partitions, "place").sortWithinPartitions("part", "place"), "training-tokens")
    share = -(-PARTS * max(total, ROUNDS * min(total, ROUND_TOKENS)) // (ROUNDS * total))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, weights = 0, 0.0
        for batch in batches:
            for n, values in zip(batch.column("read").to_pylist(), batch.column("weights")):
                read, weights = read + n, weights + np.frombuffer(values.as_buffer(), np.float64)
        if read:
            yield pa.record_batch([pa.array([read]), pa.array([weights.tobytes()], pa.binary())], ["read", "weights"])

    for k in range(ROUNDS):
        shared, rate = spark.sparkContext.broadcast(model), 0.01 * (1 - 0.9 * k / (ROUNDS - 1))

        def trained(batches: Iterator[pa.RecordBatch], shared=shared, rate=rate) -> Iterator[pa.RecordBatch]:
            own = deepcopy(shared.value)
            read = own.train(_chunks(batches), end, rate)
            if read:
                yield pa.record_batch([pa.array([read]), pa.array([(own.packed().astype(np.float64) * read).tobytes()], pa.binary())],
                                      ["read", "weights"])

        kinds = "read long, weights binary"
        turn = F.pmod(F.col("part") - k * PARTS // ROUNDS, F.lit(PARTS)) < share
        sums = dealt.filter(turn).select("tokens").mapInArrow(trained, kinds).repartition(4).mapInArrow(summed, kinds).toArrow()
        if len(sums):
            model.unpack(sum(np.frombuffer(x.as_buffer(), np.float64) for x in sums["weights"]) / sum(sums["read"].to_pylist()))
    return model


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``docs`` (id, text): id, n_tokens, n_known (in the training documents), train_tokens,
    base_score (log10 probability by word frequency) and ``score`` (by the recurrent model).

    ``training`` tells which rows to learn from.
    """
    spark = docs.sparkSession
    on_workers(spark)
    learnt = docs.filter(training)
    counts = stored(count_words(learnt), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table = _common(counts)
    words = spark.sparkContext.broadcast(table)

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, offsets, data in text_slices(batch.column("text"), limit=0):
                hashes, forms, _ = read_tokens(offsets, data)
                found.append(words.value.find(hashes, forms)[2].astype(np.int16).tobytes())
            yield pa.record_batch([batch.column("id"), pa.array(found, pa.binary())], ["id", "tokens"])

    end, id_type = 0, docs.schema[id_column].dataType.simpleString()
    texts = learnt.select(F.col(id_column).alias("id"), "text").mapInArrow(tokens, f"id {id_type}, tokens binary")
    model = train_model(texts, total, table.size, end)
    trained = spark.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, known, base, rest, rare, cuts, ids = [], [], [], [], [], [np.zeros(1, np.int64)], []
            for _, offsets, data in text_slices(batch.column("text")):
                hashes, forms, begins = read_tokens(offsets, data)
                common, logs, token = words.value.find(hashes, forms)
                formed = token >= WORDS
                sizes.append(np.diff(begins))
                known.append(np.add.reduceat(common, begins[:-1], dtype=np.int64))
                base.append(np.add.reduceat(logs, begins[:-1], dtype=np.float64))
                rest.append(np.add.reduceat(np.where(formed, logs - words.value.form_logs[forms], 0), begins[:-1]))
                rare.append(hashes[~common])
                cuts.append(cuts[-1][-1] + np.cumsum(np.add.reduceat(~common, begins[:-1], dtype=np.int64)))
                ids.append(token.astype(np.int16))
            if not sizes:
                continue
            sizes, ids = np.concatenate(sizes), np.concatenate(ids)
            log = trained.value.score(ids, np.append(0, np.cumsum(sizes)), end) / np.log(10)
            yield pa.record_batch([
                batch.column("row"), batch.column("id"), pa.array(sizes), pa.array(np.concatenate(known)), pa.array(np.concatenate(base)),
                pa.array(log + np.concatenate(rest)),
                pa.ListArray.from_arrays(pa.array(np.concatenate(cuts).astype(np.int32)), pa.array(np.concatenate(rare).view(np.int64)))],
                ["row", "id", "n_tokens", "known", "base", "model", "rare"])

    scores = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), "text").mapInArrow(
        scored, f"row long, id {id_type}, n_tokens long, known long, base double, model double, rare array<long>"), "scores")
    rare = (scores.select("row", F.explode("rare").alias("hash")).join(counts.select("hash", "n"), "hash", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("rare_log")))
    more = F.coalesce("rare_log", F.lit(0.0))
    norm = float(np.log10(total + 0.1 * (distinct + 1)))
    return scores.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_column), "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + more - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("model") + more).alias("score"))
