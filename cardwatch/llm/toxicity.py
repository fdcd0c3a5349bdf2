"""Toxicity by multiple-instance learning: only documents have labels, but sentences are scored.

A sentence is toxic with probability ``sigmoid(BIAS + sum of its words' weights)``, as far as that
exceeds what a sentence without such words would get; a document is toxic if any sentence is
(noisy-or), or by a small leak, which stands for whatever words don't explain. The leak counts once
for a document, so a clean text stays clean however long it is. Training fits the sentence weights
to document labels, so the sentences that make a document toxic can be named afterwards.

The model is fitted on a bounded sample of labelled documents (``sample_per_label`` of each label,
chosen by a hash of the id), in which each label weighs as much as among all labelled documents;
every document is scored, over its whole text.

Defined results: null and empty texts get the leak alone; without labels of both kinds every text
scores the share of toxic labels (0 if there are none), and no sentence is named.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shared import on_workers
from cardwatch.llm.text_arrays import LETTERS, hash_words, text_slices

#: Bytes that end a sentence: line feed ! . ?
SENTENCE_ENDS = np.zeros(256, bool)
SENTENCE_ENDS[[10, 33, 46, 63]] = True

SLOTS = 1 << 20
#: What the words of a sentence must outweigh for it to be likelier toxic than not.
BIAS = -4.0
#: Pull of every weight towards 0, in documents for each unit of weight.
PENALTY = 0.5


@dataclass
class SentenceModel:
    """Weights of the words that matter, by hash, and the leak of every document.

    Leak and evidence are negative logs of the probability that a document is clean.
    """

    leak: float
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def __post_init__(self):
        order = np.argsort(self.words)
        self.words, self.weights = self.words[order], self.weights[order]
        self.possible = np.zeros(SLOTS, bool)
        self.possible[self.words & np.uint64(SLOTS - 1)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` of words with a weight, and their index in ``words``."""
        maybe = np.flatnonzero(self.possible[hashes & np.uint64(SLOTS - 1)])
        if not len(maybe):
            return maybe, maybe
        index = np.minimum(np.searchsorted(self.words, hashes[maybe]), len(self.words) - 1)
        same = self.words[index] == hashes[maybe]
        return maybe[same], index[same]


def sentence_evidence(z: np.ndarray) -> np.ndarray:
    """What sentences add to a document's evidence; nothing if their words don't speak for toxicity."""
    return np.maximum(np.logaddexp(0, z) - np.logaddexp(0, BIAS), 0)


def split_sentences(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the sentence of each word, and the first byte of each sentence with words."""
    words = hash_words(offsets, data, LETTERS, lower=True)
    ends = np.searchsorted(np.flatnonzero(SENTENCE_ENDS[data]), words.starts)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.offsets))
    new = np.ones(len(ends), bool)
    new[1:] = (ends[1:] != ends[:-1]) | (text[1:] != text[:-1])
    return words.hashes, np.cumsum(new) - 1, words.starts[new]


def fit_sentence_model(labels: np.ndarray, documents: list[np.ndarray], sentences: list[np.ndarray],
                       toxic_share: float | None = None, most_words: int = 4096, steps: int = 400) -> SentenceModel:
    """Fit the noisy-or model to documents given as word hashes and each word's sentence number.

    ``toxic_share`` is the share of toxic documents where these were drawn from, if it is another.

    Words are chosen by how much more often toxic documents hold them than chance explains; rare
    words can't pass, so single documents aren't learnt by heart.
    """
    labels = np.asarray(labels, float)
    toxic = labels.sum()
    counts = np.array([s[-1] + 1 if len(s) else 1 for s in sentences], float)
    if not 0 < toxic < len(labels):
        rate = labels.mean() if len(labels) else 0.0
        return SentenceModel(30.0 if rate else 0.0)
    present = [np.unique(d) for d in documents]
    words, inverse = np.unique(np.concatenate(present), return_inverse=True)
    label = np.repeat(labels, [len(p) for p in present])
    in_all, in_toxic = np.bincount(inverse), np.bincount(inverse, weights=label)
    share = toxic / len(labels)
    surprise = (in_toxic - in_all * share) / np.sqrt(in_all * share * (1 - share))
    surprise[in_all < 5] = 0
    chosen = np.argsort(-np.abs(surprise), kind="stable")[:most_words]
    vocabulary = np.sort(words[chosen[np.abs(surprise[chosen]) > 4]])
    true_share = share if toxic_share is None else toxic_share
    importance = np.where(labels > 0, true_share / share, (1 - true_share) / (1 - share))
    importance /= importance.min()  # no document weighs less against the penalty on weights than one
    # One row per (sentence, word) with a chosen word; all other sentences add nothing.
    first = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    rows, columns = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, (d, s) in enumerate(zip(documents, sentences)):
        if len(d) and len(vocabulary):
            at = np.minimum(np.searchsorted(vocabulary, d), len(vocabulary) - 1)
            hit = vocabulary[at] == d
            rows.append(first[k] + s[hit])
            columns.append(at[hit])
    cells = np.unique(np.stack([np.concatenate(rows), np.concatenate(columns)]), axis=1)
    active, row = np.unique(cells[0], return_inverse=True)
    column, document = cells[1], np.searchsorted(first, active, "right") - 1
    weights, leak = np.zeros(len(vocabulary)), np.log(true_share)  # the leak's logarithm
    state = [np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)]
    for step in range(1, steps + 1):
        z = BIAS + np.bincount(row, weights[column], minlength=len(active))
        none_toxic = np.bincount(document, sentence_evidence(z), minlength=len(labels)) + np.exp(leak)
        any_toxic = -np.expm1(-none_toxic)
        pull = importance * np.where(labels > 0, -np.exp(-none_toxic) / np.maximum(any_toxic, 1e-9), 1.0)
        by_sentence = np.where(z >= BIAS, pull[document] / (1 + np.exp(-z)), 0)
        slope = np.append(np.bincount(column, by_sentence[row], minlength=len(weights)) + PENALTY * weights,
                          pull.sum() * np.exp(leak)) / len(labels)
        state[0] = 0.9 * state[0] + 0.1 * slope
        state[1] = 0.99 * state[1] + 0.01 * slope**2
        move = 0.1 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights, leak = weights - move[:-1], leak - move[-1]
    return SentenceModel(float(np.exp(leak)), vocabulary, weights)


def score_sentences(model: SentenceModel, column: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
    """Score of each text of a string column, and its sentences that are likelier toxic than not."""
    scores, found = np.zeros(len(column)), [[] for _ in range(len(column))]
    for first, offsets, data in text_slices(column):
        hashes, sentence, starts = split_sentences(offsets, data)
        text = np.searchsorted(offsets, starts, "right") - 1
        at, index = model.find(hashes)
        cells = np.unique(np.stack([sentence[at], index]), axis=1)
        active, row = np.unique(cells[0], return_inverse=True)
        z = BIAS + np.bincount(row, model.weights[cells[1]], minlength=len(active))
        safe = np.bincount(text[active], sentence_evidence(z), minlength=len(offsets) - 1) + model.leak
        scores[first:first + len(safe)] = -np.expm1(-safe)
        for k in active[z > 0]:
            end = offsets[text[k] + 1]
            if k + 1 < len(starts):
                end = min(end, starts[k + 1])
            found[first + text[k]].append(data[starts[k]:end].tobytes().decode("utf-8", "replace").strip())
    return scores, found


def _sample(docs: DataFrame, labels: DataFrame, id_column: str, per_label: int):
    """Collect labels, word hashes and sentence numbers of at most ``2 * per_label`` documents."""
    ordered = labels.select(F.col(id_column), F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64(id_column), id_column)
    chosen = ordered.filter("toxic = 1").limit(per_label).union(ordered.filter("toxic = 0").limit(per_label))
    texts = docs.select(id_column, "text").join(F.broadcast(chosen), id_column).select("toxic", "text")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sentences = [], []
            for _, offsets, data in text_slices(batch.column("text"), limit=0):
                h, s, _ = split_sentences(offsets, data)
                words.append(h.tobytes())
                sentences.append(s.astype(np.int32).tobytes())
            yield pa.record_batch([batch.column("toxic"), pa.array(words, pa.binary()), pa.array(sentences, pa.binary())],
                                  ["toxic", "words", "sentences"])

    rows = texts.mapInArrow(hashed, "toxic int, words binary, sentences binary").toArrow()
    return (rows["toxic"].to_numpy(), [np.frombuffer(x.as_buffer(), np.uint64) for x in rows["words"]],
            [np.frombuffer(x.as_buffer(), np.int32) for x in rows["sentences"]])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                   sample_per_label: int = 4000) -> SentenceModel:
    """Learn from documents that ``labels`` (id, toxic 0 or 1; nulls ignored) marks."""
    on_workers(docs.sparkSession)
    toxic_share = labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    return fit_sentence_model(*_sample(docs, labels, id_column, sample_per_label), toxic_share)


def score_toxicity(docs: DataFrame, model: SentenceModel, keep: list[str], score_name: str = "score",
                   sentences_name: str = "toxic_sentences") -> DataFrame:
    """The columns ``keep`` of every row, with its score (0 to 1) and the sentences likelier toxic than not."""
    on_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = list(dict.fromkeys([*keep, "text"]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, found = score_sentences(shared.value, batch.column("text"))
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(scores), pa.array(found, pa.list_(pa.string()))],
                                  [*keep, score_name, sentences_name])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(keep).schema)
    return docs.select(columns).mapInArrow(scored, f"{types}, `{score_name}` double, `{sentences_name}` array<string>")
