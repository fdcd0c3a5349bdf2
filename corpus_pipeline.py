"""From raw documents to token ids: drop toxic texts, copies and near copies, mix sources, encode.

Each stage takes the documents that the stage before it kept and returns documents with the same
columns; the last returns token ids. ``run`` writes each stage's result to the cluster's shared
folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import byte_bpe, exact_dedup, ngram_join, queries, source_mix, toxicity
from cardwatch.llm.shared import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't likelier toxic than not, by a model learnt from the labelled ones."""
    model = toxicity.train_toxicity(docs, queries.table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, docs.columns, "toxicity of the text", "toxic sentences of the text")
    return scored.filter("`toxicity of the text` < 0.5").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return ngram_join.keep_one_of_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return source_mix.repeat_to_mix(docs, queries.cycling_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the text decoded from them."""
    return byte_bpe.encode_texts(docs, queries.tokenizer_path("byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.split()[0])
    return docs
