"""Ready-to-run corpus jobs over a folder of Parquet tables: ``documents`` (doc_id, text, lang, source),
``labels`` (doc_id, toxic), ``pages`` (page_id, url, html)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm import (byte_bpe, exact_dedup, language_id, lm_scoring, ngram_join, packing, phrases,
                           source_mix, token_files, toxicity, url_filter)
from cardwatch.session import new_run_dir

#: Hosts with path prefixes that are allowed or blocked whatever the mined rules say.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One input table."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def in_fold(folds: int, id_column: str = "doc_id") -> Column:
    """True for the held-out fold: documents whose hashed id is divisible by ``folds``."""
    return F.crc32(F.col(id_column).cast("string")) % folds == 0


def tokenizer_path(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of near copies of every document."""
    return ngram_join.similar_texts(table(spark, sf_dir, "documents"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt outside the held-out fifth."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = toxicity.train_toxicity(docs, labels.filter(~in_fold(5)))
    return toxicity.score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", in_fold(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_sentences")


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as packed token ids and return each document's place and checksum from the files."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last; one row per source."""
    sources = docs.select("source").distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((place - 1) % 3 + 1).alias("weight"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix as large as the corpus takes of each document."""
    docs = table(spark, sf_dir, "documents")
    return source_mix.mix_sources(docs, cycling_weights(docs))


def byte_pair_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    return byte_bpe.encode_texts(table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space."""
    return exact_dedup.equal_texts(table(spark, sf_dir, "documents"))


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(table(spark, sf_dir, "pages"), URL_RULES)


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every page, with text models learnt from the documents."""
    return language_id.identify_languages(table(spark, sf_dir, "pages"), table(spark, sf_dir, "documents"))


def model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document by a language model learnt outside the held-out tenth."""
    scores = lm_scoring.score_texts(table(spark, sf_dir, "documents"), ~in_fold(10))
    return scores.select("doc_id", in_fold(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place and checksum of every piece of every document in sequences of 2048 token ids."""
    packed = packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best collocations of every language of the documents."""
    return phrases.collocations(table(spark, sf_dir, "documents"))
