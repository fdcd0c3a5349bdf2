"""Language of web pages by fusing evidence with Bayes' rule.

Four kinds of evidence are combined: the text (byte trigrams under a model of each language), the
language that the markup declares, the last label of the host, and what other pages of the host are
written in. How far a declaration or a suffix can be trusted is counted in the data, by the language
that the text alone suggests. Host priors are smoothed hierarchically: a host leans on its domain,
the domain on all pages, the more so the fewer pages it has.

The trigram models are fitted on a bounded sample, ``sample_per_language`` labelled documents of each
language; all counts are over every page.

Defined results: null pages and pages whose text has no letters are decided by the other evidence,
have no ``text_lang`` and count nowhere; null urls share an empty host; without labelled documents
the language is null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.shared import on_workers, stored
from cardwatch.llm.text_arrays import LETTERS, text_slices
from cardwatch.llm.url_filter import url_host

SLOTS = 1 << 16
#: Neighbouring trigrams say nearly the same, so a text counts as at most this many independent ones.
INDEPENDENT = 40
#: Pages that a broader level's languages weigh in a narrower one.
SMOOTHING = 5.0

_LETTER = np.where(LETTERS, np.arange(256), 32).astype(np.uint32)
_LETTER[65:91] += 32


def trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot of the three bytes that end at each byte, for those with a letter, and the places of these bytes.

    Whatever isn't a letter counts as a space.
    """
    padded = np.concatenate([np.full(2, 32, np.uint32), _LETTER[data]])
    a, b, c = padded[:-2], padded[1:-1], padded[2:]
    at = np.flatnonzero((a != 32) | (b != 32) | (c != 32))
    return ((a[at] * 65599 + b[at]) * 65599 + c[at]) * np.uint32(2654435761) >> np.uint32(16), at


def visible_text(html: Column) -> Column:
    """A page's text without markup, scripts, styles and comments."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """The language of the html element's lang attribute, without region; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)), F.lit(""))


def fit_languages(labelled: DataFrame, sample_per_language: int = 300) -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of each trigram slot in each, from text and lang columns."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").filter("lang is not null").withColumn("n", F.row_number().over(order))
              .filter(F.col("n") <= sample_per_language).select("doc_id"))
    rows = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, (_, _, data) in zip(batch.column("lang").to_pylist(), text_slices(batch.column("text"), limit=0)):
                sums[lang] = sums.get(lang, 0) + np.bincount(trigrams(data)[0], minlength=SLOTS)
        for lang, counts in sums.items():
            slots = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(counts[slots])], ["lang", "slot", "n"])

    counts = rows.mapInArrow(counted, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), SLOTS), 0.5)
    table[[languages.index(x) for x in counts["lang"]], counts["slot"].astype(int)] += counts["n"]
    return languages, np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def _by_language(guess: Column, languages: int) -> Column:
    """Number of rows for each guessed language, as an array; null guesses count for none."""
    return F.array(*(F.count_if(guess == k).cast("double") for k in range(languages)))


def _lean(counts: str, broader: str) -> Column:
    """Shares of languages among some pages, leaning on those of a broader level."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, broader, lambda n, p: (n + SMOOTHING * p) / (total + SMOOTHING))


def identify_languages(pages: DataFrame, labelled: DataFrame, sample_per_language: int = 300) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, ``lang``, its ``probability``, and what the
    text alone (``text_lang``) and the markup (``declared``) say. ``labelled`` has doc_id, text, lang."""
    on_workers(pages.sparkSession)
    languages, table = fit_languages(labelled, sample_per_language)
    if not languages:
        return pages.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lit(None).cast("string").alias("text_lang"), declared_language(F.col("html")).alias("declared"))
    model, n = pages.sparkSession.sparkContext.broadcast(table), len(languages)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros((len(batch), n))
            for first, offsets, data in text_slices(batch.column("text")):
                slots, at = trigrams(data)
                begins = np.searchsorted(at, offsets)
                filled = np.flatnonzero(np.diff(begins))
                sizes = np.diff(begins)[filled]
                for k in range(n):
                    if len(filled):
                        mean = np.add.reduceat(model.value[k][slots].astype(np.float64), begins[filled]) / sizes
                        out[first + filled, k] = mean * np.minimum(sizes, INDEPENDENT)
            arrays = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * n, pa.array(out.ravel()))
            yield pa.record_batch([*(batch.column(c) for c in kept), arrays], [*kept, "text_says"])

    kept = ["page_id", "host", "declared"]
    seen = pages.select("page_id", url_host(F.col("url")).alias("host"), declared_language(F.col("html")).alias("declared"),
                        visible_text(F.col("html")).alias("text"))
    scored = stored(seen.mapInArrow(likelihoods, f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, "
                                                 "declared string, text_says array<double>")
                    # Only texts without letters have no log probability below 0.
                    .withColumn("guess", F.when(F.array_max("text_says") < 0,
                                                F.array_position("text_says", F.array_max("text_says")).cast("int") - 1))
                    .withColumn("suffix", F.substring_index("host", ".", -1))
                    .withColumn("domain", F.substring_index("host", ".", -2)), "page-evidence")
    guess = F.col("guess")
    everywhere = scored.agg(_by_language(guess, n)).first()[0]
    shares = [(x or 0.0) / max(1.0, sum(y or 0.0 for y in everywhere)) for x in everywhere]
    overall = F.array(*(F.lit((s * 1000 + 1) / (1000 + n)) for s in shares))
    hosts = scored.groupBy("host", "domain").agg(_by_language(guess, n).alias("of_host"))
    domains = hosts.groupBy("domain").agg(F.array(*(F.sum(F.col("of_host")[k]) for k in range(n))).alias("of_domain"))
    priors = (hosts.join(domains.withColumn("of_domain", _lean("of_domain", overall)), "domain")
              .select("host", _lean("of_host", "of_domain").alias("prior")))

    def trust(column: str) -> DataFrame:
        """How much likelier each language is among the pages with a value than among all pages."""
        counted = scored.groupBy(column).agg(_by_language(guess, n).alias("counts"))
        return counted.select(column, F.zip_with(_lean("counts", overall), overall, lambda p, q: F.log(p / q)).alias(f"{column}_says"))

    says = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.get("text_says", k) + F.log(F.get("prior", k))
                       + F.get("declared_says", k) + F.get("suffix_says", k))
    fused = (scored.join(priors, "host").join(trust("declared"), "declared").join(trust("suffix"), "suffix")
             .withColumn("says", says).withColumn("most", F.array_max("says")))
    names = F.array(*map(F.lit, languages))
    return fused.select(
        "page_id", F.get(names, F.array_position("says", F.col("most")).cast("int") - 1).alias("lang"),
        (1 / F.aggregate("says", F.lit(0.0), lambda a, b: a + F.exp(b - F.col("most")))).alias("probability"),
        F.get(names, guess).alias("text_lang"), "declared")
