"""Models on held-out rows, and fingerprints on edited texts. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from cardwatch.llm.fingerprints import as_text, chunk_sets, fingerprint_texts, likeness
from cardwatch.llm.language_id import identify_languages
from cardwatch.llm.lm_scoring import score_texts
from cardwatch.llm.toxicity import score_toxicity, train_toxicity

DRAW = random.Random(2)


def prose(n, words=300, prefix="w"):
    return " ".join(f"{prefix}{min(DRAW.randrange(words), DRAW.randrange(words))}{DRAW.choice(['', '', '.'])}" for _ in range(n))


def test_toxicity_learns_sentences_from_documents(spark):
    insults = ["ughword", "badword"]  # stand for insults
    rows = []
    for k in range(1200):
        toxic = k % 4 == 0
        text = prose(60, 25) + (f" he is a {DRAW.choice(insults).upper()}!! " if toxic else " ") + prose(20, 25)
        rows.append((k, text, int(toxic), "clash"))
    rows += [(5000, None, None, ""), (5001, "", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = train_toxicity(docs, docs.filter("doc_id % 3 > 0").select("doc_id", "toxic"))
    got = score_toxicity(docs, model, ["doc_id", "toxic"]).filter("doc_id % 3 = 0 or doc_id >= 5000").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in got) and all(0 <= r.score <= 1 for r in got)
    assert all(re.search("UGHWORD|BADWORD", " ".join(r.toxic_sentences)) for r in got if r.toxic)
    assert score_toxicity(docs.filter("false"), train_toxicity(docs, docs.filter("false")), ["doc_id"]).count() == 0


def test_long_clean_texts_stay_clean(spark):
    rows = [(k, prose(60, 25) + (" he is a badword! " if k % 10 == 0 and k % 200 else " ") + prose(20, 25), int(k % 10 == 0)) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    # As many toxic as clean documents are drawn; a tenth of all are toxic, and one in 20 of those shows no reason.
    model = train_toxicity(docs, docs.select("doc_id", "toxic"), sample_per_label=300)
    texts = [". ".join(prose(6, 25) for _ in range(8000)), "", "fine. " * 50 + "he is a badword!"]
    got = score_toxicity(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model, ["doc_id"]).orderBy("doc_id").collect()
    assert got[0].score < 0.05 and got[1].score < 0.05 and got[2].score > 0.5
    assert [r.toxic_sentences for r in got] == [[], [], ["he is a badword!"]]


def test_fingerprints_survive_edits(spark):
    text = prose(2000)
    moved = "new start " + text[:3000] + " inserted " + text[3000:]
    same, shifted, other, empty = chunk_sets(pa.array([text, moved, prose(2000, prefix="x"), None]))
    assert likeness(same, shifted) > 0.9 > 0.1 > likeness(same, other) and likeness(same, same) == 1
    assert likeness(empty, empty) == 1 and likeness(same, empty) == 0 and as_text(empty) == ""
    rows = spark.createDataFrame([(1, text, text), (2, None, ""), (3, "é" * 5000, None)], "fingerprint long, text string, b string")
    got = fingerprint_texts(rows.withColumnRenamed("fingerprint", "doc_id"), "text", {"b": "b"}, ["doc_id"]).orderBy("doc_id").collect()
    assert [r.near_b for r in got] == [1, 1, 0] and got[0].fingerprint == got[0].b_fingerprint == as_text(same)


def test_short_texts_are_found_in_long_ones(spark):
    long = prose(8000)
    rows = spark.createDataFrame([(1, long[9000:13000], long), (2, "", long)], "doc_id long, text string, b string")
    part, empty = fingerprint_texts(rows, "text", {"b": "b"}, ["doc_id"]).orderBy("doc_id").collect()
    assert part.near_b < 0.2 > part.b_in and part.in_b > 0.8
    assert (empty.near_b, empty.in_b, empty.b_in) == (0, 1, 0)


def test_languages_are_told_apart(spark):
    docs = spark.createDataFrame([(k, prose(50, prefix=p), p) for k, p in enumerate(["foo", "bar"] * 30)], "doc_id long, text string, lang string")
    html = [(k, f"http://{p}{k % 3}.example.{p}/", f"<html lang='{p}'><script>{'bar ' * 99}</script><p>{prose(30, prefix=p)}")
            for k, p in enumerate(["foo", "bar", "foo"] * 20)]
    # The last have no text: markup and host decide. Null pages are decided by the counts of all pages.
    pages = spark.createDataFrame(html + [(90, "http://bar1.example.bar/", "<html lang=bar>"), (91, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r for r in identify_languages(pages, docs).collect()}
    assert len(got) == 62 and all(got[k].lang == p for k, p in enumerate(["foo", "bar", "foo"] * 20)) and got[90].lang == "bar"
    assert identify_languages(pages, docs.filter("false")).filter("lang is null").count() == 62


def test_pages_without_letters_are_decided_by_markup_and_host(spark):
    # Texts of the first language by name are the densest in spaces, which must not speak for it.
    docs = spark.createDataFrame([(k, prose(50, prefix=p).replace(" ", gap), p) for k, (p, gap) in enumerate([("bar", "     "), ("foo", " ")] * 30)],
                                 "doc_id long, text string, lang string")
    html = [(k, f"http://{p}{k % 3}.example.{p}/", f"<html lang='{p}'><p>{prose(30, prefix=p)}") for k, p in enumerate(["foo", "bar"] * 20)]
    bare = [(100 + k, f"http://foo{k % 3}.example.foo/", "<html lang='foo'>" + "<div> 1 </div>" * (k % 2 * 50)) for k in range(200)]
    pages = spark.createDataFrame(html + bare, "page_id long, url string, html string")
    got = {r.page_id: r for r in identify_languages(pages, docs).collect()}
    assert all(got[k].lang == "foo" and got[k].text_lang is None for k, _, _ in bare)
    assert all(got[k].lang == got[k].text_lang == p for k, p in enumerate(["foo", "bar"] * 20))


def test_language_model_scores(spark):
    rows = [(k, prose(40, 200, "le" if k % 2 else "th"), "clash") for k in range(400)] + [(900, None, ""), (901, "", ""), (902, "UNSEEN \x1c", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash string")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 > 0).collect()}
    tokens = {k: [*re.findall("[^\x20\x09-\x0d]+", (t or "").lower()), None] for k, t, _ in rows}
    counts = Counter(w for k, words in tokens.items() if k % 5 for w in words)
    total = sum(counts.values())
    for k, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert abs(got[k].base_score - base) < 1e-3
    held_out = [got[k] for k in range(0, 400, 5)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert score_texts(docs, F.lit(False)).count() == len(rows)


def test_language_model_learns_from_every_document(spark):
    # The ids that hash highest are in a language of their own, in which each word tells the next.
    ids = [r.id for r in spark.range(2400).orderBy(F.xxhash64("id")).collect()]
    rows = [(k, prose(40, 200) if n < 1600 else " ".join(f"x{(k + j) % 50}" for j in range(40))) for n, k in enumerate(ids)]
    late = [r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True)).collect() if r.doc_id in set(ids[1600:])]
    assert len(late) == 800 and sum(r.score for r in late) > 0.8 * sum(r.base_score for r in late)
