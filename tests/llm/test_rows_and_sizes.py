"""Repeated and null ids lose and multiply no row; small sources meet their targets. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

from cardwatch.llm import shared, source_mix
from cardwatch.llm.exact_dedup import drop_equal_texts
from cardwatch.llm.ngram_join import keep_one_of_similar
from cardwatch.llm.source_mix import mix_sources, repeat_to_mix


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(0, "text a", "x"), (1, "text a", "x"), (1, "text b", "x"), (1, "text b", "x"), (None, "text c", "x"), (None, "text d", "x"),
            (None, "text  d", None), (7, "text d", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def test_one_row_of_each_text_stays(docs):
    assert sorted(r.text for r in drop_equal_texts(docs).collect()) == ["text  d", "text a", "text b", "text c"]
    assert sorted(r.text.replace("  ", " ") for r in keep_one_of_similar(docs).collect()) == ["text a", "text b", "text c", "text d"]
    assert {(r.doc_id, r.text) for r in keep_one_of_similar(docs).collect()} >= {(0, "text a"), (7, "text d"), (None, "text c")}


def test_rows_are_repeated_by_themselves(docs, spark):
    weights = spark.createDataFrame([("x", 3), (None, 1)], "source string, weight int")
    got = Counter(tuple(r) for r in repeat_to_mix(docs, weights).collect())
    want = Counter(tuple(r) for r in docs.filter("source = 'x'").collect())
    assert {k: n for k, n in got.items() if k[2]} == want


def test_texts_are_not_stored_to_be_repeated(docs, spark, monkeypatch):
    columns, store = set(), shared.stored

    def watched(df, purpose):
        columns.update(df.columns)
        return store(df, purpose)

    monkeypatch.setattr(shared, "stored", watched)
    monkeypatch.setattr(source_mix, "stored", watched)
    assert repeat_to_mix(docs, spark.createDataFrame([("x", 1)], "source string, weight int")).count()
    assert "size" in columns and "text" not in columns


def test_small_sources_meet_their_targets(spark):
    draw = random.Random(2)
    sizes = [[10, 19], *([draw.randint(1, 30) for _ in range(draw.randint(2, 4))] for _ in range(2))]
    for some in sizes:
        rows = [(100 * k + j, "word", str(k)) for k, size in enumerate(some) for j in range(size)]
        weights = spark.createDataFrame([(str(k), k + 1) for k in range(len(some))], "source string, weight int")
        mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(2), weights).collect()
        for k in range(len(some)):
            part = [r for r in mixed if r.doc_id // 100 == k]
            assert abs(sum(r.taken for r in part) - part[0].target) <= 0.5 and all(r.taken <= 3 for r in part)
