"""Texts taken one at a time, with several empty ones in a row. All texts are made up for the tests."""

import pyarrow as pa
import pytest

from cardwatch.llm.language_id import fit_languages
from cardwatch.llm.text_arrays import text_slices
from cardwatch.llm.toxicity import train_toxicity


@pytest.fixture(scope="module")
def docs(spark):
    """Documents of one partition, most of them empty: every filled one follows empty ones of another language."""
    texts = [(3 * k + j, text, lang) for k in range(40) for j, (text, lang) in enumerate([("", "aa"), (None, "aa"), (f"word{k} clown", "bb")])]
    return spark.createDataFrame(texts, "doc_id long, text string, lang string").coalesce(1)


def test_a_limit_of_0_gives_every_row():
    column = pa.array(["x", "", None, "", "hello", None, ""])
    got = [(first, len(offsets) - 1, data.tobytes()) for first, offsets, data in text_slices(column, limit=0)]
    assert got == [(0, 1, b"x"), (1, 1, b""), (2, 1, b""), (3, 1, b""), (4, 1, b"hello"), (5, 1, b""), (6, 1, b"")]


def test_toxicity_trains_on_neighbouring_empty_texts(docs):
    model = train_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id % 3 = 2) as toxic"))
    assert len(model.words)


def test_empty_texts_do_not_shift_languages(docs):
    languages, table = fit_languages(docs)
    # Nothing was read in the language whose texts are all empty, so no trigram stands out there.
    by_name = {name: table[k] for k, name in enumerate(languages)}
    assert by_name["bb"].max() > by_name["bb"].min()
    assert "aa" not in by_name or by_name["aa"].max() == by_name["aa"].min()
