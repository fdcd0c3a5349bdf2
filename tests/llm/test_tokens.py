"""Token ids: the prefix table against plain merging and tiktoken, and token files read back."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardwatch.llm import byte_bpe, token_files
from cardwatch.session import new_run_dir

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", None, " ", "a  b", "\n\n a\n b \t\n", "don't 'll x's", "日本語 テキスト　だ", "🙂 🙂🙂", "a" * 5000, " " * 50 + "x",
       "<|endoftext|> a", "\x1c \x1d a", "1234 $%^", "words " * 3000, "closing space ", "same", "same"]


@pytest.fixture(scope="module")
def pairs():
    with open(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), "rb") as file:
        return byte_bpe.BytePairs(byte_bpe.read_ranks(file.read()))


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60))
def test_encoding_equals_tiktoken_and_decodes(pairs, library, text):
    ids = pairs.encode(text)
    assert ids == library.encode_ordinary(text) and pairs.decode(ids) == text.encode()


@settings(max_examples=200, deadline=None)
@given(data=st.binary(min_size=1, max_size=40), more=st.binary(max_size=10), cut=st.tuples(st.integers(0, 40), st.integers(0, 40)))
def test_prefix_table_appends_and_edits_exactly(pairs, data, more, cut):
    table = byte_bpe.PrefixTable(pairs, data)
    assert table.ids() == pairs.merged(data)
    table.append(more)
    assert table.ids() == pairs.merged(data + more)
    start, stop = sorted(min(c, len(data + more)) for c in cut)
    table.replace(start, stop, b"edit")
    assert table.ids() == pairs.merged((data + more)[:start] + b"edit" + (data + more)[stop:])


def test_encoded_rows(spark, library):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(ODD)], "doc_id long, text string, ids string")
    path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    for row in byte_bpe.encode_texts(docs, path, with_ids=True).collect():
        ids = library.encode_ordinary(ODD[row.doc_id] or "")
        assert row.ids == ids and row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((ODD[row.doc_id] or "").encode()).hexdigest()
    assert byte_bpe.encode_texts(docs.filter("false"), path).count() == 0


@settings(max_examples=100, deadline=None)
@given(ids=st.lists(st.one_of(st.just(0), st.integers(0, 50_000), st.integers(0, 2**32 - 1)), max_size=300), repeat=st.sampled_from([1, 40]))
def test_packed_ids_round_trip(ids, repeat):
    ids = np.array(ids * repeat, np.uint32)
    words, blocks = token_files.pack_ids(ids)
    assert (token_files.unpack_ids(words, blocks, len(ids)) == ids).all()


def test_token_files_hold_all_documents_in_order(spark):
    path, tokenizer = new_run_dir(spark, "test"), os.path.join(FOLDER, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(7 * k, t) for k, t in enumerate(ODD)], "doc_id long, text string").repartition(4)
    token_files.write_token_files(docs, path, tokenizer)
    plain, start = Tokenizer.from_file(tokenizer), 0
    plain.encode_special_tokens = True
    for row, text in zip(token_files.read_token_files(spark, path).orderBy("doc_id").collect(), ODD, strict=True):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write_token_files(docs.filter("false"), path + "-empty", tokenizer)
    assert token_files.read_token_files(spark, path + "-empty").count() == 0
