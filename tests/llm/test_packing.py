"""Packing: first fit against a plain search, and every id found again in exactly one place. All texts are made up for the tests."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardwatch.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=200, deadline=None)
@given(sizes=st.lists(st.integers(1, 64), min_size=1, max_size=120))
def test_first_fit_equals_a_plain_search_and_packing_leaves_no_gap(sizes):
    free, want = [64] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        want[item] = next(k for k, room in enumerate(free) if room >= sizes[item])
        free[want[item]] -= sizes[item]
    assert packing.first_fit_decreasing(np.array(sizes), 64).tolist() == [want[k] for k in range(len(sizes))]

    parts = sorted(zip(*(x.tolist() for x in packing.pack_pieces(np.array(sizes), 64))), key=lambda part: part[3:])
    used, pieces = {}, {}
    for piece, first, length, sequence, offset in parts:
        assert length > 0 and used.get(sequence, 0) == offset
        used[sequence] = offset + length
        pieces.setdefault(piece, []).extend(range(first, first + length))
    assert {k: sorted(v) for k, v in pieces.items()} == {k: list(range(n)) for k, n in enumerate(sizes)}
    assert all(n == 64 or n < 64 and n & (n - 1) == 0 for n in used.values())


def test_packed_documents_hold_every_id_once(spark):
    texts = ["", None, "a b", "same", "same", "long text. " * 3000, "x" * 9000, *(f"number {k} " * (k % 90) for k in range(300))]
    docs = spark.createDataFrame([(k // 2, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(5)
    rows = packing.pack_documents(docs, TOKENIZER, length=256).collect()
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    want = sorted((k // 2, library.encode(t or "", add_special_tokens=False).ids + [1]) for k, t in enumerate(texts))
    got, lengths = {}, {}
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length
        got.setdefault((row.doc_id, row.doc_tokens), []).append((row.start, ids))
        lengths.setdefault(row.sequence_id, []).append((row.offset, row.length))
    # Two texts can share an id and a length; then their pieces are told apart by nothing but their ids.
    assert sorted(t for parts in got.values() for _, ids in parts for t in ids) == sorted(t for _, ids in want for t in ids)
    for doc_id, ids in want:
        if sum((d, len(i)) == (doc_id, len(ids)) for d, i in want) == 1:
            assert [t for _, part in sorted(got[doc_id, len(ids)]) for t in part] == ids
    for parts in lengths.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= 256 and (total == 256 or total & (total - 1) == 0)
    assert packing.pack_documents(docs.filter("false"), TOKENIZER).count() == 0
