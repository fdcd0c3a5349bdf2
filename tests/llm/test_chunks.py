"""Chunks are cut where a plain byte-by-byte chunker cuts them. Texts are made up for the test."""

import random

import numpy as np

from cardwatch.llm import fingerprints as fp


def plain_starts(text):
    """First bytes of the chunks of one text, found a byte at a time."""
    starts, at = [0] if text else [], 0
    for cut in range(1, len(text)):
        value = sum(int(fp._GEAR[text[cut - 1 - k]]) << k for k in range(min(fp.WINDOW, cut))) % 2**32
        length = cut - at
        if length >= fp.LEAST and value & int(fp.HARD if length < fp.NORMAL else fp.EASY) == 0 or length == fp.MOST:
            starts.append(cut)
            at = cut
    return starts


def test_chunks_equal_those_of_a_plain_chunker():
    rng = random.Random(11)
    texts = [b"", b"a", b"ab" * 700, *(bytes(rng.choice(b"abcdefgh \n") for _ in range(rng.randrange(3000))) for _ in range(12))]
    offsets = np.cumsum([0, *map(len, texts)])
    want = [int(offsets[k]) + start for k, text in enumerate(texts) for start in plain_starts(text)]
    assert fp.chunk_starts(offsets, np.frombuffer(b"".join(texts), np.uint8)).tolist() == want and len(want) > 100
