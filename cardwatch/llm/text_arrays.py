"""Words of many texts as numpy arrays, straight from Arrow buffers: no Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; bounds the temporary arrays to about 40 times as much.
SLICE_BYTES = 2 << 20

#: ``[^\\x20\\x09-\\x0D]``: every byte but the six ASCII white-space characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Letters: A-Z, a-z and every byte of a character beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += 32

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, offsets, bytes)`` over runs of rows of a string column.

    A run holds ``limit`` bytes or less, or one longer text; with a limit of 0 every row is a run of
    its own. Null texts are empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = first + 1
        if limit:
            last = max(last, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


@dataclass
class Words:
    """Words of some texts in order; ``offsets[i]:offsets[i + 1]`` are those of text ``i``."""

    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def hash_words(offsets: np.ndarray, data: np.ndarray, members: np.ndarray, lower: bool) -> Words:
    """Find the runs of ``members`` bytes in each text and hash each run to 64 bits.

    ``lower`` treats A-Z as a-z. Equal words have equal hashes in every run of the program.
    """
    inside = members[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return Words(np.zeros(len(offsets), np.int64), starts, starts, np.zeros(0, np.uint64))
    packed = (_LOWER if lower else _AS_IS)[data[inside]]
    first = np.flatnonzero(begins[inside])
    hashes, lengths = hash_runs(packed, first)
    return Words(np.searchsorted(starts, offsets), starts, lengths, hashes)


def hash_runs(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash and length of each run of bytes; runs begin at ``first`` and follow each other."""
    lengths = np.diff(np.append(first, len(data)))
    place = np.arange(len(data)) - np.repeat(first, lengths)
    powers = np.full(int(lengths.max()), _ODD)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    hashes = np.add.reduceat(_BYTE_VALUES[data] * powers[place], first)
    return mix64(hashes + lengths.astype(np.uint64)), lengths
