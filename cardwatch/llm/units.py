"""Encode texts unit by unit, looking up the units that recur in arrays.

A unit is white space with what follows it, or an ASCII sign with what follows that up to the next
white space. Tokenizers that split texts at words begin a new token at each of these places, so a
unit has the same ids wherever it stands.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

#: Kinds of bytes: ASCII white space, letters and digits, signs, parts of characters beyond ASCII; 0 is the rest.
SPACE, WORD, SIGN, WIDE = 1, 2, 3, 4
KINDS = np.zeros(256, np.uint8)
KINDS[33:127] = SIGN
KINDS[48:58] = KINDS[65:91] = KINDS[97:123] = WORD
KINDS[9:14] = KINDS[32] = SPACE
KINDS[128:] = WIDE

#: Whether a unit begins between two bytes, by 8 * the first one's kind + the second one's.
BEGINS = np.zeros(64, bool)
BEGINS[[8 * WORD + SPACE, 8 * SIGN + SPACE, 8 * WIDE + SPACE, 8 * WORD + SIGN]] = True

#: Longest unit that is remembered, in bytes; with its length it fills three 64-bit words.
LONGEST = 23
#: Places for remembered units (32 bytes each), and ids held for them.
PLACES, IDS = 1 << 21, 1 << 23
#: Units looked up at once.
AT_ONCE = 1 << 19

_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_AGAIN = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(64 - PLACES.bit_length() + 1)


def unit_starts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Where the units of some texts begin in their bytes; a text begins with a unit of its own."""
    kinds, begins = KINDS[data], np.zeros(len(data), bool)
    begins[1:] = BEGINS[8 * kinds[:-1] + kinds[1:]]
    # A character beyond ASCII can be white space itself, and then the white space after it belongs to it.
    last = np.flatnonzero(begins[1:] & (kinds[:-1] == WIDE))
    begins[last + 1] = (data[last - 1] != 0xC2) & ((data[last - 2] < 0xE1) | (data[last - 2] > 0xE3))
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(begins)


def _differ(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x[:, 0] != y[:, 0]) | (x[:, 1] != y[:, 1]) | (x[:, 2] != y[:, 2])


class UnitEncoder:
    """Token ids of texts. ``encode_units`` gives the ids of each of some new units."""

    def __init__(self, encode_units: Callable[[list[str]], list[list[int]]]):
        self.encode_units = encode_units
        self.ids = np.zeros(IDS, np.uint32)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.first = np.zeros((PLACES, 3), np.uint64), np.zeros(PLACES, np.int32)
        self.count, self.used = np.zeros(PLACES, np.int32), 0

    def encode(self, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``data[offsets[i]:offsets[i + 1]]``, and where each text's begin and the last one's end."""
        starts = unit_starts(offsets, data)
        ends = np.append(starts[1:], len(data))
        parts = [self._look_up(data, starts[k:k + AT_ONCE], ends[k:k + AT_ONCE]) for k in range(0, len(starts), AT_ONCE)]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        before = np.concatenate([[0], np.cumsum(np.concatenate([count for _, count in parts]), dtype=np.int64)])
        return np.concatenate([ids for ids, _ in parts]), before[np.searchsorted(starts, offsets)]

    def _look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive units, and how many each has."""
        if self.used > IDS:
            self._forget()
        origin, lengths = starts[0], ends - starts
        padded = np.concatenate([data[origin:ends[-1]], np.zeros(24, np.uint8)])
        words = np.ndarray(len(padded) - 7, "<u8", padded, 0, (1,))  # the 8 bytes from every byte on
        keys = np.empty((len(starts), 3), np.uint64)
        for k in range(3):
            keys[:, k] = words[np.minimum(starts - origin + 8 * k, len(words) - 1)] & _FIRST_BYTES[np.clip(lengths - 8 * k, 0, 8)]
        keys[:, 2] |= np.minimum(lengths, LONGEST + 1).astype(np.uint64) << np.uint64(56)
        mixed = keys[:, 0] * _FACTORS[0] + keys[:, 1] * _FACTORS[1] + keys[:, 2] * _FACTORS[2]
        mixed ^= mixed >> np.uint64(32)
        place = (mixed * _FACTORS[0] >> _SHIFT).astype(np.int64)
        other = (mixed * _AGAIN >> _SHIFT).astype(np.int64)
        missing = np.flatnonzero(_differ(self.keys[place], keys))
        first, count = self.first[place], self.count[place]
        second = other[missing]
        first[missing], count[missing] = self.first[second], self.count[second]
        missing = missing[_differ(self.keys[second], keys[missing])]
        if not len(missing):
            return self._gather(first, count), count
        text = padded.tobytes()
        units = [text[a:b] for a, b in zip((starts[missing] - origin).tolist(), (ends[missing] - origin).tolist())]
        new = sorted(dict.fromkeys(units), key=lambda unit: len(unit) > LONGEST)
        found = self.encode_units([unit.decode() for unit in new])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        end = self.used + int(sizes.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(end - len(self.ids), np.uint32)])
        self.ids[self.used:end] = np.fromiter(chain.from_iterable(found), np.uint32, end - self.used)
        number = dict(zip(new, range(len(new))))
        which = np.fromiter(map(number.__getitem__, units), np.int64, len(units))
        first[missing], count[missing] = (self.used + np.cumsum(sizes) - sizes)[which], sizes[which]
        out = self._gather(first, count)
        # Remember the short units: at their first place if that is free, else at the other.
        at = missing[np.unique(which, return_index=True)[1]]
        at = at[lengths[at] <= LONGEST]
        slot = np.where(self.count[place[at]] == 0, place[at], other[at])
        self.keys[slot], self.first[slot], self.count[slot] = keys[at], first[at], count[at]
        self.used += int(sizes[:len(at)].sum())
        return out, count

    def _gather(self, first: np.ndarray, count: np.ndarray) -> np.ndarray:
        total = np.cumsum(count, dtype=np.int64)
        return self.ids[np.repeat(first - (total - count), count) + np.arange(total[-1])]
