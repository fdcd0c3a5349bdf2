"""Document fingerprints from content-defined chunks.

A gear hash of the last ``WINDOW`` bytes decides where a text is cut, so an insertion moves the cuts
near it and leaves the rest alone. Cuts are normalised: hard to make before ``NORMAL`` bytes, easy
after. The fingerprint is the set of chunk digests, each with the length of its chunk; two
texts are as alike as the bytes of their common chunks are of the larger set's bytes. Containment
takes them as a share of one text's own bytes, so a short text that stands in a long one is found.

Defined results: null counts as empty; an empty text has an empty fingerprint, is like another
empty text (1.0) and unlike any other (0.0), and is contained in every text. Repeated chunks count once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwatch.llm.shared import on_workers
from cardwatch.llm.text_arrays import mix64, text_slices

#: Bytes: hashed before a cut, least, normal and most in a chunk.
WINDOW, LEAST, NORMAL, MOST = 16, 16, 48, 256
#: Bits of the hash that must be zero for a cut before and after the normal length.
HARD, EASY = np.uint32(0b1111111 << 9), np.uint32(0b1111 << 12)
#: Low bits of a chunk's value that hold its length; the value has 48 bits.
LENGTH = np.uint64(511)

_GEAR = np.random.default_rng(3).integers(0, 2**32, 256, dtype=np.uint32)
_BYTES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64)
_POWERS = np.multiply.accumulate(np.append(np.uint64(1), np.full(MOST, 0x9E3779B97F4A7C15, np.uint64)))


def gear_hash(data: np.ndarray) -> np.ndarray:
    """The rolling hash at each byte: every earlier byte's value, shifted once for each step back."""
    value, step = _GEAR[data], 1
    while step < WINDOW:
        longer = value.copy()
        longer[step:] += value[:-step] << np.uint32(step)
        value, step = longer, step * 2
    return value


def chunk_starts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """First bytes of all chunks of some texts, sorted. All texts advance together, a chunk a step."""
    value = gear_hash(data)
    end = np.array([len(data) + MOST])
    hard = np.append(np.flatnonzero(value & HARD == 0) + 1, end)
    easy = np.append(np.flatnonzero(value & EASY == 0) + 1, end)
    at, stop = offsets[:-1], offsets[1:]
    at, stop, found = at[at < stop], stop[at < stop], []
    while len(at):
        found.append(at)
        early = hard[np.searchsorted(hard, at + LEAST)]
        late = np.minimum(easy[np.searchsorted(easy, at + NORMAL)], at + MOST)
        at = np.where(early < at + NORMAL, early, late)
        at, stop = at[at < stop], stop[at < stop]
    return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def chunk_sets(column: pa.Array) -> list[np.ndarray]:
    """For each text of a string column its sorted distinct chunk values."""
    out = []
    for _, offsets, data in text_slices(column):
        starts = chunk_starts(offsets, data)
        lengths = np.diff(np.append(starts, len(data)))
        place = np.arange(len(data)) - np.repeat(starts, lengths)
        digests = mix64(np.add.reduceat(_BYTES[data] * _POWERS[place], starts)) if len(starts) else starts.astype(np.uint64)
        values = ((digests >> np.uint64(16)) & ~LENGTH) | lengths.astype(np.uint64)
        cuts = np.searchsorted(starts, offsets)
        out += [np.unique(values[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Bytes of common chunks as a share of the larger set's bytes."""
    larger = max(int((a & LENGTH).sum()), int((b & LENGTH).sum()))
    return int((np.intersect1d(a, b, assume_unique=True) & LENGTH).sum()) / larger if larger else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Bytes of common chunks as a share of the bytes of ``a``: how much of it stands in ``b``."""
    own = int((a & LENGTH).sum())
    return int((np.intersect1d(a, b, assume_unique=True) & LENGTH).sum()) / own if own else 1.0


def as_text(values: np.ndarray) -> str:
    """A fingerprint as text: base64 of six bytes for each chunk."""
    return base64.b64encode(values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def fingerprint_texts(rows: DataFrame, text_column: str, others: dict[str, str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each row, with ``fingerprint`` of its text and, for every name and text
    column of ``others``, ``<name>_fingerprint``, ``near_<name>``, its likeness to the text, ``in_<name>``,
    how much of the text it contains, and ``<name>_in``, how much of it the text contains."""
    on_workers(rows.sparkSession)
    columns = [text_column, *others.values()]

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A text often stands in several columns or rows of a batch; it is cut once.
            texts = pa.chunked_array([batch.column(c).fill_null("") for c in columns]).combine_chunks().dictionary_encode()
            sets = chunk_sets(texts.dictionary)
            index = texts.indices.to_numpy().reshape(len(columns), len(batch))
            written = [as_text(s) for s in sets]
            out = [batch.column(c) for c in keep] + [pa.array([written[k] for k in index[0]], pa.string())]
            for other in index[1:]:
                out += [pa.array([written[k] for k in other], pa.string()),
                        *(pa.array([measure(sets[a], sets[b]) for a, b in zip(*pair)], pa.float64()) for measure, pair in (
                            (likeness, (index[0], other)), (containment, (index[0], other)), (containment, (other, index[0]))))]
            yield pa.record_batch(out, names)

    names = [*keep, "fingerprint", *(n for name in others for n in (f"{name}_fingerprint", f"near_{name}", f"in_{name}", f"{name}_in"))]
    types = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(keep).schema]
    types += ["fingerprint string", *(f"{name}_fingerprint string, near_{name} double, in_{name} double, {name}_in double" for name in others)]
    return rows.select(list(dict.fromkeys([*keep, *columns]))).mapInArrow(fingerprinted, ", ".join(types))
