"""Byte-level BPE with a table of the last token of every byte prefix.

For a given text, BPE ends every prefix of its bytes in one certain token. That token is the longest
suffix token which BPE leaves apart from the last token of the prefix before it, so the table is
filled from left to right, in time that grows with the length, and the tokens are read back from
the end. Appending bytes extends the table without touching it; after an edit, only the prefixes
from the edit on are filled anew (``PrefixTable.append`` and ``PrefixTable.replace``).

Texts are split by the tokenizer's pattern first, and each piece is encoded separately. Words recur,
so a worker remembers the ids of what stands between spaces, and the tables of common openings.

Defined results: null counts as empty; an empty text has no ids.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shared import on_workers
from cardwatch.llm.text_arrays import text_slices
from cardwatch.llm.units import UnitEncoder

#: Pattern that comes with the rank files: contractions, letters, digits, other characters, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Length of the openings of pieces whose tables are shared, and how many are.
OPENING, OPENINGS = 8, 150_000

#: Texts held as Python strings at once.
ROWS = 200


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the content of a rank file (base64 token, space, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


class BytePairs:
    """Encoder and decoder for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pieces = ranks, regex.compile(pattern)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.apart = lru_cache(1 << 18)(self._apart)
        self.openings: dict[bytes, list[int]] = {}
        self.texts = UnitEncoder(lambda units: [*map(self.encode_unit, units)])

    def merged(self, data: bytes) -> list[int]:
        """Tokens of a short byte string by the definition: merge the pair of least rank, leftmost first."""
        parts, never = [data[k:k + 1] for k in range(len(data))], 1 << 60
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, never), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == never:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def _apart(self, left: int | None, right: int) -> bool:
        """Whether BPE ends the bytes of two neighbouring tokens in just these two; without a left
        one, whether it makes the token of its own bytes."""
        before = [] if left is None else [left]
        return self.merged(b"".join(self.tokens[t] for t in [*before, right])) == [*before, right]

    def encode_piece(self, data: bytes) -> list[int]:
        """Ids of one piece of the split pattern; a piece that is a token is that token."""
        whole = self.ranks.get(data)
        return [whole] if whole is not None else PrefixTable(self, data).ids()

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a short text."""
        return [i for piece in self.pieces.findall(unit) for i in self.encode_piece(piece.encode())]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without special tokens."""
        data = np.frombuffer(text.encode(), np.uint8)
        return self.texts.encode(np.array([0, len(data)]), data)[0].tolist()

    def decode(self, ids: list[int]) -> bytes:
        """Bytes of the ids."""
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixTable:
    """The last token of every prefix of one piece."""

    def __init__(self, pairs: BytePairs, data: bytes = b""):
        self.pairs, opening = pairs, data[:OPENING]
        known = pairs.openings.get(opening)
        if known is None:
            self.data, self.last = b"", []
            self.append(opening)
            if len(pairs.openings) < OPENINGS:
                pairs.openings[opening] = self.last.copy()
        else:
            self.data, self.last = opening, known.copy()
        self.append(data[OPENING:])

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is in the table stays."""
        self.data += more
        data, last, find, apart, longest = self.data, self.last, self.pairs.ranks.get, self.pairs.apart, self.pairs.longest
        for end in range(len(last) + 1, len(data) + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = find(data[start:end])
                if token is not None and apart(last[start - 1] if start else None, token):
                    last.append(token)
                    break
            else:
                raise ValueError(f"byte {data[end - 1]} has no token")

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:stop]``; prefixes before it are kept."""
        rest = self.data[stop:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(new + rest)

    def ids(self) -> list[int]:
        """Tokens of the whole piece."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.pairs.tokens[out[-1]])
        return out[::-1]


_ENCODERS: dict[str, BytePairs] = {}


def _encoder(key: str, lines: bytes) -> BytePairs:
    """This worker's encoder for a rank file, made once."""
    if key not in _ENCODERS:
        _ENCODERS[key] = BytePairs(read_ranks(lines))
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, ranks_file: str, id_column: str = "doc_id", text_column: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Encode every text by a rank file, decode the ids again, and return per row: id, ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers) and ``decoded_sha256``.

    ``with_ids`` adds the ids themselves as ``ids``, an array. The rank file (under 1 MB) is read
    where this is called and sent to the workers.
    """
    spark = docs.sparkSession
    on_workers(spark)
    with open(ranks_file, "rb") as file:
        lines = file.read()
    key, ranks = hashlib.sha256(lines).hexdigest(), spark.sparkContext.broadcast(lines)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = _encoder(key, ranks.value)
        for batch in (whole.slice(first, ROWS) for whole in batches for first in range(0, len(whole), ROWS)):
            rows, lists = [], []
            for _, offsets, data in text_slices(batch.column("text")):
                found, cuts = pairs.texts.encode(offsets, data)
                for ids in np.split(found.astype("<u4", copy=False), cuts[1:-1]):
                    rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(pairs.decode(ids.tolist())).hexdigest()))
                    if with_ids:
                        lists.append(ids.astype("i4"))
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.record_batch([batch.column("id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
                                   pa.array(columns[2], pa.string())] + [pa.array(lists, pa.list_(pa.int32()))] * with_ids,
                                  [id_column, "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * with_ids)

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(encoded, f"`{id_column}` {texts.schema['id'].dataType.simpleString()}, n_tokens long, "
                                     "ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids)
