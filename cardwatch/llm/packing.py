"""Pack token ids into sequences of one length for training, by first-fit decreasing.

Texts are encoded and cut into pieces of at most one sequence. Pieces are dealt at random to groups of
bounded size, and each group is packed on its own: pieces go, longest first, into the first sequence
with room, which a tournament tree over the sequences' free places finds in logarithmic time.

A group then keeps as many of its fullest sequences as its ids can fill. The few others are taken
apart and cut to fill the gaps, and what is left makes sequences whose lengths are powers of two. So
no sequence needs padding, unless batches want those last ones at full length.

Defined results: null texts are empty; an empty text has its end id alone; rows that repeat an id are
texts of their own.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shared import on_workers
from cardwatch.llm.token_files import encode_with_ends

#: Bytes of text in a group, about; a text has at most as many ids as bytes, and its end.
GROUP_BYTES = 16 << 20


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest items first, each into the first bin with room for it.

    Node ``k`` of the tree holds the most free places of the bins below it, and the bins are its leaves.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    free, bins = [capacity] * (2 * leaves), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item] = node - leaves
        free[node] -= size
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins


def pack_pieces(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Place pieces of at most ``capacity`` ids: piece, first id within it, length, sequence and offset of every part.

    All sequences are full but those of the rest, whose lengths are powers of two.
    """
    bins = first_fit_decreasing(sizes, capacity)
    filled = np.bincount(bins, sizes).astype(np.int64)
    fullest = np.argsort(-filled, kind="stable")
    kept = fullest[:int(sizes.sum()) // capacity]
    number = np.full(len(filled), -1)
    number[kept] = np.arange(len(kept))
    # Whole pieces of the kept sequences, one after another.
    whole = np.flatnonzero(number[bins] >= 0)
    whole = whole[np.argsort(number[bins[whole]], kind="stable")]
    before = np.cumsum(sizes[whole]) - sizes[whole]
    sequence = number[bins[whole]]
    offset = before - before[np.searchsorted(sequence, sequence)]
    # The other pieces, end to end, fill the gaps and then the sequences of the rest.
    loose = np.flatnonzero(number[bins] < 0)
    rest = int(sizes.sum()) % capacity
    powers = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    room = np.concatenate([capacity - filled[kept], powers]).astype(np.int64)
    into = np.concatenate([filled[kept], np.zeros(len(powers), np.int64)])
    piece_ends, room_ends = np.cumsum(sizes[loose]), np.cumsum(room)
    ends = np.union1d(piece_ends, room_ends[room > 0])
    starts = np.concatenate([[0], ends])[:-1]
    piece, place = np.searchsorted(piece_ends, starts, "right"), np.searchsorted(room_ends, starts, "right")
    return (np.concatenate([whole, loose[piece]]),
            np.concatenate([np.zeros(len(whole), np.int64), starts - (piece_ends - sizes[loose])[piece]]),
            np.concatenate([sizes[whole], ends - starts]), np.concatenate([sequence, place]),
            np.concatenate([offset, into[place] + starts - (room_ends - room)[place]]))


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Encode every text, close it with ``end_id``, and pack all ids into sequences of at most ``length``.

    One row per piece: id, ``start`` (ids of its text before it), ``length``, ``doc_tokens`` (ids of its whole text),
    ``sequence_id``, ``offset`` (ids of the sequence before it) and ``ids`` (little-endian unsigned 32-bit integers).
    """
    spark = docs.sparkSession
    on_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    largest = max(end_id, *json.loads(vocabulary.value)["model"]["vocab"].values())
    width = np.dtype("<u2" if largest < 1 << 16 else "<u4")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, ids, ends in encode_with_ends(batch["text"], vocabulary.value, end_id):
                sizes = np.diff(ends, prepend=0)
                parts = -(-sizes // length)
                text = np.repeat(np.arange(len(sizes)), parts)
                start = length * (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts))
                cuts = np.append((ends - sizes)[text] + start, len(ids)) * width.itemsize
                data = pa.Array.from_buffers(pa.large_binary(), len(text), [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype(width))])
                at = pa.array(first + text)
                yield pa.record_batch([batch["row"].take(at), batch["id"].take(at), pa.array(start), pa.array(sizes[text]), data.cast(pa.binary())],
                                      ["row", "id", "start", "doc_tokens", "ids"])

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("row", "ascending"), ("start", "ascending")]).combine_chunks()
        data = table["ids"].combine_chunks().cast(pa.large_binary())
        cuts = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1] // width.itemsize
        ids = np.frombuffer(data.buffers()[2], width)
        piece, skipped, size, sequence, offset = pack_pieces(np.diff(cuts), length)
        ends = np.cumsum(size)
        placed = ids[np.repeat(cuts[piece] + skipped - (ends - size), size) + np.arange(ends[-1])].astype("<u4")
        found = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(4 * np.append(0, ends)), pa.py_buffer(placed)])
        group = table["group"][0].as_py()
        return pa.table([table["id"].take(pa.array(piece)), pa.array(table["start"].to_numpy()[piece] + skipped), pa.array(size),
                         table["doc_tokens"].take(pa.array(piece)), pa.array((group << 32) + sequence), pa.array(offset), found.cast(pa.binary())],
                        [id_column, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(pieces, f"row long, id {id_type}, start long, doc_tokens long, ids binary")
            .withColumn("group", F.pmod(F.xxhash64("row", "start"), F.lit(-(-size // GROUP_BYTES) or 1)))
            .groupBy("group").applyInArrow(packed, f"`{id_column}` {id_type}, start long, length long, doc_tokens long, "
                                                   "sequence_id long, offset long, ids binary"))
