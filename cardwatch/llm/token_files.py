"""Token ids of a corpus in compact binary files, ordered by document.

Format. A corpus is a folder of Parquet files whose rows are chunks of whole documents: ``part`` and
``ids_before`` (ids of the part before the chunk) give the chunk's place, ``doc_ids`` and
``doc_lengths`` its documents, ``blocks`` the number of its first word for every block of
``BLOCK`` ids, and ``words`` the ids. Ids are packed into 64-bit little-endian words: the low 4 bits
select how many equally wide ids fill the other 60 bits. Selector 0 is the escape: the word's upper
60 bits hold one id of any width. Blocks are packed separately, so any of them can be read alone,
and all words are unpacked at once, without a loop over ids.

Spark's writer commits the files, so a lost executor leaves no half-written chunk.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cardwatch.llm.shared import on_workers
from cardwatch.llm.text_arrays import text_slices
from cardwatch.llm.units import UnitEncoder

#: Bits of an id by selector; 60 // bits ids fill a word.
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30])
COUNTS = 60 // WIDTHS
BLOCK = 1024
#: A chunk ends with the run of documents that brings it to this many ids.
CHUNK = 1 << 19


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of some ids, and the number of the first word of each block and of the end.

    Every word takes as many ids as fit from where it starts. All blocks advance together, one
    word a step.
    """
    blocks = -(-len(ids) // BLOCK)
    flat = np.zeros(blocks * BLOCK, np.uint64)
    flat[:len(ids)] = ids
    padded = np.zeros((blocks, BLOCK + int(COUNTS.max())), np.uint64)  # zeros fit any width
    padded[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    widest = {1: np.frexp(padded.astype(np.float64))[1].astype(np.uint8)}  # bits of the widest of the next n ids
    best = np.zeros((blocks, BLOCK), np.uint8)
    for selector in range(len(WIDTHS) - 1, 0, -1):
        count = int(COUNTS[selector])
        half = 1 << (count.bit_length() - 1)
        if half not in widest:
            widest[half] = np.maximum(widest[half // 2][:, :-(half // 2)], widest[half // 2][:, half // 2:])
        last = count - half
        fits = np.maximum(widest[half][:, :BLOCK], widest[half][:, last:last + BLOCK]) <= WIDTHS[selector]
        best[fits] = selector
    length = np.full(blocks, BLOCK)
    length[-1:] = len(ids) - BLOCK * (blocks - 1)
    at, alive, steps = np.zeros(blocks, np.int64), np.arange(blocks), []
    while len(alive):
        steps.append(np.full(blocks, -1, np.int32))
        steps[-1][alive] = at[alive]
        at[alive] += COUNTS[best[alive, at[alive]]]
        alive = alive[at[alive] < length[alive]]
    if not steps:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    taken = np.stack(steps, axis=1)
    row, step = np.nonzero(taken >= 0)
    start = taken[row, step]
    selector = best[row, start]
    words, ids_at, counts, widths = selector.astype(np.uint64), row * padded.shape[1] + start, COUNTS[selector], WIDTHS[selector]
    flat, used = padded.ravel(), np.arange(len(words))
    for k in range(int(counts.max())):
        used = used[counts[used] > k] if k else used
        words[used] |= flat[ids_at[used] + k] << (4 + k * widths[used]).astype(np.uint64)
    return words, np.searchsorted(row, np.arange(blocks + 1))


def unpack_ids(words: np.ndarray, blocks: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` ids of the blocks whose first words ``blocks`` (with the end) gives."""
    selector = (words & np.uint64(15)).astype(np.int64)
    if len(words) and selector.max() >= len(WIDTHS):
        raise ValueError("unknown selector: these aren't packed ids")
    counts = COUNTS[selector]
    first = np.cumsum(counts) - counts
    place = np.arange(counts.sum()) - np.repeat(first, counts)
    width = np.repeat(WIDTHS[selector], counts)
    ids = (np.repeat(words, counts) >> (4 + place * width).astype(np.uint64)) & ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))
    ends = np.append(first, counts.sum())[blocks]  # the last word of a block may hold padding
    block = np.repeat(np.arange(len(blocks) - 1), np.diff(ends))
    return ids[np.arange(len(ids)) - ends[block] < BLOCK][:length].astype(np.uint32)


def library_encoder(tokenizer_json: str) -> UnitEncoder:
    """Encoder by a byte-level BPE file of the tokenizers library; special tokens are plain text."""
    tokenizer, model = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)["model"]
    # Only units that are new come here, so the library's own cache of words would cost more than it saves.
    merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    tokenizer.model = BPE(model["vocab"], merges, cache_capacity=0, ignore_merges=model.get("ignore_merges", False))
    tokenizer.encode_special_tokens = True
    return UnitEncoder(lambda units: [x.ids for x in tokenizer.encode_batch_fast(units, add_special_tokens=False)])


_ENCODERS: dict[int, UnitEncoder] = {}


def encode_with_ends(column: pa.Array, vocabulary: str, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, ids, ends)`` over runs of rows: their ids, each text's closed with ``end_id``, and where each text's end.

    A worker keeps its encoder, and the units that it remembers, for later tasks.
    """
    key = hash(vocabulary)
    if key not in _ENCODERS:
        _ENCODERS[key] = library_encoder(vocabulary)
    for first, offsets, data in text_slices(column):
        ids, cuts = _ENCODERS[key].encode(offsets, data)
        yield first, np.insert(ids, cuts[1:], end_id), cuts[1:] + np.arange(1, len(cuts))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every text, append ``end_id`` to each, and write the ids under ``path`` in ascending
    order of the integer ``id_column``. Null texts are empty; rows that repeat an id are all written."""
    spark = docs.sparkSession
    on_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, doc_ids, lengths, ids, size = None, 0, [], [], [], 0

        def chunk() -> pa.RecordBatch:
            words, blocks = pack_ids(np.concatenate(ids))
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([np.concatenate(doc_ids)]),
                                    pa.array([np.concatenate(lengths)]), pa.array([blocks]), pa.array([words.tobytes()], pa.binary())],
                                   ["part", "ids_before", "doc_ids", "doc_lengths", "blocks", "words"])

        for batch in batches:
            for first, found, ends in encode_with_ends(batch["text"], vocabulary.value, end_id):
                part = batch["part"][0].as_py()
                doc_ids.append(batch["id"].slice(first, len(ends)).to_numpy(zero_copy_only=False))
                lengths.append(np.diff(ends, prepend=0))
                ids.append(found)
                size += len(found)
                if size >= CHUNK:
                    yield chunk()
                    before, doc_ids, lengths, ids, size = before + size, [], [], [], 0
        if ids:
            yield chunk()

    ordered = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id").select(F.spark_partition_id().alias("part"), "id", "text"))
    ordered.mapInArrow(chunks, "part int, ids_before long, doc_ids array<long>, doc_lengths array<long>, "
                               "blocks array<long>, words binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files under ``path``: doc_id, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers)."""
    on_workers(spark)
    chunks = spark.read.parquet(path)
    parts = chunks.select("part", F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("ids")) \
        .groupBy("part").agg(F.sum("ids").alias("ids"))
    # One row per written part, however many documents there are.
    starts = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["doc_lengths"], np.int64)
                ids = unpack_ids(np.frombuffer(row["words"], "<u8"), np.array(row["blocks"]), int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                yield pa.record_batch([pa.array([row["part"]] * len(lengths), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                                       pa.array(row["ids_before"] + ends - lengths), pa.array(lengths),
                                       pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)], pa.int64())],
                                      ["part", "doc_id", "start", "n_tokens", "ids_crc32"])

    read = chunks.select("part", "ids_before", "doc_ids", "doc_lengths", "blocks", "words").mapInArrow(
        documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return read.join(starts, "part").select("doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
