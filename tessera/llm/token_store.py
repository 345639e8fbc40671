"""A file format for token ids: patched frame-of-reference blocks with an index of starts.

Documents are stored in ascending id order.  Each stored row is a segment of whole documents
whose ids are cut into blocks.  A block keeps its minimum, the differences packed at the width
that a chosen share of them needs, and the few larger differences in an exception list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.bpe import encoder_for

BLOCK = 256
#: Share of a block's ids that its packed width must hold; the rest are exceptions.
PACKED_SHARE = 0.97
#: A segment is closed once it holds so many ids.
SEGMENT_IDS = 1 << 18

SEGMENT_SCHEMA = ("part int, segment int, start long, doc_ids array<long>, lengths array<long>, "
                  "payload binary")
TOKENS_SCHEMA = "part int, doc_id long, start long, n_tokens long, ids binary"


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids; ``unpack`` restores them."""
    n, count = len(ids), -(-len(ids) // BLOCK)
    if not n:
        return np.array([0], dtype="<u4").tobytes()
    filled = np.full(count * BLOCK, ids[-1], dtype=np.uint32)
    filled[:n] = ids
    blocks = filled.reshape(count, BLOCK)
    lows = blocks.min(axis=1)
    above = blocks - lows[:, None]
    limit = np.partition(above, int(PACKED_SHARE * (BLOCK - 1)), axis=1)[:, int(PACKED_SHARE * (BLOCK - 1))]
    widths = np.ceil(np.log2(limit.astype(np.float64) + 1)).astype(np.uint8)
    outlying = (above.astype(np.uint64) >> widths[:, None].astype(np.uint64)) > 0
    where = np.flatnonzero(outlying)
    patches = above.ravel()[where]
    above[outlying] = 0
    sizes = widths.astype(np.uint32) * (BLOCK // 8)
    starts = np.cumsum(sizes, dtype=np.uint32) - sizes
    packed = np.zeros(int(sizes.sum()), dtype=np.uint8)
    for width in np.unique(widths):
        if width:
            rows = np.flatnonzero(widths == width)
            values = above[rows].astype("<u4").view(np.uint8).reshape(len(rows), BLOCK, 4)
            bits = np.unpackbits(values, axis=2, bitorder="little", count=int(width))
            size = int(width) * (BLOCK // 8)
            packed[starts[rows][:, None] + np.arange(size)] = np.packbits(
                bits.reshape(len(rows), -1), axis=1, bitorder="little")
    head = np.array([n, len(where), len(packed)], dtype="<u4")
    return b"".join([head.tobytes(), lows.astype("<u4").tobytes(), starts.astype("<u4").tobytes(),
                     widths.tobytes(), packed.tobytes(), where.astype("<u4").tobytes(),
                     patches.astype("<u4").tobytes()])


def unpack(payload: bytes) -> np.ndarray:
    """The ids that ``pack`` was given."""
    n = int(np.frombuffer(payload, "<u4", 1)[0])
    if not n:
        return np.zeros(0, dtype=np.uint32)
    _, exceptions, size = map(int, np.frombuffer(payload, "<u4", 3))
    count, at = -(-n // BLOCK), 12
    lows = np.frombuffer(payload, "<u4", count, at)
    starts = np.frombuffer(payload, "<u4", count, at + 4 * count)
    widths = np.frombuffer(payload, np.uint8, count, at + 8 * count)
    at += 9 * count
    packed = np.frombuffer(payload, np.uint8, size, at)
    where = np.frombuffer(payload, "<u4", exceptions, at + size)
    patches = np.frombuffer(payload, "<u4", exceptions, at + size + 4 * exceptions)
    above = np.zeros((count, BLOCK), dtype=np.uint32)
    for width in np.unique(widths):
        if width:
            rows, length = np.flatnonzero(widths == width), int(width) * (BLOCK // 8)
            bits = np.unpackbits(packed[starts[rows][:, None] + np.arange(length)], axis=1, bitorder="little")
            full = np.zeros((len(rows), BLOCK, 32), dtype=np.uint8)
            full[:, :, :width] = bits.reshape(len(rows), BLOCK, int(width))
            above[rows] = np.packbits(full, axis=2, bitorder="little").view("<u4")[:, :, 0]
    above.ravel()[where] = patches
    return (above + lows[:, None]).ravel()[:n]


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int | None = None) -> None:
    """Encode whole texts and store their ids under ``path`` in ascending ``doc_id`` order.

    ``end_id`` is appended to every document.  Null texts count as empty, other columns are
    ignored, rows with the same or a null ``doc_id`` are all kept (null first).  Spark's writer
    commits the files, so a lost executor leaves no partial ones.  ``<path>/segments`` holds the
    ids and ``<path>/parts`` the number of ids before each part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = encoder_for(shared.value), TaskContext.get().partitionId()
        ids, lengths, parts, held, start, segment = [], [], [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            numbers = np.frombuffer(b"".join(parts), dtype="<u4")
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([start], pa.int64()),
                pa.array([ids], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int64())),
                pa.array([pack(numbers)], pa.binary())],
                ["part", "segment", "start", "doc_ids", "lengths", "payload"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                numbers = encoder.encode([text.as_py()], decode=False)[0][0] + end
                ids.append(doc_id.as_py())
                lengths.append(len(numbers) // 4)
                parts.append(numbers)
                held += lengths[-1]
                if held >= SEGMENT_IDS:
                    yield closed()
                    start, segment = start + held, segment + 1
                    ids, lengths, parts, held = [], [], [], 0
        if ids:
            yield closed()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(f"{path}/segments")
    stored = docs.sparkSession.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")
    sizes = stored.groupBy("part").agg(
        F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n_ids"))
    before = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    sizes.select("part", before.alias("before")).write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Stored documents: doc_id, start (ids of all documents before it), n_tokens, ids (binary)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, lengths = unpack(row["payload"]).astype("<u4").tobytes(), np.array(row["lengths"])
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(lengths), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + ends - lengths, pa.int64()), pa.array(lengths, pa.int64()),
                    pa.array([ids[4 * (e - n):4 * e] for e, n in zip(ends, lengths)], pa.binary())],
                    ["part", "doc_id", "start", "n_tokens", "ids"])

    stored = spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")
    before = spark.read.schema("part int, before long").parquet(f"{path}/parts")
    # one row per written partition
    return stored.mapInArrow(documents, TOKENS_SCHEMA).join(F.broadcast(before), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
