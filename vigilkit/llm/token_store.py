"""Token ids on disk in patched frame-of-reference blocks.

A store is a Parquet table with one row per segment of a shard. Shards follow
each other in ascending document order, segments in order within a shard.
``payload`` holds the blocks of a segment and ``block_starts`` where each one
begins. A block of up to 1024 ids is:

- the smallest id (4 bytes), the bit width (1), a zero (1), the number of outliers (2),
- every id minus the smallest, cut to the bit width, packed without gaps,
- the positions (2 bytes each) and the cut-off upper parts (4 bytes each) of the outliers.

All numbers are little-endian. The width is the one that most ids of the block fit in.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vigilkit.llm.tokens import chunk_encoder

BLOCK = 1024
# Share of a block's ids that the width must hold; the others are outliers.
FITTING_PERCENTILE = 98
# Ids after which a segment is closed; a document is never split between segments.
SEGMENT_TOKENS = 1 << 18
_HEAD = struct.Struct("<IBBH")


def encode_block(ids: np.ndarray) -> bytes:
    """One block of 1 to 1024 unsigned 32-bit ids."""
    smallest = int(ids.min())
    rest = (ids - np.uint32(smallest)).astype("<u4")
    at = (len(rest) - 1) * FITTING_PERCENTILE // 100
    width = int(np.partition(rest, at)[at]).bit_length()
    upper = rest.astype("<u8") >> np.uint64(width)
    outliers = np.flatnonzero(upper)
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return b"".join((_HEAD.pack(smallest, width, 0, len(outliers)), np.packbits(bits, bitorder="little").tobytes(),
                     outliers.astype("<u2").tobytes(), upper[outliers].astype("<u4").tobytes()))


def decode_block(data: bytes | memoryview, start: int, count: int) -> np.ndarray:
    """The ``count`` ids of the block that begins at ``start``."""
    smallest, width, _, outliers = _HEAD.unpack_from(data, start)
    start += _HEAD.size
    size = (count * width + 7) // 8
    bits = np.zeros((count, 32), np.uint8)
    packed = np.frombuffer(data, np.uint8, size, start)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(bits, axis=1, bitorder="little").reshape(-1).view("<u4")
    at = np.frombuffer(data, "<u2", outliers, start + size)
    upper = np.frombuffer(data, "<u4", outliers, start + size + 2 * outliers)
    ids[at] |= (upper.astype("<u8") << np.uint64(width)).astype("<u4")
    return ids + np.uint32(smallest)


def encode_ids(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """The blocks of a run of ids, and where each block begins."""
    blocks = [encode_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    return b"".join(blocks), np.cumsum([0, *map(len, blocks)])[:-1].tolist()


def decode_ids(payload: bytes, block_starts: list[int], n_tokens: int, start: int = 0,
               stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; reads only the blocks that hold them."""
    stop = n_tokens if stop is None else min(stop, n_tokens)
    if start >= stop:
        return np.empty(0, "<u4")
    first, last = start // BLOCK, (stop - 1) // BLOCK
    ids = np.concatenate([decode_block(payload, block_starts[i], min(BLOCK, n_tokens - i * BLOCK))
                          for i in range(first, last + 1)])
    return ids[start - first * BLOCK:stop - first * BLOCK]


_STORE = ("shard int, segment int, first long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "block_starts array<long>, payload binary")


def write_tokens(docs: DataFrame, path: str, tokenizer: bytes, end_id: int) -> None:
    """Encode every text, add ``end_id`` to each, and write all ids in ascending ``doc_id`` order.

    ``tokenizer`` is the content of a ``tokenizers`` file. The rows are
    range-partitioned, so no task sees more than its share; rows with equal
    ids follow each other in the order of a hash of their text, and null ids
    come first. Null texts count as empty and still get the end id. An empty
    table gives an empty store.
    """
    end = struct.pack("<I", end_id)
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]

    def segments(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = chunk_encoder(tokenizer), TaskContext.get().partitionId()
        segment = first = size = 0
        doc_ids, parts = [], []

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            payload, starts = encode_ids(ids)
            row = {"shard": shard, "segment": segment, "first": first, "n_tokens": len(ids), "doc_ids": doc_ids,
                   "doc_tokens": [len(part) // 4 for part in parts], "block_starts": starts, "payload": payload}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                ("block_starts", pa.list_(pa.int64())), ("payload", pa.binary())]))

        for batch in rows:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(parts[-1]) // 4
                if size >= SEGMENT_TOKENS:
                    yield closed()
                    segment, first, size, doc_ids, parts = segment + 1, first + size, 0, [], []
        if parts:
            yield closed()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(segments, _STORE).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start``, ``n_tokens``, ``tokens``.

    ``start`` counts the ids of all documents before this one; ``tokens`` holds
    the ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.schema(_STORE).parquet(path)
    # One row per shard, that is, per task that wrote the store.
    shards = store.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def documents(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                data = decode_ids(one["payload"], one["block_starts"], one["n_tokens"]).tobytes()
                ends = np.cumsum([0, *one["doc_tokens"]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(one["doc_ids"], pa.int64()), pa.array(ends[:-1] + one["first"] + one["shard_start"]),
                    pa.array(one["doc_tokens"], pa.int64()),
                    pa.array([data[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "tokens"])

    return store.join(F.broadcast(shards), "shard").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, tokens binary")
