"""Token ids in compact files: patched frame-of-reference blocks.

Ids are stored in blocks of 128.  A block subtracts its smallest id and packs
the differences at the width that holds nine of ten of them; the high bits of
the others go to an exception list.  An index gives where each block starts, so
a reader can unpack any block alone.

A packed string holds, little-endian: the count of ids and of blocks (2 x u64),
then per block its minimum (u32), width (u8) and number of exceptions (u8),
the blocks' starts in the packed area (u64 each), the packed area, and for all
exceptions their slots (u8) and high bits (u32).

Files are Parquet, written by Spark, so that any store Spark writes to will do
and a lost executor leaves no partial output.  A row is one chunk of documents:
``part`` and ``chunk`` (its order), ``part_start`` (ids before it in the part),
``doc_ids``, ``lengths`` and the packed ``data``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.texts import slices
from emporia.llm.vocabulary import library_encoder, token_ids

BLOCK = 128
#: Share of a block's differences that its width must hold.
HELD = 0.9
#: A chunk is closed once it holds this many ids.
CHUNK_IDS = 1 << 20
#: Texts are encoded in slices of about this many bytes, and this many words are remembered: the more, the fewer are encoded again.
SLICE_BYTES = 8 << 20
MOST_KNOWN = 600_000
#: Blocks that are packed or unpacked at once.
STEP = 1024


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    table = np.zeros(blocks * BLOCK, "<u4")
    table[:n] = ids
    table[n:] = ids[-1] if n else 0
    table = table.reshape(blocks, BLOCK)
    lowest = table.min(axis=1, initial=(1 << 32) - 1)
    table -= lowest[:, None]
    held = int(np.ceil(HELD * BLOCK)) - 1
    typical = np.partition(table, held, axis=1)[:, held]
    widths = np.searchsorted(np.uint64(1) << np.arange(33, dtype=np.uint64), typical, side="right").astype(np.uint8)
    over = np.where(widths < 32, table.T >> np.minimum(widths, 31), 0).T
    rows, slots = np.nonzero(over)
    starts = np.concatenate(([0], np.cumsum(widths.astype(np.int64) * BLOCK // 8)))
    area = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        same = np.flatnonzero(widths == width)
        for some in np.array_split(same, -(-len(same) // STEP)):
            shown = np.unpackbits(table[some].view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
            packed = np.packbits(shown.reshape(len(some), -1), axis=1, bitorder="little")
            area[starts[some, None] + np.arange(packed.shape[1])] = packed
    parts = [
        np.array([n, blocks], "<u8"), lowest.astype("<u4"), widths,
        np.bincount(rows, minlength=blocks).astype(np.uint8), starts[:-1].astype("<u8"), area,
        slots.astype(np.uint8), over[rows, slots].astype("<u4"),
    ]
    return b"".join(x.tobytes() for x in parts)


def unpack(data: bytes) -> np.ndarray:
    """The ids that ``pack`` was given."""
    n, blocks = (int(x) for x in np.frombuffer(data, "<u8", 2))
    at = 16

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    lowest, widths, outliers = take("<u4", blocks), take("u1", blocks), take("u1", blocks)
    starts = take("<u8", blocks).astype(np.int64)
    area = take("u1", int(widths.astype(np.int64).sum()) * BLOCK // 8)
    total = int(outliers.sum())
    slots, high = take("u1", total), take("<u4", total)
    table = np.zeros((blocks, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        same = np.flatnonzero(widths == width)
        weights = np.uint32(1) << np.arange(width, dtype=np.uint32)
        for some in np.array_split(same, -(-len(same) // STEP)):
            packed = area[starts[some, None] + np.arange(int(width) * BLOCK // 8)]
            shown = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(some), BLOCK, width)
            table[some] = shown @ weights
    rows = np.repeat(np.arange(blocks), outliers)
    table[rows, slots] |= high << widths[rows].astype(np.uint32)
    return (table + lowest[:, None]).reshape(-1)[:n]


def write_token_files(docs: DataFrame, vocabulary: bytes, path: str, end_id: int = 0) -> None:
    """Encode every document and write the ids to ``path`` in ascending ``doc_id`` order.

    ``end_id`` follows each document's ids.  A null or empty text is just the
    end id.  Rows that share a ``doc_id`` are all kept, ordered by text; null
    ids come first.  Other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, chunk, before = None, TaskContext.get().partitionId(), 0, 0
        for batch in slices(batches, size=SLICE_BYTES):
            encode = encode or library_encoder(vocabulary, most_known=MOST_KNOWN)
            ids, begins = token_ids(batch.column("text"), encode)
            ids = np.insert(ids, begins[1:], end_id)
            begins = begins + np.arange(len(begins))
            cuts = [0, *(np.flatnonzero(np.diff(begins[:-1] // CHUNK_IDS)) + 1), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                own = ids[begins[a] : begins[b]]
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "chunk": chunk, "part_start": before, "n_tokens": len(own),
                    "doc_ids": batch.column("doc_id")[a:b].to_pylist(), "lengths": np.diff(begins[a : b + 1]).tolist(), "data": pack(own),
                }], schema=pa.schema([
                    ("part", pa.int32()), ("chunk", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(batch.schema.field("doc_id").type)), ("lengths", pa.list_(pa.int64())), ("data", pa.binary()),
                ]))
                chunk, before = chunk + 1, before + len(own)

    schema = f"part int, chunk int, part_start long, n_tokens long, doc_ids array<{key}>, lengths array<long>, data binary"
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files: ``doc_id, start, ids``.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit integers, the end id included.
    """
    files = spark.read.parquet(path)
    # One row for each written partition, however many documents there are.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = dict(zip((r.part for r in totals), np.concatenate(([0], np.cumsum([r.n for r in totals], dtype=np.int64))).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                value = {name: row.column(name)[0] for name in row.schema.names}
                ids = unpack(value["data"].as_buffer()).astype("<u4")
                lengths = value["lengths"].values.to_numpy()
                begins = np.concatenate(([0], np.cumsum(lengths)))
                first = starts[value["part"].as_py()] + value["part_start"].as_py()
                packed = [ids[a:b].tobytes() for a, b in zip(begins, begins[1:])]
                yield pa.record_batch([value["doc_ids"].values, pa.array(first + begins[:-1]), pa.array(packed, pa.binary())], ["doc_id", "start", "ids"])

    key = files.schema["doc_ids"].dataType.elementType.simpleString()
    return files.select("part", "part_start", "doc_ids", "lengths", "data").mapInArrow(run, f"doc_id {key}, start long, ids binary")
