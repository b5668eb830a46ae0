"""Shared helpers: whole texts as Arrow batches, words as codes, job folders."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    return f"{base.rstrip('/')}/llm/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to shared storage and read back, so later steps never redo it."""
    spark = df.sparkSession
    path = work_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def map_texts(df: DataFrame, work: Callable[..., pa.RecordBatch], schema: str, tools: Callable[[], object] | None = None, size: int = SLICE_BYTES) -> DataFrame:
    """Apply ``work`` to the rows of ``df`` (which has a ``text`` column) in batches of about ``size`` bytes of text.

    What ``tools`` makes is made once per task, given to ``work`` after the
    batch, and let go when the task ends.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        made = [tools()] if tools else []
        for batch in slices(batches, size=size):
            yield work(batch, *made)

    return df.mapInArrow(run, schema)


def coded(pieces: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A code for each piece, and the distinct pieces that the codes stand for."""
    encoded = pieces.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


def words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Words between ASCII white space: each text's first word (and the end), and all words in order."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    offsets, flat = lists.offsets.to_numpy().astype(np.int64), lists.flatten()
    offsets = offsets - offsets[0]
    full = pc.greater(pc.binary_length(flat), 0)  # white space at a text's ends leaves empty pieces
    kept = np.concatenate(([0], np.cumsum(full.to_numpy(zero_copy_only=False))))
    return kept[offsets], flat.filter(full)


def spread(values: np.ndarray, starts: np.ndarray, codes: np.ndarray, step: int = 1 << 17) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[starts[c]:starts[c + 1]]`` for every code, with where each begins."""
    lengths = np.diff(starts)[codes]
    begins = np.concatenate(([0], np.cumsum(lengths)))
    out = np.empty(begins[-1], values.dtype)
    for k in range(0, len(codes), step):  # in steps, so that the index arrays stay small
        some = slice(k, k + step)
        a, b = begins[k], begins[min(k + step, len(codes))]
        out[a:b] = values[np.arange(a, b) + np.repeat(starts[codes[some]] - begins[some][: len(codes[some])], lengths[some])]
    return out, begins


def strings(array: pa.Array) -> np.ndarray:
    """The array's strings as Python objects."""
    return array.to_numpy(zero_copy_only=False)
