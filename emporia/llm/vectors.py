"""Searches of a query set against all vectors, in blocks.

Vectors are dealt into shards and queries into blocks of bounded size; each
pair of a shard and a block is one task's work, done with the shard's own tree.
Every search starts from a score that the query's k-th best result is known to
reach: the k-th best in a small sample that all tasks share.  The shards'
results of a query are then merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.texts import stored

SHARD_ROWS = 8192
BLOCK_ROWS = 1024
#: Least number of shards, so that small tables are spread too.
LEAST_SHARDS = 16
#: Vectors in the sample from which the first bounds come.
SAMPLE_ROWS = 2048
#: Vectors in a leaf of a tree, and queries that walk a tree together.
LEAF, GROUP = 128, 64


def usable(vectors: DataFrame, zero: bool) -> DataFrame:
    """``vec_id, vector array<double>`` without null, empty or non-finite ones; all-zero ones stay if ``zero``."""
    vector = F.col("vector").cast("array<double>")
    fine = vectors.select("vec_id", vector.alias("vector")).where(
        F.expr("vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    )
    return fine if zero else fine.where(F.exists("vector", lambda x: x != 0))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as rows."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def halves(points: np.ndarray, split: Callable[[np.ndarray], np.ndarray], rows: np.ndarray | None = None) -> list[np.ndarray]:
    """Leaves of a binary tree: rows are halved at the median of ``split`` until they fit a leaf."""
    rows = np.arange(len(points)) if rows is None else rows
    if len(rows) <= LEAF:
        return [rows]
    order = rows[np.argsort(split(points[rows]), kind="stable")]
    return halves(points, split, order[: len(order) // 2]) + halves(points, split, order[len(order) // 2 :])


class Best:
    """The k best (score, id) of each query so far: highest scores first, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, k: int, floor: np.ndarray):
        self.queries, self.k, self.floor = queries, k, floor.copy()
        self.scores, self.ids = np.full((len(queries), k), np.nan), np.zeros((len(queries), k), np.int64)  # places without a score come last

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some queries (``rows``, each once) with some vectors."""
        r, c = np.nonzero((scores >= self.floor[rows, None]) & (ids[None, :] != self.queries[rows, None]))
        if not len(r):
            return
        # Only queries with a new score are sorted again.
        some, row = np.unique(r, return_inverse=True)
        better = rows[some]
        row = np.concatenate((np.repeat(np.arange(len(some)), self.k), row))
        score, vec = np.concatenate((self.scores[better].ravel(), scores[r, c])), np.concatenate((self.ids[better].ravel(), ids[c]))
        order = np.lexsort((vec, -score, row))
        row = row[order]
        order = order[np.arange(len(row)) - np.searchsorted(row, row) < self.k].reshape(-1, self.k)
        self.scores[better], self.ids[better] = score[order], vec[order]
        self.floor[better] = np.fmax(self.floor[better], self.scores[better, -1])

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector and score of every result."""
        row, place = np.nonzero(~np.isnan(self.scores))
        return self.queries[row], self.ids[row, place], self.scores[row, place]


#: Builds a shard's tree from its vectors and returns the search: queries, their best so far -> nothing.
Index = Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray, Best], None]]


def search(queries: DataFrame, vectors: DataFrame, k: int, index: Index) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, its own id left out.

    Both tables hold ``vec_id, vector`` as ``usable`` returns them.  Returns
    ``query_id, rank, vec_id, score``.  Only vectors as long as the query are
    compared with it.
    """
    vectors = stored(vectors, "vectors")
    queries = stored(queries, "queries")
    n_vectors, n_queries = vectors.count(), queries.count()
    shards, blocks = max(LEAST_SHARDS, -(-n_vectors // SHARD_ROWS)), max(1, -(-n_queries // BLOCK_ROWS))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    sizes: dict[int, tuple] = {}
    for size in {len(r.vector) for r in sample}:
        own = [r for r in sample if len(r.vector) == size]
        sizes[size] = (np.array([r.vec_id for r in own]), np.array([r.vector for r in own]))

    def first_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            floors = []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("vector")):
                ids, rows = sizes.get(len(vector), (np.zeros(0), np.zeros((0, len(vector)))))
                scores = (rows @ vector.values.to_numpy())[ids != vec_id]
                # Rounding may differ between ways of summing, so the bound is let down a little.
                floors.append(np.partition(scores, -k)[-k] - 1e-9 * max(1.0, abs(scores).max()) if len(scores) >= k else -np.inf)
            yield pa.record_batch([*batch.columns, pa.array(floors, pa.float64())], ["vec_id", "vector", "floor"])

    bounded = queries.mapInArrow(first_bounds, "vec_id long, vector array<double>, floor double")
    key = ["size", "shard", "block"]
    left = bounded.select("*", F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    left = left.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    right = vectors.select("*", F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).alias("shard"))
    right = right.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    def meet(asked: pa.Table, shard: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not shard.num_rows:
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        asked = asked.sort_by("vec_id")
        shard = shard.sort_by("vec_id")
        best = Best(asked["vec_id"].to_numpy(), k, asked["floor"].to_numpy())
        index(matrix(shard["vector"]), shard["vec_id"].to_numpy())(matrix(asked["vector"]), best)
        return pa.table([pa.array(x) for x in best.found()], names)

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(meet, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
