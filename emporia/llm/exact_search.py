"""Exact top-k by inner product with ball trees.

Each shard is a ball tree.  No vector in a ball with centre c and radius r has
an inner product with q above q.c + |q| r, so balls are opened in the order of
that bound and only while it reaches the query's current k-th score.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from emporia.llm.vectors import GROUP, Best, halves, search, usable


def widest(points: np.ndarray) -> np.ndarray:
    """Position of the points between two that lie far apart."""
    far = points[np.argmax(((points - points[0]) ** 2).sum(axis=1))]
    other = points[np.argmax(((points - far) ** 2).sum(axis=1))]
    return points @ (other - far)


def ball_tree(points: np.ndarray, ids: np.ndarray) -> Callable[[np.ndarray, Best], None]:
    """Build a shard's tree and return its search."""
    leaves = halves(points, widest)
    levels = []  # balls from the leaves up; each level joins neighbours in pairs
    groups = leaves
    while True:
        centres = np.array([points[g].mean(axis=0) for g in groups])
        radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centres)])
        levels.append((centres, radii * (1 + 1e-9) + 1e-9))
        if len(groups) == 1:
            break
        groups = [np.concatenate(groups[k : k + 2]) for k in range(0, len(groups), 2)]

    def find(queries: np.ndarray, best: Best) -> None:
        norms = np.sqrt((queries**2).sum(axis=1))
        near = np.argsort((queries @ levels[0][0].T).argmax(axis=1), kind="stable")  # queries of one region go together
        for some in np.array_split(near, -(-len(near) // GROUP)):
            bounds = [queries[some] @ c.T + norms[some, None] * r for c, r in levels]
            todo = [(len(levels) - 1, 0)]
            while todo:
                level, node = todo.pop()
                active = some[bounds[level][:, node] >= best.floor[some]]
                if not len(active):
                    continue
                if level == 0:
                    rows = leaves[node]
                    best.offer(active, ids[rows], queries[active] @ points[rows].T)
                    continue
                children = [c for c in (2 * node, 2 * node + 1) if c < len(levels[level - 1][1])]
                todo += [(level - 1, c) for c in sorted(children, key=lambda c: bounds[level - 1][:, c].max())]  # the best is next

    return find


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector``.  Returns ``query_id, rank`` (from
    1), ``vec_id, score``; fewer than ``k`` rows if there are fewer other
    vectors.  Vectors that are null, empty or hold null or non-finite numbers
    take no part; other columns are ignored.  Rows that repeat a ``vec_id`` each
    count.
    """
    return search(usable(queries, True), usable(vectors, True), k, ball_tree)
