"""Approximate nearest neighbours from low-dimensional stable projections.

Projected on Gaussian (2-stable) directions, the squared distance of two points
is their true one times a chi-square variable.  A kd-tree over the projections
yields a query's projected neighbours from the nearest on; each is verified on
the original vectors.  The search stops once a point as near as the current
k-th best would, by the chi-square test, almost surely have been met already.

The largest inner product becomes the least distance by one more coordinate
that brings all vectors of a shard to the same length.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp

import numpy as np
from pyspark.sql import DataFrame

from emporia.llm.vectors import GROUP, Best, halves, search, usable

#: Projected dimensions (even, for the closed form of the chi-square distribution).
PROJECTED = 10
#: Chance with which each true neighbour must have been met when a search stops.
CONFIDENCE = 0.97


def chi_square_quantile(chance: float, dimensions: int) -> float:
    """The value below which a chi-square variable of even ``dimensions`` falls with ``chance``."""
    low, high = 0.0, 100.0 * dimensions
    for _ in range(80):
        middle = (low + high) / 2
        term = total = 1.0
        for k in range(1, dimensions // 2):
            term *= middle / 2 / k
            total += term
        low, high = (middle, high) if 1 - exp(-middle / 2) * total < chance else (low, middle)
    return high


def projected_tree(points: np.ndarray, ids: np.ndarray) -> Callable[[np.ndarray, Best], None]:
    """Build a shard's kd-tree over the projections and return its search."""
    squares = (points**2).sum(axis=1)
    longest = squares.max()
    directions = np.random.default_rng(7).normal(size=(points.shape[1] + 1, PROJECTED))
    projected = np.column_stack((points, np.sqrt(longest - squares))) @ directions
    leaves = halves(projected, lambda part: part[:, np.ptp(part, axis=0).argmax()])
    low = np.array([projected[rows].min(axis=0) for rows in leaves])
    high = np.array([projected[rows].max(axis=0) for rows in leaves])
    enough = chi_square_quantile(CONFIDENCE, PROJECTED)

    def find(queries: np.ndarray, best: Best) -> None:
        lengths = (queries**2).sum(axis=1)
        asked = queries @ directions[:-1]
        gaps = np.array([(np.maximum(0, np.maximum(low - q, q - high)) ** 2).sum(axis=1) for q in asked])
        near = np.argsort(gaps.argmin(axis=1), kind="stable")  # queries of one region go together
        for some in np.array_split(near, -(-len(near) // GROUP)):
            for leaf in np.argsort(gaps[some].min(axis=0), kind="stable"):
                # Squared distance of the k-th best so far, from its inner product.
                reach = np.maximum(0, longest + lengths[some] - 2 * best.floor[some])
                active = some[gaps[some, leaf] <= enough * reach]
                if len(active):
                    rows = leaves[leaf]
                    best.offer(active, ids[rows], queries[active] @ points[rows].T)

    return find


def nearest(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """For each query about the ``k`` vectors with the largest inner product, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector``.  Returns ``query_id, rank`` (from
    1), ``vec_id, score``; scores are exact.  Vectors that are null, empty, zero
    or hold null or non-finite numbers take no part; other columns are ignored.
    Rows that repeat a ``vec_id`` each count.
    """
    return search(usable(queries, False), usable(vectors, False), k, projected_tree)
