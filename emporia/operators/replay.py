"""Replay of keyed changes: last write wins per key, deletes as tombstones.

The merge is one aggregation: every candidate row of a key (the stored or
snapshot row and each usable change) competes, and ``max_by`` on the change
order keeps the latest.  ``max_by`` is a declarative aggregate, so Spark
combines map-side before the shuffle; a key that receives a third of all
changes still leaves each map task as a single row.  Copies of one change
carry the same ``seq`` and identical content, so they need no separate
deduplication here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order value of a snapshot row: lower than every change.
SNAPSHOT_ORDER = -(2**63)
DELETED = "_deleted"


def latest_by_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order``."""
    keys = list(keys)
    rest = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    latest = rows.groupBy(*keys).agg(F.max_by(packed, F.col(order)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])


def snapshot_rows(snapshot: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Snapshot rows in the replay layout: null seq, not deleted."""
    return snapshot.select(
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(False).alias(DELETED),
        *[F.col(c) for c in columns],
    )


def change_rows(changes: DataFrame, columns: Sequence[str], delete: F.Column) -> DataFrame:
    """Usable changes in the replay layout."""
    return changes.select(
        F.col("seq"),
        delete.alias(DELETED),
        *[F.col(c) for c in columns],
    )


def replay(candidates: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Final live rows of a keyed table from snapshot and change rows (tombstones dropped)."""
    keys = [key] if isinstance(key, str) else list(key)
    ordered = candidates.withColumn("_order", F.coalesce(F.col("seq"), F.lit(SNAPSHOT_ORDER)))
    latest = latest_by_key(ordered, keys, "_order")
    return latest.where(~F.col(DELETED)).drop(DELETED, "_order")
