"""Ordered scans within a key that stay balanced when one key is hot.

A window partitioned by the key alone sends every row of a key to one task;
if a key holds a third of the data, so does that task.  These scans partition
by (key, bucket) instead, where the bucket is a range of the ordering value.
Each bucket is scanned on its own, then one row per (key, bucket) carries the
value across bucket edges with a second window whose size per key is the
number of buckets, not the number of rows.

Supported scans of column ``value`` ordered by ``order``:

* ``next``: the value on the following row of the key;
* ``prev``: the value on the preceding row;
* ``last_non_null``: the last non-null value at or before the row (as-of);
* ``next_non_null``: the first non-null value at or after the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def range_bucket(order: Column, low: int, high: int, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket number of an integral ordering value within [low, high]."""
    width = max(1, (int(high) - int(low)) // max(1, buckets) + 1)
    return F.floor((order - F.lit(int(low))) / F.lit(width)).cast("bigint")


def bounds(df: DataFrame, column: str) -> tuple[int, int]:
    """Least and greatest value of an integral column (one small aggregate)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    if row is None or row["lo"] is None:
        return 0, 0
    return int(row["lo"]), int(row["hi"])


def scan_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
    how: str,
) -> DataFrame:
    """Add ``out``: the ``how`` scan of ``value`` within each key, ordered by ``order``.

    ``bucket`` must not decrease along ``order`` within a key.
    """
    keys = list(keys)
    order_cols = [F.col(c) for c in order]
    b = "_scan_bucket"
    data = df.withColumn(b, bucket)
    part = [*keys, b]
    w = Window.partitionBy(*part).orderBy(*order_cols)
    across = Window.partitionBy(*keys).orderBy(b)
    ordkey = F.struct(*order_cols)
    v = F.col(value)

    if how == "next":
        inner = F.lead(v).over(w)
        edge_here = F.lead(ordkey).over(w).isNull()
        edge = F.min_by(v, ordkey)
        carry = F.lead(F.col("_scan_edge_value")).over(across)
    elif how == "prev":
        inner = F.lag(v).over(w)
        edge_here = F.lag(ordkey).over(w).isNull()
        edge = F.max_by(v, ordkey)
        carry = F.lag(F.col("_scan_edge_value")).over(across)
    elif how == "last_non_null":
        inner = F.last(v, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        edge_here = inner.isNull()
        edge = F.max_by(v, F.when(v.isNotNull(), ordkey))
        carry = F.last(F.col("_scan_edge_value"), ignorenulls=True).over(
            across.rowsBetween(Window.unboundedPreceding, -1))
    elif how == "next_non_null":
        inner = F.first(v, ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        edge_here = inner.isNull()
        edge = F.min_by(v, F.when(v.isNotNull(), ordkey))
        carry = F.first(F.col("_scan_edge_value"), ignorenulls=True).over(
            across.rowsBetween(1, Window.unboundedFollowing))
    else:
        raise ValueError(f"unknown scan {how!r}")

    scanned = data.withColumn("_scan_inner", inner).withColumn("_scan_edge", edge_here)
    summary = (
        data.groupBy(*part).agg(edge.alias("_scan_edge_value"))
        .withColumn("_scan_carry", carry)
        .drop("_scan_edge_value")
        .withColumnsRenamed({c: f"_s_{c}" for c in part})
    )
    joined = scanned.join(summary, [scanned[c].eqNullSafe(F.col(f"_s_{c}")) for c in part], "left")
    result = joined.withColumn(
        out, F.when(F.col("_scan_edge"), F.col("_scan_carry")).otherwise(F.col("_scan_inner")))
    return result.drop(b, "_scan_inner", "_scan_edge", "_scan_carry", *[f"_s_{c}" for c in part])
