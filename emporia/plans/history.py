"""Change history of dimensions: type-2 versions and change summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators.changes import REASON
from emporia.operators.replay import SNAPSHOT_ORDER
from emporia.operators.sequence import bounds, range_bucket, scan_within_key
from emporia.plans.dimensions import typed_dimension_changes
from emporia.schemas import DELETE_EVENT, DimensionSpec


def applied_changes(changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Usable insert, update and delete changes of a dimension, one row per distinct seq."""
    typed = typed_dimension_changes(changes, spec)
    return typed.where(F.col(REASON).isNull()).dropDuplicates(["seq"])


def versions(snapshot_dim: DataFrame, changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Every version of every key: the snapshot row, then each applied insert or update.

    ``valid_from`` is the change's executeTime (null for the snapshot row) and
    ``valid_to`` the executeTime of the key's next applied change, deletes
    included; null while the version is current.
    """
    applied = applied_changes(changes, spec).select(
        "seq", "executeTime", (F.col("eventType") == DELETE_EVENT).alias("_delete"), *spec.columns)
    snap = snapshot_dim.select(
        F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp_ntz").alias("executeTime"),
        F.lit(False).alias("_delete"), *spec.columns)
    rows = snap.unionByName(applied).withColumn(
        "_order", F.coalesce(F.col("seq"), F.lit(SNAPSHOT_ORDER)))
    lo, hi = bounds(changes, "seq")
    bucket = range_bucket(F.coalesce(F.col("seq"), F.lit(lo)), lo, hi)
    scanned = scan_within_key(rows, [spec.key], ["_order"], bucket, "executeTime", "valid_to", "next")
    return scanned.where(~F.col("_delete")).withColumnRenamed("executeTime", "valid_from")


def goods_price_history(snapshot_dim: DataFrame, changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    v = versions(snapshot_dim, changes, spec)
    return v.select("goodsId", "seq", "valid_from", "valid_to", "shopPrice", "shopId", "goodsCatId", "goodsName")


def shop_history(snapshot_dim: DataFrame, changes: DataFrame, spec: DimensionSpec) -> DataFrame:
    v = versions(snapshot_dim, changes, spec)
    return v.select("shopId", "seq", "valid_from", "valid_to", "areaId", "shopName", "shopCompany")


def change_counts(snapshot_dim: DataFrame, final_dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Keys added, removed, changed and unchanged between the snapshot and the final table."""
    key = spec.key
    values = [c for c in spec.columns if c != key]
    before = snapshot_dim.select(F.col(key).alias("_k"), F.lit(True).alias("_in_before"),
                                 *[F.col(c).alias(f"_b_{c}") for c in values])
    after = final_dim.select(F.col(key).alias("_k"), F.lit(True).alias("_in_after"),
                             *[F.col(c).alias(f"_a_{c}") for c in values])
    both = before.join(after, "_k", "full")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"_b_{c}").eqNullSafe(F.col(f"_a_{c}"))
    in_b = F.coalesce(F.col("_in_before"), F.lit(False))
    in_a = F.coalesce(F.col("_in_after"), F.lit(False))
    return both.agg(
        F.count(F.when(in_a & ~in_b, True)).alias("added"),
        F.count(F.when(in_b & ~in_a, True)).alias("removed"),
        F.count(F.when(in_a & in_b & ~same, True)).alias("changed"),
        F.count(F.when(in_a & in_b & same, True)).alias("unchanged"),
    ).select(F.lit(spec.name).alias("dim_table"), "added", "removed", "changed", "unchanged")
