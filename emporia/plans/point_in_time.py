"""Order lines widened with the dimensions as they stood when each line was written.

Each lookup is an as-of join: the line needs the latest version of a
dimension key with a seq below its own.  Rather than joining every line to
every version of its key (quadratic for a hot goods item), lines and versions
of the same key are merged into one sequence ordered by seq, and each line
carries forward the last version before it.  The merge uses the bucketed
scans of :mod:`emporia.operators.sequence`, so one hot key is spread over many
tasks.  Seven such steps resolve goods, three category levels, shop, city and
region, each step keyed by a value found in the step before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.functions.numbers import parse_integer
from emporia.operators.changes import REASON, inserts_only
from emporia.operators.replay import SNAPSHOT_ORDER
from emporia.operators.sequence import bounds, range_bucket, scan_within_key
from emporia.plans.changelog import typed_order_lines
from emporia.plans.history import applied_changes
from emporia.plans.order_lines import WIDE_LINE_COLUMNS
from emporia.schemas import DELETE_EVENT, DimensionSpec


def dimension_versions(snapshot_dim: DataFrame, changes: DataFrame, spec: DimensionSpec,
                       key_type: str) -> DataFrame:
    """``(_k, _o, _v)``: every version of every key; ``_v.deleted`` marks a delete."""
    values = [c for c in spec.columns if c != spec.key]
    snap = snapshot_dim.select(
        F.col(spec.key).cast(key_type).alias("_k"), F.lit(SNAPSHOT_ORDER).alias("_o"),
        F.struct(F.lit(False).alias("deleted"), *[F.col(c) for c in values]).alias("_v"))
    applied = applied_changes(changes, spec).select(
        F.col(spec.key).cast(key_type).alias("_k"), F.col("seq").alias("_o"),
        F.struct((F.col("eventType") == DELETE_EVENT).alias("deleted"), *[F.col(c) for c in values]).alias("_v"))
    return snap.unionByName(applied)


def as_of(facts: DataFrame, key: Column, versions: DataFrame, out: str, bucket_range: tuple[int, int],
          cut_lineage: bool = True) -> DataFrame:
    """Add ``out``: the version of ``key`` current just before each fact's ``_o`` (null if none or deleted).

    ``facts`` must have an ``_o`` column (its seq); all its columns ride along
    in one struct through the merge, so no join back is needed.  A fact whose
    key is null gets its own group (keyed by its ``_o``), so missing keys never
    pile up in one task.  With ``cut_lineage`` (the default) the result is
    checkpointed: chained as-of steps would otherwise grow the plan with every
    step.
    """
    lo, hi = bucket_range
    vtype = versions.schema["_v"].dataType
    ktype = versions.schema["_k"].dataType
    fact_cols = facts.columns
    k = key.cast(ktype)
    left = facts.select(
        k.alias("_k"), F.when(k.isNull(), F.col("_o")).alias("_k_null"), "_o",
        F.lit(None).cast(vtype).alias("_v"), F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"))
    right = versions.select(
        "_k", F.lit(None).cast("bigint").alias("_k_null"), "_o", "_v",
        F.lit(None).cast(left.schema["_fact"].dataType).alias("_fact"))
    merged = left.unionByName(right)
    bucket = range_bucket(F.greatest(F.col("_o"), F.lit(lo)), lo, hi)
    scanned = scan_within_key(merged, ["_k", "_k_null"], ["_o"], bucket, "_v", "_asof", "last_non_null")
    hits = scanned.where(F.col("_fact").isNotNull()).select(
        *[F.col(f"_fact.{c}").alias(c) for c in fact_cols],
        F.when(~F.col("_asof.deleted"), F.col("_asof")).alias(out))
    return hits.checkpoint() if cut_lineage else hits


def order_lines_point_in_time(changes: DataFrame, snapshots: dict[str, DataFrame],
                              specs: dict[str, DimensionSpec], cut_every: int = 1) -> DataFrame:
    """Inserted order lines (one per distinct seq) widened as of their own seq.

    ``snapshots`` and ``specs`` hold the bootstrap tables and definitions under
    the names goods, goods_cats, shops and org.  Lineage is cut after every
    ``cut_every``-th as-of step and after the last.
    """
    lo, hi = bounds(changes, "seq")
    rng = (lo, hi)
    lines = inserts_only(typed_order_lines(changes)).where(F.col(REASON).isNull()).dropDuplicates(["seq"])
    facts = lines.select("seq", "ogId", "orderId", "goodsId", "goodsNum", "goodsPrice", F.col("seq").alias("_o"))

    goods_v = dimension_versions(snapshots["goods"], changes, specs["goods"], "bigint")
    cats_v = dimension_versions(snapshots["goods_cats"], changes, specs["goods_cats"], "string")
    shops_v = dimension_versions(snapshots["shops"], changes, specs["shops"], "bigint")
    org_v = dimension_versions(snapshots["org"], changes, specs["org"], "bigint")

    steps = [
        (F.col("goodsId"), goods_v, "_g"),
        (F.col("_g.goodsCatId").cast("string"), cats_v, "_c3"),
        (F.col("_c3.parentId"), cats_v, "_c2"),
        (F.col("_c2.parentId"), cats_v, "_c1"),
        (F.col("_g.shopId"), shops_v, "_s"),
        (F.col("_s.areaId"), org_v, "_city"),
        (F.col("_city.parentId"), org_v, "_region"),
    ]
    out = facts
    for i, (key, versions, name) in enumerate(steps, 1):
        out = as_of(out, key, versions, name, rng, cut_lineage=(i % cut_every == 0 or i == len(steps)))

    c3_id = parse_integer(F.col("_g.goodsCatId").cast("string"), "int")
    c2_id = parse_integer(F.col("_c3.parentId"), "int")
    c1_id = parse_integer(F.col("_c2.parentId"), "int")
    ok = (
        F.col("_g").isNotNull() & F.col("_c3").isNotNull() & F.col("_c2").isNotNull() & F.col("_c1").isNotNull()
        & c3_id.isNotNull() & c2_id.isNotNull() & c1_id.isNotNull()
    )
    shop_hit = F.col("_s").isNotNull()
    city_hit = F.col("_city").isNotNull()
    region_hit = F.col("_region").isNotNull()
    cols = {
        "seq": F.col("seq"), "ogId": F.col("ogId"), "orderId": F.col("orderId"), "goodsId": F.col("goodsId"),
        "goodsNum": F.col("goodsNum"), "goodsPrice": F.col("goodsPrice"), "goodsName": F.col("_g.goodsName"),
        "shopId": F.when(shop_hit, F.col("_g.shopId")).otherwise(F.lit(0).cast("bigint")),
        "goodsThirdCatId": c3_id, "goodsThirdCatName": F.col("_c3.catName"),
        "goodsSecondCatId": c2_id, "goodsSecondCatName": F.col("_c2.catName"),
        "goodsFirstCatId": c1_id, "goodsFirstCatName": F.col("_c1.catName"),
        "areaId": F.when(shop_hit, F.col("_s.areaId")).otherwise(F.lit(0)),
        "shopName": F.when(shop_hit, F.col("_s.shopName")).otherwise(F.lit("")),
        "shopCompany": F.when(shop_hit, F.col("_s.shopCompany")).otherwise(F.lit("")),
        "cityId": F.when(city_hit, F.col("_s.areaId")).otherwise(F.lit(0)),
        "cityName": F.when(city_hit, F.col("_city.orgName")).otherwise(F.lit("")),
        "regionId": F.when(region_hit, F.col("_city.parentId")).otherwise(F.lit(0)),
        "regionName": F.when(region_hit, F.col("_region.orgName")).otherwise(F.lit("")),
    }
    return out.where(ok).select(*[cols[c].alias(c) for c in WIDE_LINE_COLUMNS])
