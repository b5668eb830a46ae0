"""Order lines widened with goods, categories, shop, city and region.

The dimensions are flattened first into one row per goods item
(:func:`goods_context`), so each fact row needs a single join on ``goodsId``
however many hops the lookup chain has.  The flattened table grows with the
goods table, not with the facts; Spark broadcasts it when its measured size
allows and otherwise sort-merges with AQE splitting the hot goods partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.numbers import parse_integer
from emporia.operators.changes import REASON, inserts_only, map_text
from emporia.operators.lookups import (
    category_chain, category_complete, category_ids_integral, found, or_default, shop_chain,
)
from emporia.operators.replay import DELETED, latest_by_key
from emporia.plans.changelog import typed_order_lines
from emporia.schemas import DELETE_EVENT

WIDE_LINE_COLUMNS = [
    "seq", "ogId", "orderId", "goodsId", "goodsNum", "goodsPrice", "goodsName", "shopId",
    "goodsThirdCatId", "goodsThirdCatName", "goodsSecondCatId", "goodsSecondCatName",
    "goodsFirstCatId", "goodsFirstCatName", "areaId", "shopName", "shopCompany", "cityId",
    "cityName", "regionId", "regionName",
]


def goods_context(goods: DataFrame, cats: DataFrame, shops: DataFrame, org: DataFrame) -> DataFrame:
    """One row per goods item with its category chain and shop geography resolved."""
    g = goods.select(
        F.col("goodsId").alias("_g_id"), F.col("goodsName").alias("_g_name"),
        F.col("shopId").alias("_g_shop"), F.col("goodsCatId").alias("_g_cat"),
        F.col("shopPrice").alias("_g_price"))
    g = category_chain(g, F.col("_g_cat").cast("string"), cats)
    g = shop_chain(g, F.col("_g_shop"), shops, org)
    return g


def category_context(goods: DataFrame, cats: DataFrame) -> DataFrame:
    """One row per goods item with its category chain only: enough to tell kept lines from rejects."""
    g = goods.select(F.col("goodsId").alias("_g_id"), F.col("goodsCatId").alias("_g_cat"))
    return category_chain(g, F.col("_g_cat").cast("string"), cats)


def kept_inserted_lines(changes: DataFrame, categories: DataFrame) -> DataFrame:
    """The inserted order lines that the wide feed keeps, with their own values only.

    A line is kept or rejected by its numbers, its goods and its category
    chain; shop and region lookups never reject, so reports that need no shop
    columns skip those joins.
    """
    typed = inserts_only(typed_order_lines(changes))
    joined = typed.join(categories, F.col("goodsId") == F.col("_g_id"), "left")
    reason = F.coalesce(
        F.col(REASON), F.when(F.col("_g_id").isNull(), F.lit("unknown goods")), category_problem())
    return joined.where(reason.isNull()).select(
        "seq", "executeTime", "ogId", "orderId", "goodsId", "goodsNum", "goodsPrice")


def wide_columns(shop_id: F.Column) -> dict[str, F.Column]:
    """Looked-up columns of a widened order line or goods row, with miss defaults, by name."""
    shop_hit = found("_shop_id")
    city_hit = found("_shop_city_id")
    region_hit = found("_shop_region_id")
    cols = {
        "shopId": shop_id,
        "goodsThirdCatId": parse_integer(F.col("_cat3_id"), "int"),
        "goodsThirdCatName": F.col("_cat3_name"),
        "goodsSecondCatId": parse_integer(F.col("_cat2_id"), "int"),
        "goodsSecondCatName": F.col("_cat2_name"),
        "goodsFirstCatId": parse_integer(F.col("_cat1_id"), "int"),
        "goodsFirstCatName": F.col("_cat1_name"),
        "areaId": or_default(shop_hit, F.col("_shop_area"), 0),
        "shopName": or_default(shop_hit, F.col("_shop_name"), ""),
        "shopCompany": or_default(shop_hit, F.col("_shop_company"), ""),
        "cityId": or_default(city_hit, F.col("_shop_city_id"), 0),
        "cityName": or_default(city_hit, F.col("_shop_city_name"), ""),
        "regionId": or_default(region_hit, F.col("_shop_region_id"), 0),
        "regionName": or_default(region_hit, F.col("_shop_region_name"), ""),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def category_problem() -> F.Column:
    return (
        F.when(~category_complete(), F.lit("missing category level"))
        .when(~category_ids_integral(), F.lit("category id is not an integer"))
    )


def widen_lines(typed_lines: DataFrame, context: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed order-line changes joined to the goods context, with ``reject_reason``.

    Columns named in ``carry`` are passed through unchanged.
    """
    joined = typed_lines.join(context, F.col("goodsId") == F.col("_g_id"), "left")
    reason = F.coalesce(
        F.col(REASON),
        F.when(F.col("_g_id").isNull(), F.lit("unknown goods")),
        category_problem(),
    )
    shop_id = or_default(found("_shop_id"), F.col("_g_shop"), 0).cast("bigint")
    return joined.select(
        "seq", "eventType", "executeTime", "ogId", "orderId", "goodsId", "goodsNum", "goodsPrice",
        F.col("_g_name").alias("goodsName"),
        *wide_columns(shop_id).values(),
        reason.alias(REASON),
        *carry,
    )


def order_lines_wide(changes: DataFrame, context: DataFrame) -> DataFrame:
    """Each inserted order line that can be widened; repeats kept."""
    wide = widen_lines(inserts_only(typed_order_lines(changes)), context)
    return wide.where(F.col(REASON).isNull()).select(*WIDE_LINE_COLUMNS)


def order_lines_wide_with_time(changes: DataFrame, context: DataFrame) -> DataFrame:
    """Widened inserted lines with the change's executeTime, for reports."""
    wide = widen_lines(inserts_only(typed_order_lines(changes)), context)
    return wide.where(F.col(REASON).isNull()).select(*WIDE_LINE_COLUMNS, "executeTime")


def order_line_rejects(changes: DataFrame, context: DataFrame) -> DataFrame:
    """Inserted order lines that cannot be typed or widened, with the raw ogId and a reason."""
    typed = typed_order_lines(changes.withColumn("_raw_og", map_text("ogId")), carry=("_raw_og",))
    wide = widen_lines(inserts_only(typed), context, carry=("_raw_og",))
    return wide.where(F.col(REASON).isNotNull()).select(
        "seq", F.col("_raw_og").alias("ogId"), F.col(REASON).alias("reason"))


def order_line_state(changes: DataFrame, context: DataFrame) -> DataFrame:
    """Current wide row of every order line, keyed by ogId.

    A delete with a valid ogId removes the line; every other change is a put
    that replaces it when it can be widened.  The latest applied change by seq
    wins; a rejected put changes nothing.
    """
    typed = typed_order_lines(changes)
    is_delete = F.col("eventType") == DELETE_EVENT
    deletes = typed.where(is_delete & F.col(REASON).isNull()).select(
        "ogId", "seq", F.lit(True).alias(DELETED),
        *[F.lit(None).cast(t).alias(c) for c, t in _STATE_VALUE_TYPES])
    puts = widen_lines(typed.where(~is_delete), context).where(F.col(REASON).isNull()).select(
        "ogId", "seq", F.lit(False).alias(DELETED), *[c for c, _ in _STATE_VALUE_TYPES])
    latest = latest_by_key(deletes.unionByName(puts), ["ogId"], "seq")
    return latest.where(~F.col(DELETED)).select(*STATE_COLUMNS)


STATE_COLUMNS = ["ogId", "seq", "eventType", *[c for c in WIDE_LINE_COLUMNS if c not in ("seq", "ogId")]]
_STATE_VALUE_TYPES = [
    ("eventType", "string"), ("orderId", "bigint"), ("goodsId", "bigint"), ("goodsNum", "bigint"),
    ("goodsPrice", "double"), ("goodsName", "string"), ("shopId", "bigint"),
    ("goodsThirdCatId", "int"), ("goodsThirdCatName", "string"), ("goodsSecondCatId", "int"),
    ("goodsSecondCatName", "string"), ("goodsFirstCatId", "int"), ("goodsFirstCatName", "string"),
    ("areaId", "int"), ("shopName", "string"), ("shopCompany", "string"), ("cityId", "int"),
    ("cityName", "string"), ("regionId", "int"), ("regionName", "string"),
]
