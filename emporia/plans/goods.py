"""The goods feed: every goods change widened with shop, categories and geography.

Unlike order lines, the keys come from the change itself, not from the goods
dimension: the category chain starts at the change's ``goodsCatId``, the shop
is found by the change's ``shopId`` text, and both in-shop categories by the
change's own ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.numbers import parse_integer
from emporia.operators.changes import route_by_table, select_map_texts
from emporia.operators.lookups import (
    area_chain, category_chain, category_complete, category_ids_integral, found, or_default,
    shop_category_pair, shop_chain,
)
from emporia.plans.order_lines import wide_columns
from emporia.schemas import GOODS_SOURCE_COLUMNS

GOODS_WIDE_COLUMNS = [
    "seq", "eventType", "goodsId", "goodsSn", "productNo", "goodsName", "goodsImg", "shopId",
    "shopName", "goodsType", "marketPrice", "shopPrice", "warnStock", "goodsStock", "goodsUnit",
    "goodsTips", "isSale", "isBest", "isHot", "isNew", "isRecom", "goodsCatIdPath",
    "goodsThirdCatId", "goodsThirdCatName", "goodsSecondCatId", "goodsSecondCatName",
    "goodsFirstCatId", "goodsFirstCatName", "shopCatId1", "shopCatName1", "shopCatId2",
    "shopCatName2", "brandId", "goodsDesc", "goodsStatus", "saleNum", "saleTime", "visitNum",
    "appraiseNum", "isSpec", "gallery", "goodsSeoKeywords", "illegalRemarks", "dataFlag",
    "createTime", "isFreeShipping", "goodsSerachKeywords", "modifyTime", "cityId", "cityName",
    "regionId", "regionName",
]
# The published feed drops the change's seq and eventType.
GOODS_FEED_COLUMNS = GOODS_WIDE_COLUMNS[2:]


def widen_goods_changes(changes: DataFrame, cats: DataFrame, shops: DataFrame, org: DataFrame,
                        shop_cats: DataFrame, swap_shop_categories: bool = False) -> DataFrame:
    """Every goods change with lookups resolved and ``reason`` (null when publishable).

    In-shop categories map first to first and second to second;
    ``swap_shop_categories`` publishes the category found for the second id in
    the first pair of columns and the reverse, for feeds whose consumers
    expect the roles crossed.
    """
    routed = route_by_table(changes, "goods")
    names = [*GOODS_SOURCE_COLUMNS, "goodsCatId", "shopCatId1", "shopCatId2"]
    base = select_map_texts(routed, ["seq", "eventType"], names, prefix="_t_")
    base = base.withColumn("_goods_id", parse_integer(F.col("_t_goodsId")))
    base = base.withColumn("_leaf_cat", parse_integer(F.col("_t_goodsCatId"), "int"))
    out = category_chain(base, F.col("_leaf_cat").cast("string"), cats)
    out = shop_chain(out, F.col("_t_shopId"), shops, org, by_text=True)
    first, second = F.col("_t_shopCatId1"), F.col("_t_shopCatId2")
    if swap_shop_categories:
        first, second = second, first
    out = shop_category_pair(out, first, second, shop_cats)
    reason = (
        F.when(F.col("_t_goodsId").isNull(), F.lit("missing goodsId"))
        .when(F.col("_goods_id").isNull(), F.lit("invalid goodsId"))
        .when(F.col("_t_goodsCatId").isNull(), F.lit("missing goodsCatId"))
        .when(F.col("_leaf_cat").isNull(), F.lit("invalid goodsCatId"))
        .when(~category_complete(), F.lit("missing category level"))
        .when(~category_ids_integral(), F.lit("category id is not an integer"))
    )
    looked_up = wide_columns(F.col("_t_shopId"))
    values = {c: F.col(f"_t_{c}").alias(c) for c in GOODS_SOURCE_COLUMNS}
    values["goodsId"] = F.col("_goods_id").alias("goodsId")
    values["shopName"] = or_default(found("_shop_id"), F.col("_shop_name"), "").alias("shopName")
    for name in ("goodsThirdCatId", "goodsThirdCatName", "goodsSecondCatId", "goodsSecondCatName",
                 "goodsFirstCatId", "goodsFirstCatName", "cityId", "cityName", "regionId", "regionName"):
        values[name] = looked_up[name]
    values["shopCatId1"] = F.col("shopCatId1")
    values["shopCatName1"] = F.col("shopCatName1")
    values["shopCatId2"] = F.col("shopCatId2")
    values["shopCatName2"] = F.col("shopCatName2")
    values["seq"] = F.col("seq")
    values["eventType"] = F.col("eventType")
    return out.select(
        *[values[c] for c in GOODS_WIDE_COLUMNS],
        F.col("_t_goodsId").alias("_raw_goodsId"),
        reason.alias("reason"),
    )


def goods_wide(widened: DataFrame) -> DataFrame:
    return widened.where(F.col("reason").isNull()).select(*GOODS_WIDE_COLUMNS)


def goods_wide_rejects(widened: DataFrame) -> DataFrame:
    return widened.where(F.col("reason").isNotNull()).select(
        "seq", "eventType", F.col("_raw_goodsId").alias("goodsId"), "reason")


def goods_shop_categories(snapshot: DataFrame, shop_cats: DataFrame) -> DataFrame:
    """Each goods item's two in-shop categories, first to first and second to second."""
    g = snapshot.select("goodsId", "shopCatId1", "shopCatId2")
    out = shop_category_pair(
        g.withColumnsRenamed({"shopCatId1": "_k1", "shopCatId2": "_k2"}),
        F.col("_k1").cast("string"), F.col("_k2").cast("string"), shop_cats)
    return out.select("goodsId", "shopCatId1", "shopCatName1", "shopCatId2", "shopCatName2")


def goods_category_levels(goods: DataFrame, cats: DataFrame) -> DataFrame:
    """Each goods item's leaf category resolved into its three levels."""
    out = category_chain(goods.select("goodsId", "goodsCatId"), F.col("goodsCatId").cast("string"), cats)
    return out.select(
        "goodsId",
        F.col("_cat3_id").alias("cat3Id"), F.col("_cat3_name").alias("cat3Name"),
        F.col("_cat2_id").alias("cat2Id"), F.col("_cat2_name").alias("cat2Name"),
        F.col("_cat1_id").alias("cat1Id"), F.col("_cat1_name").alias("cat1Name"),
        category_complete().alias("complete"),
    )


def shop_geography(shops: DataFrame, org: DataFrame) -> DataFrame:
    """Each shop with its city and the city's region; misses give 0 and ""."""
    base = shops.select(
        F.col("shopId").alias("_sid"), F.col("shopName").alias("_sname"), F.col("areaId").alias("_sarea"))
    out = area_chain(base, F.col("_sarea"), org)
    city_hit = found("_shop_city_id")
    region_hit = found("_shop_region_id")
    return out.select(
        F.col("_sid").alias("shopId"), F.col("_sname").alias("shopName"), F.col("_sarea").alias("areaId"),
        or_default(city_hit, F.col("_shop_city_id"), 0).alias("cityId"),
        or_default(city_hit, F.col("_shop_city_name"), "").alias("cityName"),
        or_default(region_hit, F.col("_shop_region_id"), 0).alias("regionId"),
        or_default(region_hit, F.col("_shop_region_name"), "").alias("regionName"),
    )
