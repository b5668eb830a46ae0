"""Cart and review messages: typed events, rejects, and their widened feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions.text import split_location
from emporia.functions.times import render_epoch_ms
from emporia.operators import messages as msg
from emporia.operators.geo import locate
from emporia.operators.lookups import found

CART_WIDE_COLUMNS = [
    "msg_id", "goodsId", "userId", "count", "guid", "addTime", "ip", "goodsPrice", "goodsName",
    "goodsCat3", "goodsCat2", "goodsCat1", "shopId", "shopName", "shopProvinceId",
    "shopProvinceName", "shopCityId", "shopCityName", "clientProvince", "clientCity",
]
COMMENTS_WIDE_COLUMNS = [
    "msg_id", "userId", "userName", "orderGoodsId", "starScore", "comments", "assetsViedoJSON",
    "createTime", "goodsId", "goodsName", "shopId",
]
# Columns of a published review message, in ascending key order.
COMMENTS_FEED_KEYS = sorted(c for c in COMMENTS_WIDE_COLUMNS if c != "msg_id")


def cart_events_table(cart_msgs: DataFrame) -> DataFrame:
    return msg.kept(msg.cart_events(cart_msgs), msg.CART_EVENT_COLUMNS)


def review_events_table(review_msgs: DataFrame) -> DataFrame:
    return msg.kept(msg.review_events(review_msgs), msg.REVIEW_EVENT_COLUMNS)


def message_rejects(cart_msgs: DataFrame, review_msgs: DataFrame) -> DataFrame:
    return msg.rejects(msg.cart_events(cart_msgs), "cart").unionByName(
        msg.rejects(msg.review_events(review_msgs), "review"))


def normalize_epoch_time(cart_events: DataFrame) -> DataFrame:
    """Each distinct addTime rendered in UTC and in Asia/Shanghai, fraction dropped."""
    times = cart_events.select(F.col("addTime").alias("epoch_ms")).distinct()
    return times.select(
        "epoch_ms",
        render_epoch_ms(F.col("epoch_ms"), "UTC").alias("utc"),
        render_epoch_ms(F.col("epoch_ms"), "Asia/Shanghai").alias("shanghai"),
    )


def comments_wide(reviews: DataFrame, goods: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each review with createTime rendered and the goods name and shop attached.

    The goods key is compared as text, so leading zeros or spaces miss; a miss
    gives goodsName "" and shopId 0.  ``createTime`` is rendered in ``zone``.
    """
    dim = goods.select(
        F.col("goodsId").cast("string").alias("_g_key"),
        F.col("goodsName").alias("_g_name"), F.col("shopId").alias("_g_shop"))
    joined = reviews.join(dim, F.col("goodsId") == F.col("_g_key"), "left")
    hit = found("_g_key")
    return joined.select(
        "msg_id", "userId", "userName", "orderGoodsId", "starScore", "comments", "assetsViedoJSON",
        render_epoch_ms(F.col("timestamp"), zone).alias("createTime"),
        "goodsId",
        F.when(hit, F.col("_g_name")).otherwise(F.lit("")).alias("goodsName"),
        F.when(hit, F.col("_g_shop")).otherwise(F.lit(0).cast("bigint")).alias("shopId"),
    )


def comments_json_feed(wide: DataFrame) -> DataFrame:
    """Each widened review as one JSON message: keys ascending, nulls omitted."""
    return wide.select(
        "msg_id", F.to_json(F.struct(*[F.col(k) for k in COMMENTS_FEED_KEYS])).alias("json"))


def cart_context(context: DataFrame) -> DataFrame:
    """Per goods item, the 11 looked-up cart columns and whether all seven lookups hit."""
    all_hit = (
        found("_cat1_id") & found("_shop_id") & found("_shop_city_id") & found("_shop_region_id")
    )
    return context.select(
        F.col("_g_id").cast("string").alias("_c_key"),
        all_hit.alias("_c_all"),
        F.col("_g_price").alias("_c_goodsPrice"),
        F.col("_g_name").alias("_c_goodsName"),
        F.col("_cat3_name").alias("_c_goodsCat3"),
        F.col("_cat2_name").alias("_c_goodsCat2"),
        F.col("_cat1_name").alias("_c_goodsCat1"),
        F.col("_g_shop").cast("string").alias("_c_shopId"),
        F.col("_shop_name").alias("_c_shopName"),
        F.col("_shop_region_id").cast("string").alias("_c_shopProvinceId"),
        F.col("_shop_region_name").alias("_c_shopProvinceName"),
        F.col("_shop_city_id").cast("string").alias("_c_shopCityId"),
        F.col("_shop_city_name").alias("_c_shopCityName"),
    )


def cart_wide(cart_events: DataFrame, context: DataFrame, blocks: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each cart event with price, names, shop location and client location.

    All seven dimension lookups must hit; otherwise every added column,
    client location included, keeps its default (0.0 or "").  ``addTime`` is
    rendered in ``zone``.
    """
    ctx = cart_context(context)
    joined = cart_events.join(ctx, F.col("goodsId") == F.col("_c_key"), "left")
    located = locate(joined, F.col("ip"), blocks, out="_client_location")
    p, c = split_location(F.col("_client_location"))
    ok = F.coalesce(F.col("_c_all"), F.lit(False))
    has_loc = ok & F.col("_client_location").isNotNull()
    looked_up = {
        name: F.when(ok, F.col(f"_c_{name}")).otherwise(F.lit(0.0 if name == "goodsPrice" else ""))
        for name in ("goodsPrice", "goodsName", "goodsCat3", "goodsCat2", "goodsCat1", "shopId",
                     "shopName", "shopProvinceId", "shopProvinceName", "shopCityId", "shopCityName")
    }
    return located.select(
        "msg_id", "goodsId", "userId", "count", "guid",
        render_epoch_ms(F.col("addTime"), zone).alias("addTime"),
        "ip",
        *[col.alias(name) for name, col in looked_up.items()],
        F.when(has_loc, p).otherwise(F.lit("")).alias("clientProvince"),
        F.when(has_loc, c).otherwise(F.lit("")).alias("clientCity"),
    )
