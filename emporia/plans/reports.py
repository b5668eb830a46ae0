"""Reports over the widened feeds: sales, traffic, sessions, reviews and funnels.

Aggregations are grouped so that Spark combines map-side before shuffling;
distinct counts go through a (group, value) pre-aggregation, which spreads a
hot group over many tasks.  Ordered scans and top-k use the skew-safe helpers
in :mod:`emporia.operators.sequence` and :mod:`emporia.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.numbers import integer_text_of
from emporia.functions.text import query_params, url_path, url_query
from emporia.functions.times import day_of, epoch_ms_to_utc, parse_log_time, truncate, utc_to_epoch_ms
from emporia.operators.ranking import top_k_per_group
from emporia.operators.sequence import bounds, range_bucket, scan_within_key

HOUR_MS = 3_600_000


# ---- sales -------------------------------------------------------------------

def sales_facts(lines_with_time: DataFrame) -> DataFrame:
    """Widened order lines, each distinct seq once, with the UTC day of the change."""
    return lines_with_time.dropDuplicates(["seq"]).withColumn("day", day_of(F.col("executeTime")))


def _sales_measures(with_orders: bool = False):
    measures = [
        F.count(F.lit(1)).alias("lines"),
        F.sum("goodsNum").alias("units"),
        F.sum(F.col("goodsNum") * F.col("goodsPrice")).alias("revenue"),
    ]
    if with_orders:
        measures.insert(1, F.count_distinct("orderId").alias("orders"))
    return measures


def sales_by_category_day(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day", "goodsFirstCatId", "goodsFirstCatName").agg(*_sales_measures())


def sales_by_region_day(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day", "regionId", "regionName").agg(*_sales_measures())


def shop_daily_sales(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day", "shopId").agg(*_sales_measures(with_orders=True))


def top_goods_per_category(facts: DataFrame, k: int = 10) -> DataFrame:
    """The k goods with the highest revenue in each first-level category."""
    per_goods = facts.groupBy("goodsFirstCatId", "goodsId").agg(
        F.first("goodsName", ignorenulls=True).alias("goodsName"),
        F.sum("goodsNum").alias("units"),
        F.sum(F.col("goodsNum") * F.col("goodsPrice")).alias("revenue"),
    )
    ranked = top_k_per_group(
        per_goods, ["goodsFirstCatId"], [F.col("revenue").desc(), F.col("goodsId")], k, F.col("goodsId"))
    return ranked.select("goodsFirstCatId", "rank", "goodsId", "goodsName", "units", "revenue")


# ---- traffic -----------------------------------------------------------------

def pv_uv_by_hour(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy(truncate(F.col("_utc"), "hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("pv"),
        F.count_distinct("ip").alias("uv"),
        F.count_distinct("uid").alias("users"),
    )


def top_pages_per_day(clicks: DataFrame, k: int = 20) -> DataFrame:
    per_page = clicks.groupBy(day_of(F.col("_utc")).alias("day"), url_path(F.col("requestUrl")).alias("path")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("distinct_ips"))
    ranked = top_k_per_group(per_page, ["day"], [F.col("hits").desc(), F.col("path")], k, F.col("path"))
    return ranked.select("day", "rank", "path", "hits", "distinct_ips")


def referrer_domains(clicks: DataFrame) -> DataFrame:
    return (
        clicks.where(F.col("referDomain").isNotNull())
        .groupBy(F.lower("referDomain").alias("referDomain"))
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("distinct_ips"),
             F.min("requestDateTime").alias("first_seen"), F.max("requestDateTime").alias("last_seen"))
    )


def status_codes_by_hour(clicks: DataFrame) -> DataFrame:
    per = clicks.groupBy(truncate(F.col("_utc"), "hour").alias("hour"), "responseStatus").agg(
        F.count(F.lit(1)).alias("hits"))
    # One row per (hour, status): the per-hour window is a handful of rows.
    total = F.sum("hits").over(Window.partitionBy("hour"))
    return per.withColumn("share", F.col("hits") / total)


def approx_uv_by_day(clicks: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct client IPs per day with HyperLogLog++ sketches.

    Each task keeps one fixed-size sketch per day and sketches merge, so the
    cost is independent of how many distinct IPs a day has.  ``rsd`` 0.005
    keeps each estimate well within 3% of the exact count.
    """
    return clicks.groupBy(day_of(F.col("_utc")).alias("day")).agg(
        F.approx_count_distinct("ip", rsd).alias("uv_estimate"))


def heavy_hitter_ips(parsed: DataFrame, min_share_percent: int = 1) -> DataFrame:
    """Client IPs making at least ``min_share_percent`` percent of all parsed requests.

    Counts are exact: per-IP counting combines map-side, and the total comes
    from a scalar subquery, so nothing but one number reaches the driver.
    """
    total = parsed.select(F.count(F.lit(1))).scalar()
    per_ip = parsed.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"))
    return per_ip.where(F.col("hits") * F.lit(100) >= total * F.lit(min_share_percent)).select(
        "ip", "hits", (F.col("hits") / total).alias("share"))


def click_sessions(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per visitor (ip, agent) split by more than ``gap_minutes`` of inactivity.

    Both scans run per (visitor, hour bucket), so a crawler making a tenth of
    all requests is spread over as many tasks as it has active hours.
    """
    rows = clicks.select(
        "ip", F.coalesce(F.col("userAgent"), F.lit("")).alias("agent"), "_utc", "requestDateTime",
        url_path(F.col("requestUrl")).alias("_path"))
    bucket = F.floor(utc_to_epoch_ms(F.col("_utc")) / F.lit(HOUR_MS))
    keys = ["ip", "agent"]
    with_prev = scan_within_key(rows, keys, ["_utc"], bucket, "_utc", "_prev", "prev")
    starts = with_prev.withColumn(
        "_start", F.when(
            F.col("_prev").isNull()
            | (F.col("_utc") > F.timestamp_add("MINUTE", F.lit(gap_minutes), F.col("_prev"))),
            F.col("requestDateTime")))
    # Rows at the same instant as a session start belong to it: order starts first.
    starts = starts.withColumn("_tie", F.col("_start").isNull())
    assigned = scan_within_key(starts, keys, ["_utc", "_tie"], bucket, "_start", "session_start", "last_non_null")
    return assigned.groupBy("ip", "agent", "session_start").agg(
        F.max("requestDateTime").alias("session_end"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("_path").alias("pages"),
    )


# ---- carts, reviews and funnels ------------------------------------------------

def first_of_identical_values(events: DataFrame) -> DataFrame:
    """The msg_id of the first message of every distinct value (resends collapse)."""
    return events.groupBy("value").agg(F.min("msg_id").alias("msg_id")).select("msg_id")


def cart_adds_by_province(cart_wide: DataFrame, firsts: DataFrame) -> DataFrame:
    rows = cart_wide.join(firsts, "msg_id", "left_semi")
    return rows.groupBy("clientProvince", "shopProvinceName").agg(
        F.count(F.lit(1)).alias("adds"),
        F.sum(F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("units"),
        F.count_distinct("userId").alias("users"),
    )


def cart_to_order_conversion(cart_events: DataFrame, lines_with_time: DataFrame, feed: DataFrame,
                             window_hours: int = 24) -> DataFrame:
    """Share of cart adds followed by a purchase of the same goods by the same user in time.

    Adds and purchases of one (user, goods) pair are merged in time order and
    each add looks forward to the first purchase at or after it; no pairs of
    adds and purchases are formed.
    """
    adds = cart_events.where(F.col("goodsId").isNotNull() & F.col("userId").isNotNull()).select(
        "userId", "goodsId", "addTime").distinct()
    adds = adds.select(
        "userId", "goodsId", F.col("addTime"), epoch_ms_to_utc(F.col("addTime")).alias("_t"),
        F.lit(0).alias("_kind"), F.lit(None).cast("timestamp_ntz").alias("_purchase"))
    lines = lines_with_time.dropDuplicates(["seq"]).select("orderId", "goodsId", "executeTime")
    buyers = feed.dropDuplicates(["seq"]).select(F.col("orderId").alias("_o"), F.col("userId").alias("_u"))
    purchases = lines.join(buyers, F.col("orderId") == F.col("_o")).select(
        F.col("_u").cast("string").alias("userId"), F.col("goodsId").cast("string").alias("goodsId"),
        F.lit(None).cast("bigint").alias("addTime"), F.col("executeTime").alias("_t"),
        F.lit(1).alias("_kind"), F.col("executeTime").alias("_purchase"))
    merged = adds.unionByName(purchases)
    bucket = F.floor(utc_to_epoch_ms(F.col("_t")) / F.lit(HOUR_MS))
    scanned = scan_within_key(merged, ["userId", "goodsId"], ["_t", "_kind"], bucket,
                              "_purchase", "_next_purchase", "next_non_null")
    judged = scanned.where(F.col("_kind") == 0).select(
        day_of(F.col("_t")).alias("day"),
        (F.col("_next_purchase").isNotNull()
         & (F.col("_next_purchase") <= F.timestamp_add("HOUR", F.lit(window_hours), F.col("_t")))).alias("_hit"))
    return judged.groupBy("day").agg(
        F.count(F.lit(1)).alias("adds"),
        F.count(F.when(F.col("_hit"), True)).alias("converted"),
    ).withColumn("rate", F.col("converted") / F.col("adds"))


def distinct_reviews(comments: DataFrame) -> DataFrame:
    return comments.dropDuplicates(["userId", "orderGoodsId", "goodsId", "createTime"])


def review_rating_by_goods(comments: DataFrame) -> DataFrame:
    return distinct_reviews(comments).groupBy("goodsId").agg(
        F.first("goodsName").alias("goodsName"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("starScore").alias("avg_star"),
        F.avg(F.when(F.col("starScore") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
        F.count(F.when(F.coalesce(F.col("assetsViedoJSON"), F.lit("")) != "", True)).alias("with_media"),
    )


def review_rating_by_shop(comments: DataFrame) -> DataFrame:
    return distinct_reviews(comments).groupBy("shopId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("goodsId").alias("goods"),
        F.avg("starScore").alias("avg_star"),
        F.avg(F.when(F.col("starScore") <= 2, 1.0).otherwise(0.0)).alias("low_share"),
    )


DETAIL_PAGE = "/goods/detail.html"


def goods_conversion_funnel(clicks: DataFrame, cart_events: DataFrame, lines_with_time: DataFrame) -> DataFrame:
    """Detail-page views, cart adds and units sold per goods item."""
    url = F.col("requestUrl")
    viewed = integer_text_of(query_params(url_query(url))["goodsId"])
    views = (
        clicks.where(url_path(url) == DETAIL_PAGE)
        .select(viewed.alias("goodsId")).where(F.col("goodsId").isNotNull())
        .groupBy("goodsId").agg(F.count(F.lit(1)).alias("views"))
    )
    firsts = first_of_identical_values(cart_events)
    carts = (
        cart_events.join(firsts, "msg_id", "left_semi")
        .select(integer_text_of(F.col("goodsId")).alias("goodsId")).where(F.col("goodsId").isNotNull())
        .groupBy("goodsId").agg(F.count(F.lit(1)).alias("carts"))
    )
    units = (
        lines_with_time.dropDuplicates(["seq"]).groupBy("goodsId").agg(F.sum("goodsNum").alias("units"))
    )
    out = views.join(carts, "goodsId", "full").join(units, "goodsId", "full")
    out = out.select(
        "goodsId",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("carts", F.lit(0)).cast("bigint").alias("carts"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
    )
    return out.where((F.col("views") > 0) | (F.col("carts") > 0) | (F.col("units") > 0))


def customer_profiles(current: DataFrame, wide_lines: DataFrame) -> DataFrame:
    """One row per buyer of the current orders: their orders, spending, units and favourite category.

    The favourite is the first-level category with the most units, ties going
    to the least id.
    """
    paid = F.col("isPay") == 1
    buyers = current.groupBy("userId").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(paid, True)).alias("paid_orders"),
        F.coalesce(F.sum(F.when(paid, F.col("realTotalMoney"))), F.lit(0.0)).alias("spent"),
        F.min("createTime").alias("first_order"),
        F.max("createTime").alias("last_order"),
    )
    lines = wide_lines.dropDuplicates(["seq"]).select("orderId", "goodsNum", "goodsFirstCatId")
    by_category = (
        lines.join(current.select("orderId", "userId"), "orderId")
        .groupBy("userId", "goodsFirstCatId").agg(F.sum("goodsNum").alias("units"))
    )
    favourite = F.max_by("goodsFirstCatId", F.struct("units", -F.col("goodsFirstCatId")))
    bought = by_category.groupBy("userId").agg(F.sum("units").alias("units"), favourite.alias("top_category"))
    joined = buyers.alias("b").join(bought.alias("l"), F.col("b.userId").eqNullSafe(F.col("l.userId")), "left")
    return joined.select("b.*", F.coalesce("units", F.lit(0)).alias("units"), "top_category")


def goods_bought_together(typed_lines: DataFrame) -> DataFrame:
    """Every pair of different goods that one order holds, with counts and lift.

    Pairs are made within an order only, whose number of goods is small.
    """
    baskets = typed_lines.where(F.col("eventType") == "insert").select("orderId", "goodsId").distinct()
    total = baskets.select(F.count_distinct("orderId")).scalar()
    each = baskets.groupBy("goodsId").agg(F.count(F.lit(1)).alias("orders"))
    a = baskets.select("orderId", F.col("goodsId").alias("goods_a"))
    b = baskets.select("orderId", F.col("goodsId").alias("goods_b"))
    pairs = a.join(b, "orderId").where("goods_a < goods_b").groupBy("goods_a", "goods_b").agg(F.count(F.lit(1)).alias("orders"))
    counted = (
        pairs.join(each.toDF("goods_a", "orders_a"), "goods_a")
        .join(each.toDF("goods_b", "orders_b"), "goods_b")
    )
    lift = F.col("orders") * total / (F.col("orders_a") * F.col("orders_b"))
    return counted.select("goods_a", "goods_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def order_attribution(feed_times: DataFrame, log: DataFrame, own_domain: str, window_days: int) -> DataFrame:
    """Each order with the latest outside referral of its buyer in the days before it.

    ``feed_times`` has ``seq, orderId, userId, order_time, amount``; ``log`` is the
    parsed access log.  Visits and orders of a buyer form one ordered sequence in
    which the last visit is carried forward, so no order meets all visits.
    """
    host = F.lower("referDomain")
    outside = host.isNotNull() & (host != own_domain) & ~host.endswith(f".{own_domain}")
    user = integer_text_of(F.when(F.col("uid").startswith("u"), F.substring("uid", 2, 1000)))
    visits = log.where(outside).select(user.alias("userId"), parse_log_time(F.col("requestTime")).alias("visit_time"), host.alias("referDomain"))
    visits = visits.where("userId is not null").groupBy("userId", "visit_time").agg(F.min("referDomain").alias("referDomain"))
    events = feed_times.select("userId", F.col("order_time").alias("_time"), F.lit(1).alias("_kind"), F.struct("seq", "orderId", "order_time", "amount").alias("_order"))
    events = events.unionByName(visits.select(
        "userId", F.col("visit_time").alias("_time"), F.lit(0).alias("_kind"), F.struct("visit_time", "referDomain").alias("_visit")), allowMissingColumns=True)
    events = events.withColumn("_ms", utc_to_epoch_ms(F.col("_time")))
    bucket = range_bucket(F.col("_ms"), *bounds(events, "_ms"))
    carried = scan_within_key(events, ["userId"], ["_ms", "_kind"], bucket, "_visit", "_last", "last_non_null")
    recent = F.col("_last.visit_time") >= F.timestamp_add("DAY", F.lit(-window_days), F.col("_order.order_time"))
    return carried.where("_kind = 1").select(
        "_order.seq", "_order.orderId", "userId", "_order.order_time", "_order.amount",
        F.when(recent, F.col("_last.referDomain")).alias("referDomain"), F.when(recent, F.col("_last.visit_time")).alias("visit_time"))
