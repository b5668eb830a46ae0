"""Orders: the insert-only feed, the current state and status history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.operators.changes import REASON, inserts_only
from emporia.operators.replay import change_rows, replay
from emporia.operators.sequence import bounds, range_bucket, scan_within_key
from emporia.plans.changelog import typed_orders
from emporia.schemas import DELETE_EVENT, ORDER_FIELDS, UPSERT_EVENTS

ORDER_COLUMNS = [f.name for f in ORDER_FIELDS]
CURRENT_ORDER_COLUMNS = [
    "orderId", "seq", "userId", "orderStatus", "isPay", "totalMoney", "realTotalMoney",
    "orderSrc", "areaId", "createTime", "payTime",
]


def orders_feed(changes: DataFrame) -> DataFrame:
    """Every inserted order as a typed 51-column row; repeats kept (at-least-once)."""
    typed = inserts_only(typed_orders(changes))
    return typed.where(F.col(REASON).isNull()).select("seq", *ORDER_COLUMNS)


def orders_feed_rejects(changes: DataFrame) -> DataFrame:
    """Inserted orders that cannot be typed, with the first bad field."""
    typed = inserts_only(typed_orders(changes))
    return typed.where(F.col(REASON).isNotNull()).select(
        "seq", "tableName", "eventType", F.col(REASON).alias("reason"))


def applied_order_changes(changes: DataFrame) -> DataFrame:
    """Usable inserts, updates and deletes of orders, one row per distinct seq."""
    typed = typed_orders(changes).where(F.col("eventType").isin(*UPSERT_EVENTS, DELETE_EVENT))
    return typed.where(F.col(REASON).isNull()).dropDuplicates(["seq"])


def current_orders(changes: DataFrame) -> DataFrame:
    """Current state of every order after replaying its changes in seq order.

    A redelivered change has the ``seq`` of the first, so the replay drops it.
    """
    typed = typed_orders(changes).where(F.col("eventType").isin(*UPSERT_EVENTS, DELETE_EVENT) & F.col(REASON).isNull())
    columns = [c for c in CURRENT_ORDER_COLUMNS if c != "seq"]
    rows = change_rows(typed, columns, F.col("eventType") == DELETE_EVENT)
    live = replay(rows, "orderId")
    return live.select(*CURRENT_ORDER_COLUMNS)


def order_status_counts(current: DataFrame) -> DataFrame:
    """Orders, paid orders and their value in each current status."""
    return current.groupBy("orderStatus").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("isPay") == 1, True)).alias("paid"),
        F.sum("realTotalMoney").alias("value"),
    )


def distinct_feed(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(["seq"])


def gmv_daily(feed: DataFrame) -> DataFrame:
    """Daily order count, GMV and real amount per order source from the inserted-orders feed."""
    head = F.substring(F.col("createTime"), 1, 10)
    day = F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))
    rows = distinct_feed(feed).select(day.alias("day"), "orderSrc", "totalMoney", "realTotalMoney")
    return (
        rows.where(F.col("day").isNotNull())
        .groupBy("day", "orderSrc")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("totalMoney").alias("gmv"),
             F.sum("realTotalMoney").alias("real"))
    )


def order_amount_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of order amounts per order source.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, so the cost does not grow with a group's size; with
    ``accuracy`` 10000 the rank error is at most 1/10000 of the group.
    """
    q = F.percentile_approx("realTotalMoney", [0.5, 0.9, 0.99], accuracy)
    out = distinct_feed(feed).groupBy("orderSrc").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "orderSrc", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def with_next_change_time(applied: DataFrame, key: str, changes_for_bounds: DataFrame) -> DataFrame:
    """Add ``valid_to``: executeTime of the key's next applied change (by seq), null if none."""
    lo, hi = bounds(changes_for_bounds, "seq")
    bucket = range_bucket(F.coalesce(F.col("seq"), F.lit(lo)), lo, hi)
    return scan_within_key(applied, [key], ["_order"], bucket, "executeTime", "valid_to", "next")


def order_status_history(changes: DataFrame) -> DataFrame:
    """Validity interval of each applied insert or update of an order's status."""
    applied = applied_order_changes(changes).select(
        "orderId", "seq", "eventType", "executeTime", "orderStatus",
        F.col("seq").alias("_order"))
    scanned = with_next_change_time(applied, "orderId", changes)
    return scanned.where(F.col("eventType") != DELETE_EVENT).select(
        "orderId", "seq", "orderStatus", F.col("executeTime").alias("valid_from"), "valid_to")


def timeout_events(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Applied inserts, and applied changes that settle an order: paid or deleted."""
    typed = typed_orders(changes).where(F.col("eventType").isin(*UPSERT_EVENTS, DELETE_EVENT) & F.col(REASON).isNull())
    rows = typed.select("orderId", "seq", "eventType", "executeTime", "isPay", "userId")
    return (rows.where(F.col("eventType") == "insert"),
            rows.where((F.col("eventType") == DELETE_EVENT) | (F.col("isPay") == 1)))


def unpaid_orders(inserts: DataFrame, settling: DataFrame, horizon: Column, timeout_minutes: int) -> DataFrame:
    """Orders whose first insert is unpaid and that nothing settles until their deadline.

    Only deadlines that the log has reached (``horizon``) count.
    """
    deadline = F.timestamp_add("MINUTE", F.lit(timeout_minutes), F.col("insert_time")).alias("deadline")
    first = inserts.select("orderId", "userId", "isPay", F.col("executeTime").alias("insert_time"))
    candidates = first.select("*", deadline).where((F.col("isPay") == 0) & (F.col("deadline") <= horizon))
    settled = settling.select(F.col("orderId").alias("_order"), F.col("executeTime").alias("_time"))
    within = (F.col("orderId") == F.col("_order")) & F.col("_time").between(F.col("insert_time"), F.col("deadline"))
    return candidates.join(settled, within, "left_anti").select("orderId", "userId", "insert_time", "deadline")


def order_timeout_detection(changes: DataFrame, timeout_minutes: int = 30) -> DataFrame:
    """Orders still unpaid ``timeout_minutes`` after their first applied insert.

    An order is flagged when its first applied insert is unpaid, no applied
    change with isPay 1 and no delete falls within [insert, insert + timeout],
    and the deadline has been reached by the log (not after its latest time).
    """
    inserts, settling = timeout_events(changes)
    values = F.struct("executeTime", "isPay", "userId")
    first = inserts.groupBy("orderId").agg(F.min_by(values, F.col("seq")).alias("_first")).select("orderId", "_first.*")
    return unpaid_orders(first, settling, changes.select(F.max("executeTime")).scalar(), timeout_minutes)
