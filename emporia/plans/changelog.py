"""Views of the change log itself: routing, typed order lines, rejects and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions.numbers import parse_typed
from emporia.functions.times import truncate
from emporia.operators.changes import (
    CHANGE_COLUMNS, REASON, evaluated_once, field_problem, inserts_only, map_text, route_by_table, select_map_texts,
    type_changes,
)
from emporia.schemas import (
    DELETE_EVENT, DIM_GOODS, DIM_ORG, DIM_SHOPS, DIMENSIONS, ORDER_FIELDS, ORDER_LINE_FIELDS,
    UPSERT_EVENTS, Field,
)

DIMENSION_SOURCE_TABLES = tuple(d.source_table for d in DIMENSIONS)


def dimension_changes(changes: DataFrame) -> DataFrame:
    """Change rows of the five dimension source tables, all event types, repeats kept."""
    return route_by_table(changes, DIMENSION_SOURCE_TABLES).select(*CHANGE_COLUMNS)


def order_line_insert_keys(changes: DataFrame) -> DataFrame:
    """Inserted order lines with their raw ogId text, repeats kept."""
    return inserts_only(route_by_table(changes, "order_goods")).select(
        "seq", "executeTime", map_text("ogId").alias("ogId"))


def typed_order_lines(changes: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every order-line change typed, with ``reject_reason``; ``carry`` columns pass through."""
    keep = ("seq", "tableName", "eventType", "executeTime", *carry)
    return type_changes(route_by_table(changes, "order_goods"), ORDER_LINE_FIELDS, "ogId", keep)


def typed_orders(changes: DataFrame) -> DataFrame:
    """Every order change typed (51 columns), with ``reject_reason``."""
    return type_changes(route_by_table(changes, "orders"), ORDER_FIELDS, "orderId")


def typed_order_line_changes(changes: DataFrame) -> DataFrame:
    """Usable order-line changes, one row per distinct seq."""
    typed = typed_order_lines(changes).where(F.col(REASON).isNull())
    return typed.dropDuplicates(["seq"]).select(
        "seq", "eventType", *[f.name for f in ORDER_LINE_FIELDS])


#: Source tables that jobs use: key and fields.  Category tables carry text only, so just their key can be missing.
USED_TABLES = {
    **{spec.source_table: (spec.key, spec.fields) for spec in (DIM_GOODS, DIM_SHOPS, DIM_ORG)},
    "orders": ("orderId", ORDER_FIELDS),
    "order_goods": ("ogId", ORDER_LINE_FIELDS),
    "goods_cats": ("catId", (Field("catId", "string"),)),
    "shop_cats": ("catId", (Field("catId", "string"),)),
}


def with_typing_problem(changes: DataFrame) -> DataFrame:
    """``changes`` plus ``reason``: why a change of a used table cannot be typed, else null.

    All tables are judged in one pass over the rows.
    """
    needed = {table: [f for f in fields if f.numeric or f.name == key] for table, (key, fields) in USED_TABLES.items()}
    names = sorted({f.name for fields in needed.values() for f in fields})
    raw = select_map_texts(changes, changes.columns, names, prefix="_raw_")
    reason = None
    for table, fields in needed.items():
        key = USED_TABLES[table][0]
        problem = {f.name: field_problem(F.col(f"_raw_{f.name}"), parse_typed(F.col(f"_raw_{f.name}"), f.type), f) for f in fields}
        others = [p for name, p in problem.items() if name != key]
        found = F.when(F.col("eventType") == DELETE_EVENT, problem[key]).otherwise(F.coalesce(problem[key], *others))
        reason = (F if reason is None else reason).when(F.col("tableName") == table, found)
    applied = F.col("eventType").isin(*UPSERT_EVENTS, DELETE_EVENT)
    return evaluated_once(raw, changes.columns, F.when(applied, reason), "reason")


def change_rejects(changes: DataFrame) -> DataFrame:
    """Changes of used source tables that cannot be typed, one row per distinct seq."""
    judged = with_typing_problem(route_by_table(changes, USED_TABLES))
    return judged.where(F.col("reason").isNotNull()).select("seq", "tableName", "eventType", "reason").dropDuplicates(["seq"])


def duplicate_changes(changes: DataFrame) -> DataFrame:
    """Seqs delivered more than once and how many copies arrived."""
    return (
        changes.groupBy("seq")
        .agg(F.first("tableName").alias("tableName"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def change_volume_by_hour(changes: DataFrame) -> DataFrame:
    """Distinct changes per hour, source table and event type."""
    distinct = changes.select("seq", "tableName", "eventType", "executeTime").dropDuplicates(["seq"])
    return (
        distinct.groupBy(truncate(F.col("executeTime"), "hour").alias("hour"), "tableName", "eventType")
        .agg(F.count(F.lit(1)).alias("changes"))
    )


def hot_goods_change_load(changes: DataFrame, top: int = 10) -> DataFrame:
    """The goods keys with the most distinct changes and their share of the whole log."""
    total = changes.select(F.count_distinct("seq")).scalar()
    goods = route_by_table(changes, "goods").select("seq", map_text("goodsId").alias("goodsId"))
    per_key = (
        goods.where(F.col("goodsId").isNotNull())
        .groupBy("goodsId").agg(F.count_distinct("seq").alias("changes"))
    )
    # Counting goes through (goodsId, seq) first, so a hot key is spread over
    # many tasks.  The top-k is a per-partition take-ordered followed by a merge
    # of at most ``top`` rows per partition; only those few rows are ranked.
    order = [F.col("changes").desc(), F.col("goodsId")]
    leaders = per_key.orderBy(*order).limit(top)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"), "goodsId", "changes",
        (F.col("changes") / total).alias("share"))
