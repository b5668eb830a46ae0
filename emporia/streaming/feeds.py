"""Structured Streaming jobs of the warehouse.

Every job reads a stream, and in ``foreachBatch`` runs the same DataFrame
plans as the batch jobs on the micro-batch.  Outputs are written per batch id
(``write_batch``) or merged into keyed tables that skip batch ids already
committed, so a batch retried after a failure writes nothing twice.  Progress
lives in the query's checkpoint; a restarted query carries on after the last
committed batch.  Dimensions are re-read at every batch, so facts see them as
they stand when the batch runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporia.operators import messages as message_parsing
from emporia.operators.changes import REASON, inserts_only
from emporia.operators.replay import DELETED
from emporia.plans import clicks, goods, messages, orders
from emporia.plans.change_feed import REJECTS, changes_from_messages
from emporia.plans.changelog import typed_order_lines
from emporia.plans.dimensions import applied_rows, dimension_rejects, typed_dimension_changes
from emporia.plans.order_lines import STATE_COLUMNS, WIDE_LINE_COLUMNS, goods_context, widen_lines
from emporia.functions.times import truncate
from emporia.schemas import DELETE_EVENT, DIMENSIONS, DimensionSpec
from emporia.sources.folders import entries
from emporia.streaming.keyed_table import KeyedTable
from emporia.streaming.live import LiveStreams, Progress
from emporia.streaming.sinks import json_messages, read_batches, write_batch

Dims = dict[str, DataFrame]
DimsProvider = Callable[[], Dims]

_SPARK_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}


def dimension_schema(spec: DimensionSpec) -> T.StructType:
    return T.StructType([T.StructField(f.name, _SPARK_TYPES[f.type]) for f in spec.fields])


def run_to_end(stream_writer) -> None:
    """Start a query with an available-now trigger and wait until it has caught up."""
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- dimensions ----------------------------------------------------------------

@dataclass
class DimensionStore:
    """The five keyed dimension tables of one warehouse folder."""

    spark: SparkSession
    folder: str
    buckets: int = 8

    def table(self, spec: DimensionSpec) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{spec.name}", spec.key, dimension_schema(spec), self.buckets)

    def bootstrap(self, snapshots: Dims, overwrite: bool = False) -> DataFrame:
        """Load every dimension from its typed snapshot; returns (dim_table, rows written)."""
        counts = []
        for spec in DIMENSIONS:
            snap = snapshots[spec.name]
            self.table(spec).load_snapshot(snap, overwrite=overwrite)
            counts.append((spec.name, snap.count()))
        return self.spark.createDataFrame(counts, "dim_table STRING, rows BIGINT")

    def bootstrap_once(self, snapshots: Callable[[], Dims]) -> None:
        """Load the tables that have none yet; one whose load never finished is loaded again."""
        new = [spec for spec in DIMENSIONS if not self.table(spec).has_commits()]
        if new:
            dims = snapshots()
            for spec in new:
                self.table(spec).load_snapshot(dims[spec.name])

    def apply(self, changes: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge one batch of change rows into all five tables; returns the skipped changes.

        Without a ``batch_id`` changes may be given again: the tables keep each
        key's newest ``seq``, so what was applied before changes nothing.
        """
        rejects = None
        for spec in DIMENSIONS:
            typed = typed_dimension_changes(changes, spec)
            self.table(spec).merge(applied_rows(typed, spec), batch_id)
            r = dimension_rejects(changes, spec)
            rejects = r if rejects is None else rejects.unionByName(r)
        return rejects

    def current(self) -> Dims:
        return {spec.name: self.table(spec).read() for spec in DIMENSIONS}

    def live_counts(self) -> DataFrame:
        parts = [self.table(spec).read().select(F.lit(spec.name).alias("dim_table")) for spec in DIMENSIONS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.groupBy("dim_table").agg(F.count(F.lit(1)).alias("rows"))


def dimension_sync(changes: DataFrame, store: DimensionStore, folder: str) -> None:
    """Apply a stream of change rows to the dimension store until the source is drained."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rejects = store.apply(batch, batch_id)
        write_batch(rejects, f"{folder}/rejects", batch_id)
        batch.unpersist()

    run_to_end(changes.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint"))


def change_feed(messages: DataFrame, folder: str) -> None:
    """Take in change messages once per batch: usable changes by route, rejects with the raw message."""
    def each(batch: DataFrame, batch_id: int) -> None:
        read = changes_from_messages(batch).persist()
        usable = read.where(F.col("route") != REJECTS).drop("value")
        write_batch(usable, f"{folder}/changes", batch_id)
        write_batch(read.where(F.col("route") == REJECTS), f"{folder}/rejects", batch_id)
        read.unpersist()

    run_to_end(messages.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint"))


# ---- order lines ---------------------------------------------------------------

STATE_SCHEMA_DDL = (
    "ogId BIGINT, seq BIGINT, eventType STRING, orderId BIGINT, goodsId BIGINT, goodsNum BIGINT, "
    "goodsPrice DOUBLE, goodsName STRING, shopId BIGINT, goodsThirdCatId INT, goodsThirdCatName STRING, "
    "goodsSecondCatId INT, goodsSecondCatName STRING, goodsFirstCatId INT, goodsFirstCatName STRING, "
    "areaId INT, shopName STRING, shopCompany STRING, cityId INT, cityName STRING, regionId INT, "
    "regionName STRING")


def order_line_state_table(spark: SparkSession, folder: str, buckets: int = 16) -> KeyedTable:
    schema = spark.createDataFrame([], STATE_SCHEMA_DDL).schema
    return KeyedTable(spark, f"{folder}/order_line_state", "ogId", schema, buckets)


def state_changes(typed_lines: DataFrame, context: DataFrame) -> DataFrame:
    """Order-line changes as keyed-table rows: valid deletes as tombstones, widenable puts."""
    is_delete = F.col("eventType") == DELETE_EVENT
    value_cols = [c for c in STATE_COLUMNS if c not in ("ogId", "seq")]
    puts = widen_lines(typed_lines.where(~is_delete), context).where(F.col(REASON).isNull()).select(
        "ogId", "seq", F.lit(False).alias(DELETED), *value_cols)
    schema = puts.schema
    tomb = typed_lines.where(is_delete & F.col(REASON).isNull()).select(
        "ogId", "seq", F.lit(True).alias(DELETED),
        *[F.lit(None).cast(schema[c].dataType).alias(c) for c in value_cols])
    return tomb.unionByName(puts)


def context_of(dims: Dims) -> DataFrame:
    return goods_context(dims["dim_goods"], dims["dim_goods_cats"], dims["dim_shops"], dims["dim_org"])


def order_lines_stream(changes: DataFrame, store: DimensionStore, folder: str,
                       held_dimensions: DimsProvider | None = None) -> None:
    """One enriched stream of order-line changes into the insert-only feed and the keyed state.

    Each batch first applies its own dimension changes, then widens its order
    lines with the dimensions as they then stand (unless ``held_dimensions``
    supplies fixed ones).  Feed rows, rejects and state changes of a batch are
    written from the same persisted, enriched batch.
    """
    state = order_line_state_table(changes.sparkSession, folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        if held_dimensions is None:
            store.apply(batch, batch_id)
            dims = store.current()
        else:
            dims = held_dimensions()
        context = context_of(dims)
        typed = typed_order_lines(batch)
        wide = widen_lines(inserts_only(typed), context).persist()
        write_batch(wide.where(F.col(REASON).isNull()).select(*WIDE_LINE_COLUMNS), f"{folder}/feed", batch_id)
        write_batch(wide.where(F.col(REASON).isNotNull()).select(
            "seq", "ogId", F.col(REASON).alias("reason")), f"{folder}/rejects", batch_id)
        state.merge(state_changes(typed, context), batch_id)
        wide.unpersist()
        batch.unpersist()

    run_to_end(changes.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint"))


def read_order_line_feed(spark: SparkSession, folder: str) -> DataFrame:
    schema = spark.createDataFrame([], STATE_SCHEMA_DDL).drop("eventType").select(*WIDE_LINE_COLUMNS).schema
    return read_batches(spark, f"{folder}/feed", schema)


# ---- click log, carts and reviews --------------------------------------------------

def click_log_stream(lines: DataFrame, blocks: DataFrame, folder: str) -> None:
    """Access-log lines into the widened click log and a rejects folder, once per batch."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(clicks.click_log_wide(batch, blocks), f"{folder}/clicks", batch_id)
        write_batch(clicks.access_log_rejects(batch), f"{folder}/rejects", batch_id)
        batch.unpersist()

    run_to_end(lines.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint"))


def cart_wide_stream(cart_msgs: DataFrame, dimensions: DimsProvider, blocks: DataFrame, folder: str) -> None:
    """Cart messages into the widened cart feed with the dimensions current at each batch."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        events = message_parsing.cart_events(batch)
        kept = message_parsing.kept(events, message_parsing.CART_EVENT_COLUMNS)
        context = context_of(dimensions())
        write_batch(messages.cart_wide(kept, context, blocks), f"{folder}/carts", batch_id)
        write_batch(message_parsing.rejects(events, "cart"), f"{folder}/rejects", batch_id)
        batch.unpersist()

    run_to_end(cart_msgs.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint"))


def review_incremental_load(review_msgs: DataFrame, goods_dimension: Callable[[], DataFrame], folder: str) -> None:
    """Load the review messages not handled by an earlier run, then stop.

    The query's checkpoint remembers which input files were processed; each
    run picks up only what arrived since and stops when caught up.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        events = message_parsing.review_events(batch)
        kept = message_parsing.kept(events, message_parsing.REVIEW_EVENT_COLUMNS)
        write_batch(messages.comments_wide(kept, goods_dimension()), f"{folder}/comments", batch_id)
        write_batch(message_parsing.rejects(events, "review"), f"{folder}/rejects", batch_id)
        batch.unpersist()

    run_to_end(review_msgs.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint"))


# ---- running sales -----------------------------------------------------------------

#: Each minute's lines are kept in so many rows, so that a busy minute is no single large one.
SHARES = 16
MINUTE_SCHEMA_DDL = "minute TIMESTAMP_NTZ, share INT, seqs ARRAY<BIGINT>, units BIGINT, revenue DOUBLE"


def minutes_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, f"{folder}/minutes", ["minute", "share"], spark.createDataFrame([], MINUTE_SCHEMA_DDL).schema)


def sales_per_minute(changes: DataFrame, folder: str) -> None:
    """Running per-minute sales of inserted order lines, late changes counted in their own minute.

    A line delivered again has the minute of its first delivery, so what was
    counted is kept with each minute.  A batch reads and writes only the
    minutes it brings lines for, however late they are, and there is no stream
    state that grows with the log.
    """
    table = minutes_table(changes.sparkSession, folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        typed = inserts_only(typed_order_lines(batch)).where(F.col(REASON).isNull()).dropDuplicates(["seq"])
        lines = typed.select(
            truncate(F.col("executeTime"), "minute").alias("minute"), F.pmod(F.xxhash64("seq"), F.lit(SHARES)).cast("int").alias("share"),
            "seq", F.col("goodsNum").alias("units"), (F.col("goodsNum") * F.col("goodsPrice")).alias("revenue")).persist()
        before = table.read_like(lines)
        new = lines.join(before.select(F.explode("seqs").alias("seq")), "seq", "left_anti")
        added = new.groupBy("minute", "share").agg(F.collect_list("seq").alias("seqs"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        both = added.unionByName(before.join(added.select("minute", "share"), ["minute", "share"], "left_semi"))
        now = both.groupBy("minute", "share").agg(
            F.flatten(F.collect_list("seqs")).alias("seqs"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        table.merge(now.select("*", F.lit(batch_id).cast("bigint").alias("seq"), F.lit(False).alias(DELETED)), batch_id)
        lines.unpersist()

    run_to_end(changes.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint"))


def minute_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales of every minute so far: ``minute, lines, units, revenue``."""
    return minutes_table(spark, folder).read().groupBy("minute").agg(
        F.sum(F.size("seqs")).alias("lines"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))


# ---- the whole change stream -----------------------------------------------------------

def changelog_to_warehouse(changes: DataFrame, store: DimensionStore, folder: str) -> None:
    """From one change stream: dimensions first, then the order, order-line and goods outputs.

    Each batch is persisted once and read by every output, so the change log
    is scanned once for all of them.
    """
    state = order_line_state_table(changes.sparkSession, folder)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        dim_rejects = store.apply(batch, batch_id)
        dims = store.current()
        write_batch(orders.orders_feed(batch), f"{folder}/orders_feed", batch_id)
        context = context_of(dims)
        typed = typed_order_lines(batch)
        wide = widen_lines(inserts_only(typed), context).persist()
        write_batch(wide.where(F.col(REASON).isNull()).select(*WIDE_LINE_COLUMNS), f"{folder}/order_lines", batch_id)
        state.merge(state_changes(typed, context), batch_id)
        widened_goods = goods.widen_goods_changes(
            batch, dims["dim_goods_cats"], dims["dim_shops"], dims["dim_org"], dims["dim_shop_cats"]).persist()
        write_batch(goods.goods_wide(widened_goods), f"{folder}/goods_wide", batch_id)
        rejects = (
            dim_rejects
            .unionByName(orders.orders_feed_rejects(batch))
            .unionByName(wide.where(F.col(REASON).isNotNull()).select(
                "seq", F.lit("order_goods").alias("tableName"), "eventType", F.col(REASON).alias("reason")))
            .unionByName(goods.goods_wide_rejects(widened_goods).select(
                "seq", F.lit("goods").alias("tableName"), "eventType", "reason"))
        )
        write_batch(rejects, f"{folder}/rejects", batch_id)
        widened_goods.unpersist()
        wide.unpersist()
        batch.unpersist()

    run_to_end(changes.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint"))


# ---- all feeds as JSON messages ----------------------------------------------------------

TOPICS = {
    "orders": "dwd_order", "order_lines": "dwd_order_detail", "goods": "dwd_goods", "carts": "dwd_cart",
    "reviews": "dwd_comments", "clicks": "dwd_click_log",
}
#: Bookkeeping columns that messages leave out.
UNPUBLISHED = ("seq", "msg_id", "eventType")


def publish(feed: DataFrame, rejects: DataFrame, topic: str, folder: str, batch_id: int) -> None:
    """One batch of a feed as JSON messages of its topic, and its rejects with their reason."""
    messages = json_messages(feed, [c for c in feed.columns if c not in UNPUBLISHED]).withColumnRenamed("value", "json")
    write_batch(messages, f"{folder}/topics/{topic}", batch_id)
    write_batch(rejects, f"{folder}/rejects/{topic}", batch_id)


def feed_writers(dimensions: DimsProvider, blocks: DataFrame, folder: str) -> dict[str, Callable[[DataFrame, int], None]]:
    """For each source the function that publishes one batch of it to its topics.

    A batch's messages lie in a folder of that batch, so a retried batch
    replaces what it wrote.
    """
    def each_change(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        dims = dimensions()
        publish(orders.orders_feed(batch), orders.orders_feed_rejects(batch), TOPICS["orders"], folder, batch_id)
        wide = widen_lines(inserts_only(typed_order_lines(batch)), context_of(dims)).persist()
        publish(wide.where(F.col(REASON).isNull()).select(*WIDE_LINE_COLUMNS),
                wide.where(F.col(REASON).isNotNull()).select("seq", "ogId", F.col(REASON).alias("reason")),
                TOPICS["order_lines"], folder, batch_id)
        widened = goods.widen_goods_changes(
            batch, dims["dim_goods_cats"], dims["dim_shops"], dims["dim_org"], dims["dim_shop_cats"]).persist()
        publish(goods.goods_wide(widened), goods.goods_wide_rejects(widened), TOPICS["goods"], folder, batch_id)
        for df in (widened, wide, batch):
            df.unpersist()

    def each_cart(batch: DataFrame, batch_id: int) -> None:
        events = message_parsing.cart_events(batch)
        kept = message_parsing.kept(events, message_parsing.CART_EVENT_COLUMNS)
        publish(messages.cart_wide(kept, context_of(dimensions()), blocks), message_parsing.rejects(events, "cart"),
                TOPICS["carts"], folder, batch_id)

    def each_review(batch: DataFrame, batch_id: int) -> None:
        events = message_parsing.review_events(batch)
        kept = message_parsing.kept(events, message_parsing.REVIEW_EVENT_COLUMNS)
        publish(messages.comments_wide(kept, dimensions()["dim_goods"]), message_parsing.rejects(events, "review"),
                TOPICS["reviews"], folder, batch_id)

    def each_line(batch: DataFrame, batch_id: int) -> None:
        publish(clicks.click_log_wide(batch, blocks), clicks.access_log_rejects(batch), TOPICS["clicks"], folder, batch_id)

    return {"changes": each_change, "carts": each_cart, "reviews": each_review, "clicks": each_line}


def json_feeds(changes: DataFrame, carts: DataFrame, reviews: DataFrame, lines: DataFrame, dimensions: DimsProvider,
               blocks: DataFrame, folder: str) -> None:
    """Publish the six output feeds from four streams until all sources are drained."""
    sources = {"changes": changes, "carts": carts, "reviews": reviews, "clicks": lines}
    for name, each in feed_writers(dimensions, blocks, folder).items():
        run_to_end(sources[name].writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoints/{name}"))


def live_warehouse(changes: DataFrame, carts: DataFrame, reviews: DataFrame, lines: DataFrame, store: DimensionStore,
                   blocks: DataFrame, folder: str, every: str = "5 seconds") -> LiveStreams:
    """The dimension sync and all six feeds as streams that run together until they are stopped.

    A batch of changes first updates the dimensions, then feeds orders, order
    lines and goods and updates the current order lines.  Cart and review
    batches wait until the changes that arrived before them are applied, so a
    change reaches all messages that follow it.  Rows already published are
    never revised.
    """
    spark = changes.sparkSession
    state = order_line_state_table(spark, folder)
    progress = Progress("changes")
    writers = feed_writers(store.current, blocks, folder)

    def each_change(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(store.apply(batch, batch_id), f"{folder}/rejects/dimensions", batch_id)
        writers["changes"](batch, batch_id)
        state.merge(state_changes(typed_order_lines(batch), context_of(store.current())), batch_id)
        batch.unpersist()

    def after_changes(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        def each(batch: DataFrame, batch_id: int) -> None:
            progress.wait()
            write(batch, batch_id)
        return each

    streams = {
        "changes": (changes, each_change),
        "carts": (carts, after_changes(writers["carts"])),
        "reviews": (reviews, after_changes(writers["reviews"])),
        "clicks": (lines, writers["clicks"]),
    }
    return LiveStreams(spark, streams, folder, progress, every)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """All messages published so far: ``topic, json``."""
    schema = T.StructType([T.StructField("json", T.StringType())])
    out = spark.createDataFrame([], "topic STRING, json STRING")
    for topic in TOPICS.values():
        out = out.unionByName(read_batches(spark, f"{folder}/topics/{topic}", schema).select(F.lit(topic).alias("topic"), "json"))
    return out


def publish_once(rows: DataFrame, folder: str) -> None:
    """Publish the messages ``(seq, json)`` whose ``seq`` no earlier call has published."""
    spark, topic = rows.sparkSession, f"{folder}/topics/{TOPICS['order_lines']}"
    before = read_batches(spark, topic, rows.schema).select("seq")
    batches = [int(name.removeprefix("batch=")) for name in entries(spark, topic) if name.startswith("batch=")]
    write_batch(rows.join(before, "seq", "left_anti"), topic, max(batches, default=-1) + 1)


# ---- raw log files -------------------------------------------------------------------------

ACCOUNT_SCHEMA = "log_file STRING, lines BIGINT, kept BIGINT, rejected BIGINT, first_request STRING, last_request STRING"


def log_file_ingest(lines: DataFrame, blocks: DataFrame, folder: str) -> DataFrame:
    """Take in log files until all that landed are read; returns the account of every file so far."""
    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(clicks.click_log_wide(batch, blocks), f"{folder}/clicks", batch_id)
        write_batch(clicks.access_log_rejects(batch), f"{folder}/rejects", batch_id)
        write_batch(clicks.file_accounts(batch), f"{folder}/accounts", batch_id)
        batch.unpersist()

    run_to_end(lines.writeStream.foreachBatch(each).option("checkpointLocation", f"{folder}/checkpoint"))
    spark = lines.sparkSession
    parts = read_batches(spark, f"{folder}/accounts", spark.createDataFrame([], ACCOUNT_SCHEMA).schema)
    return parts.groupBy("log_file").agg(
        *(F.sum(c).alias(c) for c in ("lines", "kept", "rejected")),
        F.min("first_request").alias("first_request"), F.max("last_request").alias("last_request"))
