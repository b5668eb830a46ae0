"""Runnable jobs: each takes a SparkSession and the folder of raw tables.

Every job reads the raw tables under ``source_dir`` (``<name>.parquet``) and
returns the DataFrame it publishes.  Jobs that write keyed tables or run
streams keep their output under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators import geo
from emporia.operators import messages as message_parsing
from emporia.operators import trees
from emporia.operators.changes import REASON
from emporia.plans import (
    change_feed, changelog, clicks, goods, history, messages, order_lines, orders, point_in_time, reports,
)
from emporia.plans.dimensions import Dimensions
from emporia.schemas import DIM_GOODS, DIM_GOODS_CATS, DIM_ORG, DIM_SHOP_CATS, DIM_SHOPS, DIMENSIONS
from emporia.sources.folders import entries
from emporia.sources.streams import arrivals, log_file_stream, stream_table
from emporia.sources.tables import Tables
from emporia.streaming import feeds, timeouts
from emporia.streaming.live import LiveStreams
from emporia.streaming.locations import new_job_folder
from emporia.streaming.sinks import json_messages, read_batches


def _dims(spark: SparkSession, source_dir: str) -> Dimensions:
    return Dimensions(Tables(spark, source_dir))


# ---- dimensions -----------------------------------------------------------

def bootstrap_dim_goods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods dimension loaded from the goods snapshot."""
    return _dims(spark, source_dir).bootstrap(DIM_GOODS)


def bootstrap_dim_shops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop dimension loaded from the shop snapshot."""
    return _dims(spark, source_dir).bootstrap(DIM_SHOPS)


def bootstrap_dim_goods_cats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods category dimension loaded from its snapshot, all fields as text."""
    return _dims(spark, source_dir).bootstrap(DIM_GOODS_CATS)


def bootstrap_dim_org(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organisation dimension (regions and cities) loaded from its snapshot."""
    return _dims(spark, source_dir).bootstrap(DIM_ORG)


def bootstrap_dim_shop_cats(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-shop category dimension loaded from its snapshot, all fields as text."""
    return _dims(spark, source_dir).bootstrap(DIM_SHOP_CATS)


def sync_dim_goods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods dimension after replaying every goods change over the snapshot."""
    return _dims(spark, source_dir).synced(DIM_GOODS)


def sync_dim_shops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop dimension after replaying every shop change over the snapshot."""
    return _dims(spark, source_dir).synced(DIM_SHOPS)


def sync_dim_goods_cats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods category dimension after replaying every category change."""
    return _dims(spark, source_dir).synced(DIM_GOODS_CATS)


def sync_dim_org(spark: SparkSession, source_dir: str) -> DataFrame:
    """Organisation dimension after replaying every organisation change."""
    return _dims(spark, source_dir).synced(DIM_ORG)


def sync_dim_shop_cats(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-shop category dimension after replaying every in-shop category change."""
    return _dims(spark, source_dir).synced(DIM_SHOP_CATS)


# ---- change log -------------------------------------------------------------

def route_dimension_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-log rows of the five dimension source tables."""
    return changelog.dimension_changes(Tables(spark, source_dir).row_changes)


def order_line_inserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted order lines only, so that downstream sums count each line once."""
    return changelog.order_line_insert_keys(Tables(spark, source_dir).row_changes)


def typed_order_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-line changes projected to typed columns; untypable rows set aside."""
    return changelog.typed_order_line_changes(Tables(spark, source_dir).row_changes)


def change_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes of used source tables that cannot be typed, with a reason."""
    return changelog.change_rejects(Tables(spark, source_dir).row_changes)


def duplicate_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-log entries delivered more than once."""
    return changelog.duplicate_changes(Tables(spark, source_dir).row_changes)


def change_volume_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct changes per hour, source table and event type."""
    return changelog.change_volume_by_hour(Tables(spark, source_dir).row_changes)


def hot_goods_change_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most-changed goods keys and their share of the change log."""
    return changelog.hot_goods_change_load(Tables(spark, source_dir).row_changes)


# ---- orders ---------------------------------------------------------------

def orders_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every inserted order as a typed 51-column row."""
    return orders.orders_feed(Tables(spark, source_dir).row_changes)


def current_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current state of every order from its inserts, updates and deletes."""
    return orders.current_orders(Tables(spark, source_dir).row_changes)


def order_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, paid orders and value per current order status."""
    return orders.order_status_counts(orders.current_orders(Tables(spark, source_dir).row_changes))


def gmv_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily GMV and order count per order source."""
    return orders.gmv_daily(orders.orders_feed(Tables(spark, source_dir).row_changes))


def order_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of order amounts per order source."""
    return orders.order_amount_quantiles(orders.orders_feed(Tables(spark, source_dir).row_changes))


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity intervals of each order's status."""
    return orders.order_status_history(Tables(spark, source_dir).row_changes)


def order_timeout_detection(spark: SparkSession, source_dir: str, timeout_minutes: int = 30) -> DataFrame:
    """Orders still unpaid a set time after they were placed."""
    return orders.order_timeout_detection(Tables(spark, source_dir).row_changes, timeout_minutes)


# ---- lookups and wide rows --------------------------------------------------

def _goods_context(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_lines.goods_context(*_dims(spark, source_dir).synced(DIM_GOODS, DIM_GOODS_CATS, DIM_SHOPS, DIM_ORG))


def _category_context(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_lines.category_context(*_dims(spark, source_dir).synced(DIM_GOODS, DIM_GOODS_CATS))


def goods_category_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each goods item's leaf category resolved into three levels."""
    return goods.goods_category_levels(*_dims(spark, source_dir).synced(DIM_GOODS, DIM_GOODS_CATS))


def shop_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shop with its city and region."""
    return goods.shop_geography(*_dims(spark, source_dir).synced(DIM_SHOPS, DIM_ORG))


def goods_shop_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each goods item's two in-shop categories, each by its own key."""
    t = Tables(spark, source_dir)
    return goods.goods_shop_categories(t("db_goods"), _dims(spark, source_dir).bootstrap(DIM_SHOP_CATS))


def order_lines_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted order lines with goods, categories, shop, city and region attached."""
    return order_lines.order_lines_wide(Tables(spark, source_dir).row_changes, _goods_context(spark, source_dir))


def order_line_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted order lines that cannot be typed or widened, with a reason."""
    return order_lines.order_line_rejects(Tables(spark, source_dir).row_changes, _goods_context(spark, source_dir))


def order_line_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current wide row of every order line, keyed by ogId."""
    return order_lines.order_line_state(Tables(spark, source_dir).row_changes, _goods_context(spark, source_dir))


def _widened_goods(spark: SparkSession, source_dir: str) -> DataFrame:
    dims = _dims(spark, source_dir).synced(DIM_GOODS_CATS, DIM_SHOPS, DIM_ORG, DIM_SHOP_CATS)
    return goods.widen_goods_changes(Tables(spark, source_dir).row_changes, *dims)


def goods_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every goods change, deletes included, widened with shop, categories and geography."""
    return goods.goods_wide(_widened_goods(spark, source_dir))


def goods_wide_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goods changes that cannot be widened, with a reason."""
    return goods.goods_wide_rejects(_widened_goods(spark, source_dir))


# ---- messages ----------------------------------------------------------------

def cart_events_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add-to-cart JSON messages parsed into typed rows."""
    return messages.cart_events_table(Tables(spark, source_dir)("cart_msgs"))


def review_events_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review JSON messages parsed into typed rows."""
    return messages.review_events_table(Tables(spark, source_dir)("review_msgs"))


def message_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart and review messages that cannot be parsed, with a reason."""
    t = Tables(spark, source_dir)
    return messages.message_rejects(t("cart_msgs"), t("review_msgs"))


def normalize_epoch_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart add times rendered as text in UTC and Asia/Shanghai."""
    return messages.normalize_epoch_time(cart_events_table(spark, source_dir))


def comments_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews with formatted time and the goods name and shop attached."""
    return messages.comments_wide(review_events_table(spark, source_dir), sync_dim_goods(spark, source_dir))


def comments_json_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Widened reviews rendered as JSON messages."""
    return messages.comments_json_feed(comments_wide(spark, source_dir))


def _ip_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    return geo.range_blocks(Tables(spark, source_dir)("ip_ranges"))


def cart_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart events with price, goods and category names, shop and client location."""
    return messages.cart_wide(
        cart_events_table(spark, source_dir), _goods_context(spark, source_dir),
        _ip_blocks(spark, source_dir))


# ---- access logs -------------------------------------------------------------

def access_log_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw access-log lines parsed into typed rows."""
    return clicks.access_log_table(Tables(spark, source_dir)("access_lines"))


def access_log_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Access-log lines that do not match the layout or carry an impossible time."""
    return clicks.access_log_rejects(Tables(spark, source_dir)("access_lines"))


def access_log_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Query, parameters, cookie, address and logged time parts of extended lines."""
    return clicks.access_log_details(Tables(spark, source_dir)("access_lines"))


def normalize_log_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logged request times rendered in UTC and Asia/Shanghai."""
    return clicks.normalize_log_time(Tables(spark, source_dir)("access_lines"))


def split_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each IP-table location split into province and city."""
    return clicks.split_locations(Tables(spark, source_dir)("ip_ranges"))


def ip_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location of every client IP seen in the access log."""
    return clicks.ip_geolocation(Tables(spark, source_dir)("access_lines"), _ip_blocks(spark, source_dir))


def click_log_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Access-log lines as typed rows with client province, city and UTC time."""
    return clicks.click_log_wide(Tables(spark, source_dir)("access_lines"), _ip_blocks(spark, source_dir))


# ---- reports -------------------------------------------------------------------

def _sales_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = order_lines.order_lines_wide_with_time(
        Tables(spark, source_dir).row_changes, _goods_context(spark, source_dir))
    return reports.sales_facts(lines)


def sales_by_category_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily lines, units and revenue per first-level goods category."""
    return reports.sales_by_category_day(_sales_facts(spark, source_dir))


def sales_by_region_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily lines, units and revenue per shop region."""
    return reports.sales_by_region_day(_sales_facts(spark, source_dir))


def shop_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily lines, distinct orders, units and revenue per shop."""
    return reports.shop_daily_sales(_sales_facts(spark, source_dir))


def top_goods_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten goods with the highest revenue in each first-level category."""
    return reports.top_goods_per_category(_sales_facts(spark, source_dir))


def _click_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    # Traffic reports read no location, so they skip the IP range join.
    return clicks.click_rows_unlocated(Tables(spark, source_dir)("access_lines"))


def pv_uv_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Page views, distinct IPs and distinct users per hour."""
    return reports.pv_uv_by_hour(_click_rows(spark, source_dir))


def top_pages_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most requested page paths per day."""
    return reports.top_pages_per_day(_click_rows(spark, source_dir))


def referrer_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hits and distinct visitors per referring host."""
    return reports.referrer_domains(_click_rows(spark, source_dir))


def status_codes_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Response status counts and shares per hour."""
    return reports.status_codes_by_hour(_click_rows(spark, source_dir))


def approx_uv_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct client IPs per day."""
    return reports.approx_uv_by_day(_click_rows(spark, source_dir))


def heavy_hitter_ips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client IPs making at least 1% of all requests."""
    return reports.heavy_hitter_ips(access_log_table(spark, source_dir))


def click_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitor sessions split by 30 minutes of inactivity."""
    return reports.click_sessions(_click_rows(spark, source_dir))


def _kept_cart_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    events = message_parsing.cart_events(Tables(spark, source_dir)("cart_msgs"))
    return events.where("reason IS NULL")


def cart_adds_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cart adds, units and users per client province and shop province."""
    firsts = reports.first_of_identical_values(_kept_cart_messages(spark, source_dir))
    return reports.cart_adds_by_province(cart_wide(spark, source_dir), firsts)


def cart_to_order_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of cart adds followed within 24 hours by an order of the same goods."""
    changes = Tables(spark, source_dir).row_changes
    lines = order_lines.kept_inserted_lines(changes, _category_context(spark, source_dir))
    return reports.cart_to_order_conversion(
        cart_events_table(spark, source_dir), lines, orders.orders_feed(changes))


def review_rating_by_goods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count, average stars and low-rating share per goods item."""
    return reports.review_rating_by_goods(comments_wide(spark, source_dir))


def review_rating_by_shop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review count and average stars per shop."""
    return reports.review_rating_by_shop(comments_wide(spark, source_dir))


def goods_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail-page views, cart adds and units sold per goods item."""
    lines = order_lines.kept_inserted_lines(
        Tables(spark, source_dir).row_changes, _category_context(spark, source_dir))
    return reports.goods_conversion_funnel(
        _click_rows(spark, source_dir), _kept_cart_messages(spark, source_dir), lines)


# ---- history ---------------------------------------------------------------------

def goods_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 versions of each goods item's price, shop, category and name."""
    d = _dims(spark, source_dir)
    return history.goods_price_history(d.bootstrap(DIM_GOODS), Tables(spark, source_dir).row_changes, DIM_GOODS)


def shop_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 versions of each shop's area, name and company."""
    d = _dims(spark, source_dir)
    return history.shop_history(d.bootstrap(DIM_SHOPS), Tables(spark, source_dir).row_changes, DIM_SHOPS)


def dimension_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys added, removed, changed and unchanged per dimension over the change log."""
    d = _dims(spark, source_dir)
    parts = [history.change_counts(d.bootstrap(spec), dim, spec) for spec, dim in zip(DIMENSIONS, d.synced(*DIMENSIONS))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_tree_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Path, depth, root and status of every goods category walked to its root."""
    cats = Tables(spark, source_dir)("db_goods_cats")
    return trees.tree_paths(trees.walk_to_root(cats, "catId", "parentId"))


def goods_cat_path_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each goods item's stored category path compared with the category tree."""
    t = Tables(spark, source_dir)
    paths = category_tree_paths(spark, source_dir).select(
        F.col("catId").alias("_cat"), F.col("path").alias("tree_path"), F.col("status").alias("tree_status"))
    g = t("db_goods").select("goodsId", F.col("goodsCatIdPath").alias("stored_path"), "goodsCatId")
    joined = g.join(paths, F.col("goodsCatId") == F.col("_cat"), "left")
    matches = F.coalesce(
        (F.col("stored_path") == F.col("tree_path")) & (F.col("tree_status") == trees.ROOT), F.lit(False))
    return joined.select("goodsId", "stored_path", "tree_path", "tree_status", matches.alias("matches"))


def order_lines_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted order lines widened with the dimensions as they stood at each line."""
    d = _dims(spark, source_dir)
    specs = {"goods": DIM_GOODS, "goods_cats": DIM_GOODS_CATS, "shops": DIM_SHOPS, "org": DIM_ORG}
    snapshots = {name: d.bootstrap(spec) for name, spec in specs.items()}
    return point_in_time.order_lines_point_in_time(Tables(spark, source_dir).row_changes, snapshots, specs)


# ---- keyed tables and streams ---------------------------------------------------------

def _snapshots(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    d = _dims(spark, source_dir)
    return {spec.name: d.bootstrap(spec) for spec in DIMENSIONS}


def bootstrap_dimensions(spark: SparkSession, source_dir: str, overwrite: bool = False,
                         folder: str | None = None) -> DataFrame:
    """Load the five dimension tables from full snapshots; one row per table with rows written."""
    store = feeds.DimensionStore(spark, folder or new_job_folder(spark, "dimensions"))
    return store.bootstrap(_snapshots(spark, source_dir), overwrite=overwrite)


def sync_dimensions(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Bootstrap the dimensions once, then apply the change log; live keys per table.

    Calling it again with the same ``folder`` brings the tables up to the log as
    it then stands.  Changes that cannot be typed are written to ``rejects``.
    """
    folder = folder or new_job_folder(spark, "dimensions")
    store = feeds.DimensionStore(spark, folder)
    store.bootstrap_once(lambda: _snapshots(spark, source_dir))
    rejects = store.apply(Tables(spark, source_dir).row_changes)
    rejects.write.mode("overwrite").parquet(f"{folder}/rejects")
    return store.live_counts()


def dimension_sync_stream(spark: SparkSession, source_dir: str, folder: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Keep the dimensions current from the change log read as a stream; live keys per table.

    Calling it again with the same ``folder`` resumes after the last committed batch.
    """
    folder = folder or new_job_folder(spark, "dimension_sync_stream")
    store = feeds.DimensionStore(spark, f"{folder}/tables")
    store.bootstrap_once(lambda: _snapshots(spark, source_dir))
    changes = stream_table(spark, source_dir, "row_changes", files_per_batch)
    feeds.dimension_sync(changes, store, folder)
    return store.live_counts()


def changelog_json_source(spark: SparkSession, source_dir: str, folder: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Database changes received as JSON messages, routed by source table or to rejects with a reason.

    Reads the messages as a stream; calling it again with the same ``folder``
    takes in only new ones.  Returns all messages taken in so far.
    """
    folder = folder or new_job_folder(spark, "changelog_json_source")
    messages = stream_table(spark, source_dir, "change_msgs", files_per_batch)
    feeds.change_feed(messages, folder)
    schema = change_feed.changes_from_messages(Tables(spark, source_dir)("change_msgs")).select(*change_feed.FEED_COLUMNS).schema
    return read_batches(spark, f"{folder}/changes", schema).unionByName(read_batches(spark, f"{folder}/rejects", schema))


def order_lines_stream(spark: SparkSession, source_dir: str, folder: str | None = None,
                       files_per_batch: int | None = None, hold_dimensions: bool = False) -> DataFrame:
    """Order-line changes streamed into the wide feed and the keyed state; returns the feed."""
    folder = folder or new_job_folder(spark, "order_lines_stream")
    store = feeds.DimensionStore(spark, f"{folder}/tables")
    store.bootstrap_once(lambda: _snapshots(spark, source_dir))
    held = None
    if hold_dimensions:
        final = dict(zip((spec.name for spec in DIMENSIONS), _dims(spark, source_dir).synced(*DIMENSIONS)))

        def held() -> dict[str, DataFrame]:
            return final
    changes = stream_table(spark, source_dir, "row_changes", files_per_batch)
    feeds.order_lines_stream(changes, store, folder, held)
    return feeds.read_order_line_feed(spark, folder)


def click_log_stream(spark: SparkSession, source_dir: str, folder: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Access-log lines streamed into the widened click log; returns all rows written."""
    folder = folder or new_job_folder(spark, "click_log_stream")
    lines = stream_table(spark, source_dir, "access_lines", files_per_batch)
    feeds.click_log_stream(lines, _ip_blocks(spark, source_dir), folder)
    schema = click_log_wide(spark, source_dir).schema
    return read_batches(spark, f"{folder}/clicks", schema)


def _synced_store(spark: SparkSession, source_dir: str, folder: str) -> feeds.DimensionStore:
    """The folder's keyed dimensions, brought up to date with the changes that arrived since the last call."""
    store = feeds.DimensionStore(spark, f"{folder}/tables")
    store.bootstrap_once(lambda: _snapshots(spark, source_dir))
    feeds.dimension_sync(stream_table(spark, source_dir, "row_changes"), store, f"{folder}/dimension_sync")
    return store


def cart_wide_stream(spark: SparkSession, source_dir: str, folder: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Cart messages streamed into the widened cart feed; returns all rows written.

    The dimensions are keyed tables, first brought up to date and then read
    again for every batch.
    """
    folder = folder or new_job_folder(spark, "cart_wide_stream")
    store = _synced_store(spark, source_dir, folder)
    msgs = stream_table(spark, source_dir, "cart_msgs", files_per_batch)
    feeds.cart_wide_stream(msgs, store.current, _ip_blocks(spark, source_dir), folder)
    return read_batches(spark, f"{folder}/carts", cart_wide(spark, source_dir).schema)


def review_incremental_load(spark: SparkSession, source_dir: str, folder: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Load review messages not yet processed, carrying on from saved progress; returns all loaded rows."""
    folder = folder or new_job_folder(spark, "review_incremental_load")
    store = _synced_store(spark, source_dir, folder)
    msgs = stream_table(spark, source_dir, "review_msgs", files_per_batch)
    feeds.review_incremental_load(msgs, lambda: store.table(DIM_GOODS).read(), folder)
    return read_batches(spark, f"{folder}/comments", comments_wide(spark, source_dir).schema)


def sales_per_minute_stream(spark: SparkSession, source_dir: str, folder: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Running per-minute order-line sales from the change stream; returns the final result."""
    folder = folder or new_job_folder(spark, "sales_per_minute_stream")
    changes = stream_table(spark, source_dir, "row_changes", files_per_batch)
    feeds.sales_per_minute(changes, folder)
    return feeds.minute_sales(spark, folder)


def changelog_to_warehouse(spark: SparkSession, source_dir: str, folder: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Main job: one change stream updates the dimensions and feeds orders, order lines and goods.

    Returns one row per output with the number of rows it holds.
    """
    folder = folder or new_job_folder(spark, "changelog_to_warehouse")
    store = feeds.DimensionStore(spark, f"{folder}/tables")
    store.bootstrap_once(lambda: _snapshots(spark, source_dir))
    changes = stream_table(spark, source_dir, "row_changes", files_per_batch)
    feeds.changelog_to_warehouse(changes, store, folder)
    outputs = []
    for name in ("orders_feed", "order_lines", "goods_wide", "rejects"):
        written = entries(spark, f"{folder}/{name}")
        outputs.append((name, spark.read.parquet(f"{folder}/{name}").count() if written else 0))
    outputs.append(("order_line_state", feeds.order_line_state_table(spark, folder).read().count()))
    counts = spark.createDataFrame(outputs, "output STRING, rows BIGINT")
    return counts.unionByName(store.live_counts().withColumnRenamed("dim_table", "output"))


# ---- published JSON messages ----------------------------------------------------------------

def orders_json_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted orders as outgoing JSON messages (keys ascending, nulls omitted), with their seq."""
    feed = orders.orders_feed(Tables(spark, source_dir).row_changes)
    return _messages_with_key(feed, "seq", orders.ORDER_COLUMNS)


def order_lines_json_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Widened inserted order lines as outgoing JSON messages, with their seq."""
    wide = order_lines_wide(spark, source_dir)
    return _messages_with_key(wide, "seq", [c for c in wide.columns if c != "seq"])


def goods_json_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Widened goods changes as the 50-column outgoing JSON messages, with seq and event type."""
    wide = goods_wide(spark, source_dir)
    return _messages_with_key(wide, ["seq", "eventType"], goods.GOODS_FEED_COLUMNS)


def cart_json_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Widened cart events as outgoing JSON messages, with their msg_id."""
    wide = cart_wide(spark, source_dir)
    return _messages_with_key(wide, "msg_id", [c for c in wide.columns if c != "msg_id"])


def click_log_json_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Widened click-log rows as outgoing JSON messages."""
    wide = click_log_wide(spark, source_dir)
    return json_messages(wide).withColumnRenamed("value", "json")


def _messages_with_key(df: DataFrame, key: str | list[str], columns: list[str]) -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    payload = F.to_json(F.struct(*[F.col(c) for c in sorted(columns)]))
    return df.select(*keys, payload.alias("json"))


def order_timeout_stream(spark: SparkSession, source_dir: str, folder: str | None = None,
                         files_per_batch: int | None = None, timeout_minutes: int = 30) -> DataFrame:
    """Unpaid-order detection over the change log read as a stream; returns the flagged orders.

    What decides each order's timeout is kept in a keyed table, so late changes
    count however late they come.
    """
    folder = folder or new_job_folder(spark, "order_timeout_stream")
    timeouts.order_timeout_stream(stream_table(spark, source_dir, "row_changes", files_per_batch), folder)
    return timeouts.flagged_orders(Tables(spark, source_dir).row_changes, folder, timeout_minutes)


def feeds_json_stream(spark: SparkSession, source_dir: str, folder: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """All six output feeds published as JSON messages, each on its own topic; returns ``topic, json``.

    The dimensions are first brought up to date and then held.  Calling it
    again with the same ``folder`` publishes only what arrived since.
    """
    folder = folder or new_job_folder(spark, "feeds_json_stream")
    store = _synced_store(spark, source_dir, folder)
    streams = (stream_table(spark, source_dir, name, files_per_batch)
               for name in ("row_changes", "cart_msgs", "review_msgs", "access_lines"))
    feeds.json_feeds(*streams, store.current, _ip_blocks(spark, source_dir), folder)
    return feeds.published(spark, folder)


def live_warehouse(spark: SparkSession, arrivals_dir: str, source_dir: str, folder: str | None = None,
                   every: str = "5 seconds") -> LiveStreams:
    """The dimension sync and all six JSON feeds as one application that waits for more input.

    Changes, messages and log lines are taken in as they land under
    ``arrivals_dir/<table>/``; the dimensions start from the snapshots in
    ``source_dir``.  ``start()`` the result and let it ``run()``.  Starting
    again with the same ``folder`` carries on where the last run stopped.
    """
    folder = folder or new_job_folder(spark, "live_warehouse")
    store = feeds.DimensionStore(spark, f"{folder}/tables")
    store.bootstrap_once(lambda: _snapshots(spark, source_dir))
    streams = (arrivals(spark, arrivals_dir, name) for name in ("row_changes", "cart_msgs", "review_msgs", "access_lines"))
    return feeds.live_warehouse(*streams, store, _ip_blocks(spark, source_dir), folder, every)


# ---- customers and goods ----------------------------------------------------------------------

def customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, number and value of orders and favourite category of every buyer."""
    return reports.customer_profiles(current_orders(spark, source_dir), order_lines_wide(spark, source_dir))


def goods_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of goods in the same orders, and how much more often than by chance."""
    return reports.goods_bought_together(typed_order_line_changes(spark, source_dir))


def order_attribution(spark: SparkSession, source_dir: str, own_domain: str = "shopdemo.test",
                      window_days: int = 7) -> DataFrame:
    """Every order credited to the outside site that last referred its buyer within the window."""
    typed = changelog.typed_orders(Tables(spark, source_dir).row_changes)
    placed = typed.where((F.col("eventType") == "insert") & F.col(REASON).isNull()).dropDuplicates(["seq"])
    placed = placed.select("seq", "orderId", "userId", F.col("executeTime").alias("order_time"), F.col("realTotalMoney").alias("amount"))
    return reports.order_attribution(placed, access_log_table(spark, source_dir), own_domain, window_days)


def order_lines_backfill(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Order lines that could not be widened when written but can be now, with today's dimensions.

    Those not yet published from ``folder`` are published there as JSON messages.
    """
    folder = folder or new_job_folder(spark, "order_lines_backfill")
    known = order_lines_point_in_time(spark, source_dir).select("seq")
    late = order_lines_wide(spark, source_dir).dropDuplicates(["seq"]).join(known, "seq", "left_anti")
    feeds.publish_once(_messages_with_key(late, "seq", [c for c in late.columns if c != "seq"]), folder)
    return late


def access_log_file_ingest(spark: SparkSession, log_dir: str, source_dir: str, folder: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Raw log text files taken in as they land in ``log_dir``; one row per log file with its account.

    Kept lines are written widened as in the click log, rejected lines with
    their file.  Calling it again with the same ``folder`` reads only new files.
    """
    folder = folder or new_job_folder(spark, "access_log_file_ingest")
    return feeds.log_file_ingest(log_file_stream(spark, log_dir, files_per_batch), _ip_blocks(spark, source_dir), folder)
