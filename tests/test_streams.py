"""Streaming jobs equal their batch counterparts for any batch split, across restarts."""

import datetime
import os
import shutil
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from emporia import jobs
from emporia.schemas import DIMENSIONS, ORDER_FIELDS, TABLE_SCHEMAS
from emporia.streaming import feeds
from tests.compare import spark_rows

STATIC = ("db_goods", "db_shops", "db_goods_cats", "db_org", "db_shop_cats", "ip_ranges")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _split(src_dir, dst_dir, table, parts, first=0, last=None):
    """Write ``table`` of ``src_dir`` as numbered part files in ``dst_dir`` (arrival order kept)."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    step = -(-data.num_rows // parts)
    for i in range(parts)[first:last]:
        pq.write_table(data.slice(i * step, step), os.path.join(dst_dir, f"{table}-{i:03d}.parquet"))


@pytest.fixture()
def landing(odd_dir):
    folder = tempfile.mkdtemp(prefix="landing-")
    for t in STATIC:
        shutil.copy(os.path.join(odd_dir, f"{t}.parquet"), folder)
    return folder


def test_dimension_sync_stream_survives_splits_and_restarts(spark, odd_dir, landing):
    work = tempfile.mkdtemp(prefix="dimsync-")
    _split(odd_dir, landing, "row_changes", 5, 0, 2)
    jobs.dimension_sync_stream(spark, landing, folder=work, files_per_batch=1)
    # Stop, more files land, start again from the checkpoint.
    _split(odd_dir, landing, "row_changes", 5, 2, None)
    counts = jobs.dimension_sync_stream(spark, landing, folder=work, files_per_batch=1)
    store = feeds.DimensionStore(spark, f"{work}/tables")
    for spec in DIMENSIONS:
        assert _rows(store.table(spec).read()) == _rows(getattr(jobs, f"sync_{spec.name}")(spark, odd_dir))
    want = {spec.name: getattr(jobs, f"sync_{spec.name}")(spark, odd_dir).count() for spec in DIMENSIONS}
    assert {r.dim_table: r.rows for r in counts.collect()} == want


def test_order_lines_stream_with_held_dimensions_equals_batch(spark, odd_dir, landing):
    _split(odd_dir, landing, "row_changes", 4)
    work = tempfile.mkdtemp(prefix="lines-")
    feed = jobs.order_lines_stream(spark, landing, folder=work, files_per_batch=1, hold_dimensions=True)
    assert _rows(feed) == _rows(jobs.order_lines_wide(spark, odd_dir))
    state = feeds.order_line_state_table(spark, work).read().select(*jobs.order_line_state(spark, odd_dir).columns)
    assert _rows(state) == _rows(jobs.order_line_state(spark, odd_dir))


def test_click_log_stream_restarts_without_loss_or_duplicates(spark, odd_dir, landing):
    work = tempfile.mkdtemp(prefix="clicks-")
    _split(odd_dir, landing, "access_lines", 4, 0, 1)
    jobs.click_log_stream(spark, landing, folder=work, files_per_batch=1)
    _split(odd_dir, landing, "access_lines", 4, 1, None)
    out = jobs.click_log_stream(spark, landing, folder=work, files_per_batch=1)
    assert _rows(out) == _rows(jobs.click_log_wide(spark, odd_dir))
    rejects = spark.read.parquet(f"{work}/rejects").select("line", "log_file")
    assert _rows(rejects) == _rows(jobs.access_log_rejects(spark, odd_dir))


def test_cart_stream_equals_batch(spark, odd_dir, landing):
    shutil.copy(os.path.join(odd_dir, "row_changes.parquet"), landing)
    _split(odd_dir, landing, "cart_msgs", 3)
    work = tempfile.mkdtemp(prefix="carts-")
    out = jobs.cart_wide_stream(spark, landing, folder=work, files_per_batch=1)
    assert _rows(out) == _rows(jobs.cart_wide(spark, odd_dir))


def test_review_load_picks_up_only_new_messages(spark, odd_dir, landing):
    work = tempfile.mkdtemp(prefix="reviews-")
    shutil.copy(os.path.join(odd_dir, "row_changes.parquet"), landing)
    _split(odd_dir, landing, "review_msgs", 4, 0, 2)
    first = jobs.review_incremental_load(spark, landing, folder=work)
    _split(odd_dir, landing, "review_msgs", 4, 2, None)
    out = jobs.review_incremental_load(spark, landing, folder=work)
    assert first.count() < out.count()
    assert _rows(out) == _rows(jobs.comments_wide(spark, odd_dir))
    assert out.select("msg_id").distinct().count() == out.count()


def test_sales_per_minute_counts_every_line_however_split(spark, odd_dir, landing):
    _split(odd_dir, landing, "row_changes", 6)
    work = tempfile.mkdtemp(prefix="sales-")
    streamed = jobs.sales_per_minute_stream(spark, landing, folder=work, files_per_batch=1)
    once = jobs.sales_per_minute_stream(spark, odd_dir)
    # Revenue sums may differ in the last bits with the summation order.
    assert spark_rows(streamed) == spark_rows(once)


def test_order_timeout_stream_equals_batch_for_any_split(spark, odd_dir, landing):
    _split(odd_dir, landing, "row_changes", 5)
    work = tempfile.mkdtemp(prefix="timeouts-")
    streamed = jobs.order_timeout_stream(spark, landing, folder=work, files_per_batch=1)
    assert _rows(streamed) == _rows(jobs.order_timeout_detection(spark, odd_dir))


def test_streams_read_tables_that_are_folders_of_files(spark, odd_dir, landing):
    for table in ("row_changes", "access_lines"):
        os.mkdir(f"{landing}/{table}.parquet")
        _split(odd_dir, f"{landing}/{table}.parquet", table, 3)
    assert _rows(jobs.order_timeout_stream(spark, landing)) == _rows(jobs.order_timeout_detection(spark, odd_dir))
    assert _rows(jobs.click_log_stream(spark, landing, files_per_batch=2)) == _rows(jobs.click_log_wide(spark, odd_dir))


def test_start_that_stopped_after_one_snapshot_loads_the_others(spark, odd_dir, landing):
    work = tempfile.mkdtemp(prefix="halfway-")
    shutil.copy(os.path.join(odd_dir, "row_changes.parquet"), landing)
    store = feeds.DimensionStore(spark, f"{work}/tables")
    store.table(DIMENSIONS[2]).load_snapshot(jobs.bootstrap_dim_goods_cats(spark, odd_dir))
    assert DIMENSIONS[2].name == "dim_goods_cats"
    jobs.dimension_sync_stream(spark, landing, folder=work)
    for spec in DIMENSIONS:
        assert _rows(store.table(spec).read()) == _rows(getattr(jobs, f"sync_{spec.name}")(spark, odd_dir))


def test_sync_again_follows_the_grown_log_and_writes_rejects(spark, odd_dir, landing):
    work = tempfile.mkdtemp(prefix="sync-")
    _split(odd_dir, landing, "row_changes", 3, 0, 2)
    jobs.sync_dimensions(spark, landing, folder=work)
    _split(odd_dir, landing, "row_changes", 3, 2, None)
    jobs.sync_dimensions(spark, landing, folder=work)
    store = feeds.DimensionStore(spark, work)
    for spec in DIMENSIONS:
        assert _rows(store.table(spec).read()) == _rows(getattr(jobs, f"sync_{spec.name}")(spark, odd_dir))
    rejected = spark.read.parquet(f"{work}/rejects")
    used = [spec.source_table for spec in DIMENSIONS]
    wanted = jobs.change_rejects(spark, odd_dir).where(F.col("tableName").isin(used))
    assert rejected.count() > 0 and {r.seq for r in rejected.collect()} <= {r.seq for r in wanted.collect()}


def test_dimension_change_shows_in_the_next_message_batch(spark, odd_dir, landing):
    work = tempfile.mkdtemp(prefix="fresh-")
    _split(odd_dir, landing, "row_changes", 4, 0, 1)
    _split(odd_dir, landing, "review_msgs", 2, 0, 1)
    jobs.review_incremental_load(spark, landing, folder=work)
    _split(odd_dir, landing, "row_changes", 4, 1, None)
    _split(odd_dir, landing, "review_msgs", 2, 1, None)
    out = jobs.review_incremental_load(spark, landing, folder=work)
    fresh = spark.read.parquet(f"{work}/comments").where("batch > 0").drop("batch")
    wanted = jobs.comments_wide(spark, odd_dir).join(fresh.select("msg_id"), "msg_id", "left_semi")
    assert fresh.count() > 0 and _rows(fresh.select(*out.columns)) == _rows(wanted.select(*out.columns))


def test_late_first_insert_decides_the_timeout(spark):
    # Made-up changes of one order: inserted at 10:00 and paid at 10:05; its first insert, from 08:00, comes last.
    def change(seq, event, at, paid):
        columns = {f.name: "1" for f in ORDER_FIELDS} | {"orderId": "7", "isPay": paid}
        return (seq, "orders", event, datetime.datetime(2026, 9, 1, *at), columns)

    log = [change(5, "insert", (10, 0), "0"), change(6, "update", (10, 5), "1"), change(2, "insert", (8, 0), "0"), change(9, "update", (12, 0), "1")]
    folder, source = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-log-")
    schema = TABLE_SCHEMAS["row_changes"]
    for k, row in enumerate(log):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{source}/part{k}")
        part = next(f for f in os.listdir(f"{source}/part{k}") if f.startswith("part-") and f.endswith(".parquet"))
        shutil.copy(f"{source}/part{k}/{part}", f"{source}/row_changes-{k}.parquet")
        streamed = jobs.order_timeout_stream(spark, source, folder=folder)
    assert [r.insert_time.hour for r in streamed.collect()] == [8]
    assert _rows(streamed) == _rows(jobs.order_timeout_detection(spark, source))
