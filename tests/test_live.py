"""Streams that run together: what follows a change sees it, failures, stops and restarts."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emporia import jobs
from emporia.sources.folders import entries
from emporia.sources.tables import read_table
from emporia.streaming import feeds
from emporia.streaming.live import LiveStreams, Progress
from emporia.schemas import DIMENSIONS

TABLES = ("row_changes", "cart_msgs", "review_msgs", "access_lines")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _land(df, folder, part):
    """Write ``df`` beside the folder and move it in as a whole."""
    os.makedirs(folder, exist_ok=True)
    waiting = tempfile.mkdtemp(prefix="waiting-", dir=os.path.dirname(os.path.dirname(folder)))
    df.write.parquet(f"{waiting}/{part}")
    os.rename(f"{waiting}/{part}", f"{folder}/{part}")


def test_changes_reach_the_messages_that_follow_across_a_restart(spark, odd_dir):
    base = tempfile.mkdtemp(prefix="live-")
    incoming, work = f"{base}/incoming", f"{base}/work"
    changes = read_table(spark, odd_dir, "row_changes")
    middle = changes.select(F.percentile_approx("seq", 0.5)).first()[0]
    late = {"row_changes": F.col("seq") > middle, "cart_msgs": F.col("msg_id") % 2 == 0, "review_msgs": F.col("msg_id") % 2 == 0}
    for name in TABLES:
        table = read_table(spark, odd_dir, name)
        _land(table.where(~late[name]) if name in late else table, f"{incoming}/{name}", "first")
    live = jobs.live_warehouse(spark, incoming, odd_dir, work, every="1 second").start()
    live.catch_up()
    first = _rows(feeds.published(spark, work))
    live.stop()
    assert not any(query.isActive for query in live.queries.values())
    live = jobs.live_warehouse(spark, incoming, odd_dir, work, every="1 second").start()
    for name in late:
        _land(read_table(spark, odd_dir, name).where(late[name]), f"{incoming}/{name}", "second")
    live.catch_up()
    live.stop()
    after = _rows(feeds.published(spark, work))
    assert not first - after and sum(after.values()) > sum(first.values())
    # Messages of the second part saw all changes, as the batch jobs do.
    carts = jobs.cart_json_feed(spark, odd_dir).where(F.col("msg_id") % 2 == 0).select(F.lit("dwd_cart"), "json")
    assert not _rows(carts) - (after - first)
    clicks = jobs.click_log_json_feed(spark, odd_dir).select("json")
    assert _rows(clicks) == Counter({(r[1],): n for r, n in after.items() if r[0] == "dwd_click_log"})
    store = feeds.DimensionStore(spark, f"{work}/tables")
    for spec in DIMENSIONS:
        assert _rows(store.table(spec).read()) == _rows(getattr(jobs, f"sync_{spec.name}")(spark, odd_dir))
    kept = {r.ogId for r in jobs.order_line_state(spark, odd_dir).collect()}
    assert {r.ogId for r in feeds.order_line_state_table(spark, work).read().collect()} <= kept
    assert {"dimensions", "dwd_order_detail", "dwd_cart"} <= set(entries(spark, f"{work}/rejects"))


def test_failing_stream_is_tried_again_and_then_stops_the_others(spark):
    base = tempfile.mkdtemp(prefix="failing-")
    rate = lambda: spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    tries, handled = [], []

    def broken(batch, batch_id):
        tries.append(batch_id)
        raise ValueError("made up for the test")

    streams = {"changes": (rate(), lambda batch, k: handled.append(k)), "other": (rate(), broken)}
    live = LiveStreams(spark, streams, base, Progress("changes"), "1 second", restarts=1, pause=0.1).start()
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        live.run(seconds=120)
    assert len(tries) == 2 and len(set(tries)) == 1  # the same batch, tried twice
    assert handled and not any(query.isActive for query in live.queries.values())
