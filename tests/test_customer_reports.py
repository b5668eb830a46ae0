"""Customer profiles, goods pairs and published messages against plain-Python versions."""

import datetime
import json
import re
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from emporia import jobs


def test_goods_bought_together(spark, odd_dir):
    baskets = defaultdict(set)
    for r in jobs.typed_order_line_changes(spark, odd_dir).where("eventType = 'insert'").collect():
        baskets[r.orderId].add(r.goodsId)
    single = Counter(g for b in baskets.values() for g in b)
    pairs = Counter(p for b in baskets.values() for p in combinations(sorted(b), 2))
    wanted = {(a, b): (n, single[a], single[b], pytest.approx(n * len(baskets) / (single[a] * single[b]))) for (a, b), n in pairs.items()}
    got = {(r.goods_a, r.goods_b): (r.orders, r.orders_a, r.orders_b, r.lift) for r in jobs.goods_bought_together(spark, odd_dir).collect()}
    assert pairs and got == wanted


def test_customer_profiles(spark, odd_dir):
    current = jobs.current_orders(spark, odd_dir).collect()
    owner = {r.orderId: r.userId for r in current}
    units = defaultdict(Counter)
    for r in jobs.order_lines_wide(spark, odd_dir).dropDuplicates(["seq"]).collect():
        if r.orderId in owner:
            units[owner[r.orderId]][r.goodsFirstCatId] += r.goodsNum
    got = {r.userId: r for r in jobs.customer_profiles(spark, odd_dir).collect()}
    assert got.keys() == set(owner.values())
    for user, row in got.items():
        own = [r for r in current if r.userId == user]
        times = [r.createTime for r in own if r.createTime is not None]
        assert (row.orders, row.paid_orders) == (len(own), sum(r.isPay == 1 for r in own))
        assert row.spent == pytest.approx(sum(r.realTotalMoney for r in own if r.isPay == 1))
        assert (row.first_order, row.last_order) == ((min(times), max(times)) if times else (None, None))
        assert row.units == sum(units[user].values())
        assert row.top_category == (min(units[user], key=lambda c: (-units[user][c], c)) if units[user] else None)


def test_published_messages_equal_the_feeds(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="published-")
    got = defaultdict(Counter)
    jobs.feeds_json_stream(spark, odd_dir, folder=folder)
    for r in jobs.feeds_json_stream(spark, odd_dir, folder=folder).collect():  # a second run has nothing new
        got[r.topic][r.json] += 1
    for topic, feed in (("dwd_order", jobs.orders_json_feed), ("dwd_order_detail", jobs.order_lines_json_feed), ("dwd_goods", jobs.goods_json_feed),
                        ("dwd_cart", jobs.cart_json_feed), ("dwd_comments", jobs.comments_json_feed), ("dwd_click_log", jobs.click_log_json_feed)):
        assert got[topic] == Counter(r.json for r in feed(spark, odd_dir).collect()), topic
    sample = json.loads(next(iter(got["dwd_order"])))
    assert list(sample) == sorted(sample) and "seq" not in sample


def test_order_attribution(spark, odd_dir):
    visits = defaultdict(set)
    for r in jobs.access_log_table(spark, odd_dir).where("uid is not null and referDomain is not null").collect():
        host = r.referDomain.lower()
        if re.fullmatch("u[0-9]+", r.uid, re.A) and host != "shopdemo.test" and not host.endswith(".shopdemo.test"):
            at = datetime.datetime.strptime(r.requestTime, "%d/%b/%Y:%H:%M:%S %z").astimezone(datetime.timezone.utc).replace(tzinfo=None)
            visits[int(r.uid[1:])].add((at, host))
    got = jobs.order_attribution(spark, odd_dir).collect()
    assert len(got) == jobs.orders_feed(spark, odd_dir).select("seq").distinct().count()
    for r in got:
        able = [v for v in visits[r.userId] if r.order_time - datetime.timedelta(days=7) <= v[0] <= r.order_time]
        latest = max((v[0] for v in able), default=None)
        assert (r.visit_time, r.referDomain) == (latest, min((v[1] for v in able if v[0] == latest), default=None))
    assert any(r.referDomain for r in got)


def test_order_lines_backfill_publishes_once(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="backfill-")
    late = {r.seq for r in jobs.order_lines_backfill(spark, odd_dir, folder=folder).collect()}
    known = {r.seq for r in jobs.order_lines_point_in_time(spark, odd_dir).select("seq").collect()}
    assert late == {r.seq for r in jobs.order_lines_wide(spark, odd_dir).select("seq").collect()} - known
    jobs.order_lines_backfill(spark, odd_dir, folder=folder)
    messages = spark.read.parquet(f"{folder}/topics/dwd_order_detail")
    assert messages.count() == len(late)
