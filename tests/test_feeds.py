"""Published JSON messages and the JSON change-feed source round-trip exactly."""

import json
import math

from emporia import jobs
from emporia.sources.tables import read_table


def _same_value(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b, rel_tol=1e-12)
    return a == b


def _check_messages(rows, key_names, wide_by_key):
    for r in rows:
        key = tuple(r[k] for k in key_names)
        text = r["json"]
        obj = json.loads(text)
        want = {k: v for k, v in wide_by_key[key].items() if v is not None and k not in key_names}
        assert list(obj) == sorted(obj), "keys are ascending"
        assert set(obj) == set(want), "null fields are omitted, all others present"
        for k, v in want.items():
            assert _same_value(obj[k], v), (key, k)


def test_order_and_cart_feeds_round_trip(spark, odd_dir):
    feed = jobs.orders_feed(spark, odd_dir).dropDuplicates(["seq"])
    by_seq = {(r["seq"],): r.asDict() for r in feed.collect()}
    msgs = jobs.orders_json_feed(spark, odd_dir).dropDuplicates(["seq"]).collect()
    _check_messages(msgs, ["seq"], by_seq)
    carts = {(r["msg_id"],): r.asDict() for r in jobs.cart_wide(spark, odd_dir).collect()}
    _check_messages(jobs.cart_json_feed(spark, odd_dir).collect(), ["msg_id"], carts)


def test_review_feed_round_trips(spark, odd_dir):
    wide = {(r["msg_id"],): r.asDict() for r in jobs.comments_wide(spark, odd_dir).collect()}
    _check_messages(jobs.comments_json_feed(spark, odd_dir).collect(), ["msg_id"], wide)
