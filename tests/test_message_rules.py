"""Single messages that once slipped through, were lost or failed a whole job.

All messages here are made up.
"""

import datetime

import pytest
from pyspark.sql import functions as F
from emporia.functions.times import render_epoch_ms
from emporia.operators.messages import cart_events, review_events


def reasons(spark, parse, values):
    rows = [(k, datetime.datetime(2026, 9, 1), v) for k, v in enumerate(values)]
    got = {r.msg_id: r for r in parse(spark.createDataFrame(rows, "msg_id long, ts timestamp, value string")).collect()}
    assert len(got) == len(values)
    return [got[k] for k in range(len(values))]


@pytest.mark.parametrize("value", [
    '{"addTime":1} x}', '{"addTime":1}{"addTime":2}', '{"addTime":1},{"addTime":2}', "{'addTime':1}", '[{"addTime":1}]',
    '{"addTime":1', "", None, "null", "7", '{"addTime":1}]', '{"addTime":"9\n"}'.replace("\n", "\\n"), '{"addTime":"-5"}', '{"addTime":1.5}', '{"addTime":null}', "{}",
])
def test_rejected_cart_messages(spark, value):
    assert reasons(spark, cart_events, [value])[0].reason is not None


def test_kept_cart_messages(spark):
    values = ['{"addTime":1}\n', ' {"addTime":-5} ', '{"addTime":"0012","count":" 3"}', '{"addTime":9223372036854775807,"goodsId":" 07","x":[1]}']
    rows = reasons(spark, cart_events, values)
    assert [(r.reason, r.addTime, r["count"]) for r in rows] == [(None, 1, None), (None, -5, None), (None, 12, None), (None, 2**63 - 1, None)]
    assert rows[3].goodsId == " 07"


def test_review_messages_follow_the_same_rules(spark):
    good = '{"starScore":"5","timestamp":-1,"comments":"a}\\n{b"}'
    rows = reasons(spark, review_events, [good, good + "\n", good + " x}", good + good, '{"starScore":"5\\n","timestamp":1}'])
    assert [r.reason is None for r in rows] == [True, True, False, False, False]
    assert rows[0].comments == "a}\n{b" and rows[0].timestamp == -1


def test_times_outside_the_calendar_are_null(spark):
    ms = [0, 2**63 - 1, -(2**63), 253402300799999, 253402300800000, -62135596800000, -62135596800001]
    df = spark.createDataFrame([(k, m) for k, m in enumerate(ms)], "k int, ms long")
    rows = df.select("k", render_epoch_ms(F.col("ms")).alias("utc"), render_epoch_ms(F.col("ms"), "Asia/Shanghai").alias("east")).orderBy("k").collect()
    assert [r.utc for r in rows] == ["1970-01-01 00:00:00", None, None, "9999-12-31 23:59:59", None, "0001-01-01 00:00:00", None]
    assert rows[0].east == "1970-01-01 08:00:00" and rows[3].east is None
