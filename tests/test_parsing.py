"""Parsing jobs against plain-Python restatements over whole tables."""

from collections import Counter

import pandas as pd
import pytest

from emporia import jobs
from tests import brute


def _rows(df):
    return Counter(tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def test_cart_events_match_plain_json(spark, source):
    msgs = spark.read.parquet(f"{source}/cart_msgs.parquet").collect()
    want = Counter(r for r in (brute.cart_event(m.msg_id, m.ts, m.value) for m in msgs) if r is not None)
    got = _rows(jobs.cart_events_table(spark, source))
    assert got == want


def test_review_events_match_plain_json(spark, source):
    msgs = spark.read.parquet(f"{source}/review_msgs.parquet").collect()
    want = Counter(r for r in (brute.review_event(m.msg_id, m.ts, m.value) for m in msgs) if r is not None)
    got = _rows(jobs.review_events_table(spark, source))
    assert got == want


def test_every_message_lands_once(spark, source):
    kept = jobs.cart_events_table(spark, source).count() + jobs.review_events_table(spark, source).count()
    rejected = jobs.message_rejects(spark, source).count()
    total = (spark.read.parquet(f"{source}/cart_msgs.parquet").count()
             + spark.read.parquet(f"{source}/review_msgs.parquet").count())
    assert kept + rejected == total


def test_access_log_table_matches_plain_regex(spark, source):
    lines = spark.read.parquet(f"{source}/access_lines.parquet").collect()
    want = Counter()
    rejected = Counter()
    for r in lines:
        parsed = brute.access_row(r.line)
        if parsed is None:
            rejected[(r.line, r.log_file)] += 1
        else:
            want[parsed[0]] += 1
    assert _rows(jobs.access_log_table(spark, source)) == want
    assert _rows(jobs.access_log_rejects(spark, source)) == rejected


def test_click_log_times_and_places(spark, source):
    ranges = spark.read.parquet(f"{source}/ip_ranges.parquet").collect()
    spans = sorted((r.ip_start, r.ip_end, r.location) for r in ranges)

    def place(ip):
        n = brute.ipv4_number(ip)
        if n is None:
            return ("", "")
        for lo, hi, loc in spans:
            if lo <= n <= hi:
                return brute.split_location(loc)
        return ("", "")

    want = Counter()
    for r in spark.read.parquet(f"{source}/access_lines.parquet").collect():
        parsed = brute.access_row(r.line)
        if parsed is None:
            continue
        row, utc, _ = parsed
        want[(*row, *place(row[1]), utc.strftime("%Y-%m-%d %H:%M:%S"))] += 1
    assert _rows(jobs.click_log_wide(spark, source)) == want


def test_access_log_details_params(spark, source):
    want = Counter()
    for r in spark.read.parquet(f"{source}/access_lines.parquet").collect():
        parsed = brute.access_row(r.line)
        if parsed is None or parsed[2].group(12) is None:
            continue
        row, _, m = parsed
        url = m.group(6)
        path, sep, query = url.partition("?")
        params = brute.query_params(query if sep else None)
        t = m.group(4)
        want[(m.group(2), row[0], None if m.group(3) == "-" else m.group(3), path, query if sep else None,
              None if params is None else tuple(sorted(params.items())),
              None if m.group(12) == "-" else m.group(12), None if m.group(13) == "-" else m.group(13),
              int(t[0:2]), int(t[12:14]), t[3:6])] += 1
    got = Counter()
    for r in jobs.access_log_details(spark, source).collect():
        v = list(r)
        v[5] = None if v[5] is None else tuple(sorted(v[5].items()))
        got[tuple(v)] += 1
    assert got == want


def test_split_location_examples(spark):
    # Place names invented for the test.
    cases = {
        "青岚省云泽市中心区": ("青岚省", "云泽市中心区"),
        "青岚省": ("青岚省", ""),
        "澄阳市": ("澄阳", ""),
        "南屿白沙市青秀区": ("南屿白沙市", "青秀区"),
        "瓦兰特": ("瓦兰特", ""),
        "省省": ("省省", ""),
        "a省省b": ("a省", ""),
        "": ("", ""),
    }
    from pyspark.sql import functions as F
    from emporia.functions.text import split_location
    df = spark.createDataFrame([(k,) for k in cases], "location string")
    p, c = split_location(F.col("location"))
    got = {r.location: (r.p, r.c) for r in df.select("location", p.alias("p"), c.alias("c")).collect()}
    for k, v in cases.items():
        assert got[k] == v == brute.split_location(k), k


def test_normalize_times_examples(spark):
    from pyspark.sql import functions as F
    from emporia.functions.times import render_epoch_ms, render_log_time
    df = spark.createDataFrame(
        [("05/Sep/2026:12:27:50 +0200", 1576479746005), ("31/Feb/2010:13:27:50 +0200", 0)],
        "t string, ms bigint")
    out = df.select(
        render_log_time(F.col("t"), "UTC").alias("u"), render_log_time(F.col("t"), "Asia/Shanghai").alias("s"),
        render_epoch_ms(F.col("ms"), "UTC").alias("mu"), render_epoch_ms(F.col("ms"), "Asia/Shanghai").alias("ms_")
    ).collect()
    assert (out[0].u, out[0].s) == ("2026-09-05 10:27:50", "2026-09-05 18:27:50")
    assert (out[0].mu, out[0].ms_) == ("2019-12-16 07:02:26", "2019-12-16 15:02:26")
    assert out[1].u is None and out[1].s is None


def test_log_fields_may_hold_quotes_marks_and_dollars(spark):
    from emporia.operators.access_log import access_log_rows, parse_lines
    # Made-up lines with awkward fields.
    good = '"u" 10.0.0.1 l" [05/Sep/2026:14:03:11 +0800] "GET" /a"$1\\2" HTTP/1.1" 200 -" "" "x $2 \\n"'
    lines = [good, good.replace("+0800]", '+0800" x]'), good.replace("200", "20"), 'a" b" c" d', "", None, good + ' "" ""']
    df = spark.createDataFrame([(line, "f") for line in lines], "line STRING, log_file STRING")
    rows = parse_lines(df).collect()
    assert [r.kept for r in rows] == [True, False, False, False, False, False, True]
    assert [r.has_extras for r in rows] == [False] * 6 + [True]
    row = access_log_rows(parse_lines(df)).first()
    assert (row.uid, row.ip, row.requestMethod, row.requestUrl) == ('"u"', "10.0.0.1", 'GET"', '/a"$1\\2"')
    assert (row.responseBodyBytes, row.referer, row.userAgent) == ('-"', "", "x $2 \\n")
