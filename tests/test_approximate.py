"""Approximate reports stay within their stated error of the exact answers."""

from pyspark.sql import functions as F

from emporia import jobs


def test_daily_distinct_visitors_within_three_percent(spark, sf_mid):
    est = {r.day: r.uv_estimate for r in jobs.approx_uv_by_day(spark, sf_mid).collect()}
    clicks = jobs.click_log_wide(spark, sf_mid)
    exact = {r.day: r.n for r in clicks.groupBy(F.to_date(F.substring("requestDateTime", 1, 10)).alias("day"))
             .agg(F.count_distinct("ip").alias("n")).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.03 * n, (day, est[day], n)


def test_amount_quantiles_within_one_percent_of_rank(spark, sf_mid):
    feed = jobs.orders_feed(spark, sf_mid).dropDuplicates(["seq"])
    values = {}
    for r in feed.select("orderSrc", "realTotalMoney").collect():
        values.setdefault(r.orderSrc, []).append(r.realTotalMoney)
    for r in jobs.order_amount_quantiles(spark, sf_mid).collect():
        group = sorted(values[r.orderSrc])
        assert r.n == len(group)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in group
            share = sum(1 for x in group if x <= v) / len(group)
            assert q - 0.01 <= share <= q + 0.01, (r.orderSrc, q, share)


def test_heavy_hitters_respect_the_share_bounds(spark, sf_mid):
    parsed = jobs.access_log_table(spark, sf_mid)
    n = parsed.count()
    exact = {r.ip: r.c for r in parsed.groupBy("ip").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.ip: (r.hits, r.share) for r in jobs.heavy_hitter_ips(spark, sf_mid).collect()}
    for ip, c in exact.items():
        if c >= 0.01 * n:
            assert ip in got
        if c < 0.009 * n:
            assert ip not in got
    for ip, (hits, share) in got.items():
        assert abs(hits - exact[ip]) <= 0.001 * n and abs(share - hits / n) < 1e-12
