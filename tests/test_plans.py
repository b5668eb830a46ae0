"""Plans stay JVM-side and never fall back to pairwise joins."""

import pytest

from emporia import jobs
from emporia.plans.sql import available

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
STREAMING = {
    "click_log_stream", "cart_wide_stream", "review_incremental_load", "order_lines_stream",
    "dimension_sync_stream", "sales_per_minute_stream", "sync_dimensions", "bootstrap_dimensions",
    "changelog_to_warehouse", "order_timeout_stream",
}
BATCH_JOBS = sorted(
    set(available()) - STREAMING
    | {"approx_uv_by_day", "order_amount_quantiles", "access_log_details", "comments_json_feed"})


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_pairwise_operators(spark, sf_small, name, capsys):
    getattr(jobs, name)(spark, sf_small).explain(mode="formatted")
    plan = capsys.readouterr().out
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_are_pruned_and_filtered(spark, sf_small, capsys):
    jobs.order_line_inserts(spark, sf_small).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "PushedFilters: [IsNotNull(tableName), IsNotNull(eventType), EqualTo(tableName,order_goods)" in plan
    jobs.split_location(spark, sf_small).explain(mode="formatted")
    assert "ReadSchema: struct<location:string>" in capsys.readouterr().out


@pytest.mark.parametrize("name, most", [("order_lines_wide", 2), ("order_line_state", 3), ("goods_wide", 2), ("shop_geography", 1)])
def test_dimensions_share_one_read_of_the_change_log(spark, sf_small, name, most):
    df = getattr(jobs, name)(spark, sf_small)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    plan = plan[: plan.index("== Initial Plan ==")] if "== Initial Plan ==" in plan else plan
    reads = [line for line in plan.splitlines() if "FileScan" in line and "row_changes" in line]
    assert 1 <= len(reads) <= most
