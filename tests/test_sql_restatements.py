"""Every job with a restating DuckDB statement returns the same rows as it."""

import pytest

from emporia import jobs
from emporia.plans.sql import available, restatement
from tests.compare import assert_same

STREAMING = {
    "click_log_stream", "cart_wide_stream", "review_incremental_load", "order_lines_stream",
    "dimension_sync_stream", "sales_per_minute_stream", "sync_dimensions", "bootstrap_dimensions",
    "order_timeout_stream",
}
BATCH = [n for n in available() if n not in STREAMING]


@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_sql_on_small_tables(spark, sf_small, name):
    assert_same(getattr(jobs, name)(spark, sf_small), restatement(name), sf_small)


@pytest.mark.parametrize("name", BATCH)
def test_batch_job_matches_sql_on_odd_tables(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), restatement(name), odd_dir)
