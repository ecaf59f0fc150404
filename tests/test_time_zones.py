"""Reports by day, month or year use days of UTC, whatever the session's time zone."""

from __future__ import annotations

import pytest

from strata.jobs import analytics, gold, streams
from strata.jobs import duckdb_sql as Q
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (gold.gold_sales_by_type_month, Q.GOLD_SALES_BY_TYPE_MONTH_SQL),
    (analytics.loss_ratio_by_type_year, Q.LOSS_RATIO_BY_TYPE_YEAR_SQL),
    (analytics.policy_exposure_by_month, Q.POLICY_EXPOSURE_BY_MONTH_SQL),
    (analytics.claim_policy_period_check, Q.CLAIM_POLICY_PERIOD_CHECK_SQL),
    (streams.claim_stream_monthly_counts, Q.CLAIM_STREAM_MONTHLY_COUNTS_SQL),
    (streams.claim_stream_late_rows, Q.CLAIM_STREAM_LATE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_days_are_those_of_utc(spark, odd, job, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = job(spark, odd).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(rows, duck_rows(odd, sql))
