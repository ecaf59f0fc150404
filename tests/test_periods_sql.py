"""Reports over time, overdue alerts, held claims and erased customers agree with plain-SQL statements of their definitions."""

from __future__ import annotations

import pytest

from strata.jobs import period_sql as Q
from strata.jobs import periods, streams, upkeep
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (periods.premium_earned_by_month, Q.PREMIUM_EARNED_BY_MONTH_SQL),
    (periods.claim_backlog_by_day, Q.CLAIM_BACKLOG_BY_DAY_SQL),
    (periods.claim_reserve_estimate, Q.CLAIM_RESERVE_ESTIMATE_SQL),
    (periods.claim_payouts_within_limit, Q.CLAIM_PAYOUTS_WITHIN_LIMIT_SQL),
    (periods.customer_cover_periods, Q.CUSTOMER_COVER_PERIODS_SQL),
    (periods.claim_change_feed, Q.CLAIM_CHANGE_FEED_SQL),
    (streams.claim_stream_overdue_alerts, Q.CLAIM_STREAM_OVERDUE_ALERTS_SQL),
    (upkeep.claim_quarantine_retry, Q.CLAIM_QUARANTINE_RETRY_SQL),
    (upkeep.customer_data_erasure, Q.CUSTOMER_DATA_ERASURE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(data_dir, sql), digits=4)
