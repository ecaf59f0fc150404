"""Analytical reports agree with plain-SQL statements of their definitions."""

from __future__ import annotations

import pytest

from strata.jobs import analytics as J
from strata.jobs import duckdb_sql as Q
from strata.jobs import gold
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (J.claim_settlement_lag, Q.CLAIM_SETTLEMENT_LAG_SQL),
    (J.claim_status_transitions, Q.CLAIM_STATUS_TRANSITIONS_SQL),
    (J.claim_reopen_rate, Q.CLAIM_REOPEN_RATE_SQL),
    (J.customer_claim_frequency, Q.CUSTOMER_CLAIM_FREQUENCY_SQL),
    (J.policy_exposure_by_month, Q.POLICY_EXPOSURE_BY_MONTH_SQL),
    (gold.gold_premium_by_agent_branch, Q.GOLD_PREMIUM_BY_AGENT_BRANCH_SQL),
    (gold.gold_sales_by_agent_branch, Q.GOLD_SALES_BY_AGENT_BRANCH_SQL),
    (J.agent_top_by_premium, Q.AGENT_TOP_BY_PREMIUM_SQL),
    (J.branch_rank_by_premium, Q.BRANCH_RANK_BY_PREMIUM_SQL),
    (J.top_policies_by_claims, Q.TOP_POLICIES_BY_CLAIMS_SQL),
    (J.claim_status_at_date, Q.CLAIM_STATUS_AT_DATE_SQL),
    (J.policy_customer_orphans, Q.POLICY_CUSTOMER_ORPHANS_SQL),
    (J.claim_policy_period_check, Q.CLAIM_POLICY_PERIOD_CHECK_SQL),
    (J.loss_ratio_by_type_year, Q.LOSS_RATIO_BY_TYPE_YEAR_SQL),
    (J.premium_by_country, Q.PREMIUM_BY_COUNTRY_SQL),
    (J.claim_latest_version, Q.CLAIM_LATEST_VERSION_SQL),
    (J.feed_exact_dedup, Q.FEED_EXACT_DEDUP_SQL),
    (J.claim_date_text, Q.CLAIM_DATE_TEXT_SQL),
    (J.table_row_counts, Q.TABLE_ROW_COUNTS_SQL),
    (J.quality_reject_report, Q.QUALITY_REJECT_REPORT_SQL),
    (J.claim_quarantine, Q.CLAIM_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(data_dir, sql))
