"""Silver tables and gold reports agree with plain-SQL statements of their rules."""

from __future__ import annotations

import pytest

from strata.jobs import duckdb_sql as Q
from strata.jobs import gold, silver
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (gold.gold_claim_analysis, Q.GOLD_CLAIM_ANALYSIS_SQL, False),
    (gold.gold_claims_by_type_status, Q.GOLD_CLAIMS_BY_TYPE_STATUS_SQL, False),
    (gold.gold_premium_by_type_month, Q.GOLD_PREMIUM_BY_TYPE_MONTH_SQL, False),
    (gold.gold_sales_by_type_month, Q.GOLD_SALES_BY_TYPE_MONTH_SQL, True),
    (gold.gold_types_with_unclaimed_policies, Q.GOLD_TYPES_WITH_UNCLAIMED_POLICIES_SQL, False),
    (silver.silver_claim_upsert, Q.SILVER_CLAIM_UPSERT_SQL, False),
    (silver.silver_policy_upsert, Q.SILVER_POLICY_UPSERT_SQL, False),
    (silver.silver_customer_upsert, Q.SILVER_CUSTOMER_UPSERT_SQL, False),
    (silver.silver_branch_upsert, Q.SILVER_BRANCH_UPSERT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, job, sql, ordered, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    actual = job(spark, data_dir).collect()
    expected = duck_rows(data_dir, sql)
    assert_same_rows(actual, expected, ordered=ordered)
