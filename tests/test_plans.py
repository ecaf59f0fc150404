"""Plan checks: no Python UDFs or Cartesian products, filters reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata.jobs import analytics, gold
from strata.jobs.common import NOW
from strata.plans import gold as G
from strata.plans import medallion as M
from strata.sources.feeds import Feeds
from tests.conftest import data_root


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    gold.gold_sales_by_type_month,
    gold.gold_types_with_unclaimed_policies,
    analytics.claim_settlement_lag,
    analytics.customer_claim_frequency,
    analytics.policy_exposure_by_month,
    analytics.loss_ratio_by_type_year,
    analytics.premium_by_country,
    analytics.quality_reject_report,
])
def test_no_python_or_cartesian(spark, job):
    plan = _plan(job(spark, f"{data_root()}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_filters_and_pruning_reach_the_claim_scan(spark):
    f = Feeds(spark, f"{data_root()}/sf0.001")
    report = G.claim_analysis(M.silver_claims(f, NOW), M.silver_policies(f, NOW), NOW)
    plan = _plan(report)
    assert "IsNotNull(LastUpdatedTimeStamp)" in plan
    assert "GreaterThan(claim_amount,0)" in plan
    # The customer side of the policy check reads only what its rules need.
    assert "ReadSchema: struct<customer_id:string,first_name" in plan
    assert "ReadSchema: struct<policy_id:bigint>" in plan
