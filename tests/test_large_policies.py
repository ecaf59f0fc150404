"""The claims of one very large policy are never sorted together in one task."""

from __future__ import annotations

import re

import pytest

from strata import schemas
from strata.plans import analytics, claim_changes, models, periods, silver


@pytest.fixture
def empty(spark):
    """Empty tables by name, with joins planned as for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    names = {"claim_feed": schemas.LANDING["claim"], "policy_feed": schemas.LANDING["policy"],
             "claims": schemas.SILVER["claim"], "policies": schemas.SILVER["policy"]}
    # Rows from an RDD, since plans over rows known to be absent are cut short.
    yield {n: spark.createDataFrame(spark.sparkContext.parallelize([], 2), s) for n, s in names.items()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [
    lambda t: silver.accept_claim_versions(t["claim_feed"], t["policy_feed"]),
    lambda t: silver.known(t["claim_feed"], t["policy_feed"], "policy_id", "known"),
    lambda t: claim_changes.known_versions(t["claim_feed"], t["policy_feed"]),
    lambda t: analytics.approx_distinct_claimants(t["claims"], t["policies"]),
    lambda t: analytics.claim_amount_quantiles(t["claims"], t["policies"]),
    lambda t: analytics.claim_policy_period_check(t["claims"], t["policies"]),
    lambda t: models.claim_features(t["claims"], t["policies"]),
    lambda t: periods.payouts_within_limit(t["claims"], t["policies"]),
], ids=["accepted", "known", "changes", "claimants", "quantiles", "period", "features", "payouts"])
def test_claims_meet_policies_unsorted(empty, report):
    text = plan(report(empty))
    assert "ShuffledHashJoin" in text
    assert not re.search(r"SortMergeJoin \[policy_id#\d+L\]", text)


def test_claims_meet_claim_frequencies_unsorted(empty):
    text = plan(models.fraud_scores(empty["claims"], empty["policies"]).select("claim_id", "signals"))
    assert "ShuffledHashJoin" in next(x for x in text.splitlines() if "Join" in x)


def test_newest_versions_are_sorted_after_they_are_dealt_out(empty):
    latest = plan(silver.latest_claim(silver.accept_claim_versions(empty["claim_feed"], empty["policy_feed"])))
    assert latest.count("Sort [") == 1


def test_transitions_sort_versions_once(empty):
    text = plan(analytics.status_transitions(silver.accept_claim_versions(empty["claim_feed"], empty["policy_feed"])))
    assert text.count("Sort [") == 1
