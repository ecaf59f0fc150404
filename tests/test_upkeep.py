"""Laws of earned premium, held claims, erased customers and the claim view."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.jobs import standing
from strata.jobs.common import NOW, Workspace, feeds
from strata.jobs.upkeep import hold_and_retry_claims
from strata.plans import gold as G
from strata.plans import medallion as M
from strata.plans.erasure import PERSONAL, erase_customers, retention_limit
from strata.plans.periods import claim_reserves, premium_earned_by_month
from tests.helpers import assert_same_rows


def test_a_year_of_cover_earns_its_premium(spark):
    start = dt.datetime(2023, 7, 15, 6, 30)
    rows = [(str(days), start, start + dt.timedelta(days=days), 1000) for days in (1, 365, 730)]
    earned = premium_earned_by_month(spark.createDataFrame(rows, "policy_type string, start_date timestamp, end_date timestamp, premium int"))
    total = {r.policy_type: r.total for r in earned.groupBy("policy_type").agg(F.sum("earned_premium").alias("total")).collect()}
    assert total == pytest.approx({"1": 1000 / 365, "365": 1000, "730": 2000})


def test_reserves_of_a_small_triangle(spark):
    # Quarter 0 grew 100 -> 150 -> 180, quarter 1 grew 100 -> 170; the type "none" never cost anything.
    cells = [("a", 0, 0, 100.0), ("a", 0, 1, 150.0), ("a", 0, 2, 180.0), ("a", 1, 0, 100.0), ("a", 1, 1, 170.0), ("a", 2, 0, 50.0),
             ("none", 1, 0, 0.0), ("none", 1, 1, 0.0)]
    found = claim_reserves(spark.createDataFrame(cells, "policy_type string, accident int, age int, amount double"), 2).collect()
    ultimate = {(r.policy_type, r.accident_quarter): r.ultimate for r in found}
    assert ultimate == pytest.approx({("a", "0000-Q1"): 180, ("a", "0000-Q2"): 170 * 1.2, ("a", "0000-Q3"): 50 * 1.6 * 1.2, ("none", "0000-Q2"): 0})


def test_held_claims_do_not_depend_on_batches(spark):
    d = [dt.date(2024, 1, n) for n in range(1, 6)]
    at = [dt.datetime(2024, 1, n) for n in range(1, 6)]
    claims = spark.createDataFrame([
        (1, 10, at[0], 5, "Pending", at[0], d[0]), (1, 10, at[0], 5, "Pending", at[0], d[0]),  # held twice, as delivered twice
        (1, 10, at[0], 9, "Approved", at[3], d[3]), (2, 11, at[0], 5, "Pending", at[1], d[1]), (3, 12, at[0], 5, "Pending", at[1], d[1]),
        (4, 10, at[0], -5, "Pending", at[1], d[1]),
    ], schemas.LANDING["claim"])
    policies = spark.createDataFrame([(10, d[2]), (10, d[4]), (11, d[1])], "policy_id long, load_date date")
    outcomes = []
    for ends in (d, d[4:], [d[1], d[4]]):
        quarantine, released, silver = hold_and_retry_claims(Workspace(spark, "retry-test"), claims, policies, ends)
        assert [r.claim_id for r in quarantine.read().collect()] == [3]
        assert [(r.claim_id, r.released_on) for r in released.read().collect()] == [(1, d[2])] * 2
        outcomes.append(sorted(tuple(r) for r in silver.read().select("claim_id", "claim_amount", "claim_status").collect()))
    assert outcomes == [[(1, 9.0, "Approved"), (2, 5.0, "Pending")]] * 3


def test_erasing_again_changes_nothing(spark):
    ws, old, new = Workspace(spark, "erasure-test"), dt.datetime(2015, 1, 1), dt.datetime(2022, 1, 1)
    people = [(i, "A", "B", "a@b", "1", "X", "Y", registered, dt.datetime(1990, 1, 1), "Male", old, None) for i, registered in enumerate([old, old, old, new])]
    silver, raw = ws.silver("customer"), ws.table("bronze/customer")
    silver.overwrite(spark.createDataFrame(people, schemas.SILVER["customer"]))
    raw.overwrite(spark.createDataFrame([(f" {i} ", *"ABCDE") for i in range(4)] + [("x", *"ABCDE"), (None, *"ABCDE")], ["customer_id", *PERSONAL]))
    policies = spark.createDataFrame([(1, new), (2, None), (0, old), (None, None)], "customer_id long, end_date timestamp")
    states = []
    for _ in range(2):
        out = erase_customers(silver, [raw], policies, retention_limit(dt.date(2024, 2, 29), 5))
        assert {r.customer_id: (r.erased, r.email) for r in out.collect()} == {0: (True, None), 1: (False, "a@b"), 2: (False, "a@b"), 3: (False, "a@b")}
        states.append(raw.read().collect())
    assert_same_rows(*states)
    assert sum(r.first_name is None for r in states[0]) == 1


def test_claim_view_is_read_by_name(spark, odd):
    view = standing.claim_detail_view(spark, odd)
    f = feeds(spark, odd)
    assert [t for _, t in view.dtypes] == ["bigint", "date", "double", "string", "timestamp", "bigint", "string", "int", "bigint", "string", "string",
                                           "bigint", "string", "bigint", "string", "string"]
    claims, policies, agents = M.silver_claims(f, NOW), M.silver_policies(f, NOW), M.silver_agent_history(f)
    assert view.count() == claims.count()
    counted = view.filter("policy_type is not null").groupBy("policy_type").count()
    assert_same_rows(counted.collect(), G.claim_analysis(claims, policies, NOW).select("policy_type", "total_claims").collect())
    credited = G.policies_with_agent(policies, f.policy_agent, agents).select("policy_id", "agent_id", "branch_id")
    seen = view.filter("agent_id is not null").select("policy_id", "agent_id", "branch_id").distinct()
    assert_same_rows(seen.collect(), credited.join(claims, "policy_id", "left_semi").collect())
