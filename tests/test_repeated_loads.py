"""Loads that run again, values at the edges, and columns that appear later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from strata.functions.columns import positive_decimal_text
from strata.operators.graph import connected_components
from strata.operators.history import scd2_apply
from strata.plans import models
from strata.plans import silver as S
from strata.plans.bronze import acknowledge, tag_pending
from strata.schemas import POLICY_LANDING, SILVER_POLICY
from strata.sinks.tables import LayerTable

T = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
HISTORY = "agent_id long, name string, flag int, merge_timestamp timestamp"


def test_an_earlier_snapshot_changes_nothing_when_applied_again(spark):
    table = spark.createDataFrame([], HISTORY)
    snaps = [spark.createDataFrame([(1, name)], "agent_id long, name string") for name in "ABC"]
    for snap, now in zip(snaps, T):
        table = scd2_apply(table, snap, ["agent_id"], ["name"], now)
    before = sorted(map(tuple, table.collect()))
    assert len(before) == 3
    for snap, now in zip(snaps, T):
        table = scd2_apply(table, snap, ["agent_id"], ["name"], now)
    assert sorted(map(tuple, table.collect())) == before


def test_positive_decimals_have_no_limits(spark):
    texts = {"1" + "0" * 30: True, "0.0000000001": True, " 5.50 ": True, "0": False, "0.00": False, "-5": False, "n/a": False, "": False, "1e3": True}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("ok", positive_decimal_text("t")).collect()
    assert {r.t: r.ok for r in rows} == texts


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(310).select(((F.col("id") * 7) % 311).alias("src"), (((F.col("id") + 1) * 7) % 311).alias("dst"))
    found = connected_components(spark.range(311).withColumnRenamed("id", "node"), edges)
    assert [r.component for r in found.select("component").distinct().collect()] == [0]


def test_days_are_acknowledged_without_dealing_rows_out_again(spark, tmp_path, monkeypatch):
    table = LayerTable(spark, f"{tmp_path}/table", partition_by=["load_date"])
    drops = spark.range(6).select("id", F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 3).cast("int")).alias("load_date"))
    table.replace_partitions(tag_pending(drops, "flag"))
    monkeypatch.setattr(DataFrame, "repartitionByRange", None)
    acknowledge(table, "flag")
    wanted = sorted((r.id, r.load_date, "True") for r in drops.collect())
    assert sorted(map(tuple, table.read().select("id", "load_date", "flag").collect())) == wanted


def test_batches_may_split_a_day(spark):
    day, start, end = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2025, 1, 2)
    customers = spark.createDataFrame([(7,)], "customer_id long")
    table = spark.createDataFrame([], SILVER_POLICY)
    for premium in (9, 3):
        batch = spark.createDataFrame([(1, "Auto", 7, start, end, premium, "100", day)], POLICY_LANDING)
        table = S.upsert_policy(table, batch, customers, T[0])
    assert [r.premium for r in table.collect()] == [9]


def test_fraud_score_of_hand_made_claims(spark):
    start, end = dt.datetime(2024, 1, 1), dt.datetime(2024, 12, 31)
    policies = spark.createDataFrame(
        [(i, "Auto", 100, start, end, "10000") for i in range(1, 6)],
        "policy_id long, policy_type string, premium int, start_date timestamp, end_date timestamp, coverage_amount string")
    loss, told = dt.date(2024, 6, 1), dt.datetime(2024, 6, 2)
    # Policy 1 has six claims and the others one each: a mean of two for each policy.
    claims = [(i, 1, loss, 50, "Approved", told) for i in range(6)] + [
        (10, 2, loss, 50, "Approved", told), (11, 3, loss, 5000, "Approved", told),
        (12, 4, dt.date(2024, 1, 5), 50, "Approved", dt.datetime(2024, 6, 1)), (13, 5, dt.date(2025, 6, 1), 50, "Approved", dt.datetime(2025, 6, 2))]
    claims = spark.createDataFrame(claims, "claim_id long, policy_id long, date_of_claim date, claim_amount long, claim_status string, LastUpdatedTimeStamp timestamp")
    found = {r.claim_id: (r.fraud_score, r.signals) for r in models.fraud_scores(claims, policies).collect()}
    assert found[0] == (0.1, ["frequent_claimant"])
    assert found[10] == (0.0, [])
    assert found[11] == (0.5, ["large_vs_cover", "large_vs_premium"])
    assert found[12] == (0.2, ["early_in_cover", "late_report"])
    assert found[13] == (0.2, ["outside_cover"])
