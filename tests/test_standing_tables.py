"""Named tables that a later session finds, merged by partition."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from strata import schemas
from strata.jobs.common import feeds
from strata.jobs.standing import named_tables_next_load
from strata.plans import gold as G
from strata.plans import silver as S
from strata.plans.standing import acknowledge, load_batch, standing_tables
from strata.session import new_workspace
from tests.conftest import data_root
from tests.helpers import assert_same_rows

EARLY, LATE = dt.date(2024, 1, 10), dt.date(2024, 2, 10)
STAMP = dt.datetime(2024, 1, 9)


def customer(i, day=EARLY, **changed):
    row = dict(customer_id=str(i), first_name="A", last_name="B", email="a@b", phone="1", country="X", city="Y",
               registration_date="2020-01-01", date_of_birth="1990-01-01", gender="Male", load_date=day)
    return row | changed


def policy(i, day=EARLY, **changed):
    row = dict(policy_id=i, policy_type="Auto", customer_id=1, start_date=dt.datetime(2023, 1, 1), end_date=dt.datetime(2025, 1, 1),
               premium=100, coverage_amount="1000", load_date=day)
    return row | changed


def claim(i, day=EARLY, **changed):
    row = dict(claim_id=i, policy_id=10, date_of_claim=STAMP, claim_amount=50, claim_status="Pending", LastUpdatedTimeStamp=STAMP, load_date=day)
    return row | changed


def drops(spark, **rows):
    return {e: spark.createDataFrame([tuple(r[c] for c in schemas.LANDING[e].names) for r in rows.get(e, [])], schemas.LANDING[e])
            for e in ("customer", "policy", "claim")}


@pytest.fixture
def place(spark):
    """A database name and a folder."""
    return f"standing_{uuid.uuid4().hex[:8]}", new_workspace(spark, "standing-test")


def files(tables, table):
    """File names with each partition's number."""
    rows = tables.spark.table(tables.name(table)).select("key_range", F.input_file_name()).distinct().collect()
    return {(n, f) for n, f in rows}


def test_later_session_merges_into_what_it_finds(spark, place):
    first = standing_tables(spark, *place, keys_per_partition=100)
    load_batch(first, drops(spark, customer=[customer(1), customer("x9")], policy=[policy(10)],
                            claim=[claim(1), claim(150), claim(250), claim(300, policy_id=99), claim(None)]), EARLY)
    before = files(first, "silver_claim")
    assert {n for n, _ in before} == {0, 1, 2}

    # A catalog that knows nothing of the tables: only their files are left.
    for table in first.specs:
        spark.sql(f"DROP TABLE {first.name(table)}")
    second = standing_tables(spark.newSession(), *place, keys_per_partition=100)
    newer = dt.datetime(2024, 2, 9)
    touched = load_batch(second, drops(second.spark, policy=[policy(99, LATE)], claim=[
        claim(1, LATE, claim_status="Approved", LastUpdatedTimeStamp=newer),
        claim(2, LATE, policy_id=99, claim_amount=70), claim(1, LATE, LastUpdatedTimeStamp=dt.datetime(2023, 1, 1), claim_amount=9)]), LATE)
    assert touched == {"customer": [], "policy": [0], "claim": [0]}
    after = files(second, "silver_claim")
    assert {x for x in after if x[0]} == {x for x in before if x[0]}, "untouched partitions keep their files"
    assert {x for x in after if not x[0]}.isdisjoint(before)

    states = {r.claim_id: (r.claim_status, r.claim_amount, r.merge_timestamp.day) for r in second.read("silver_claim").collect()}
    assert states == {1: ("Approved", 50, 10), 2: ("Pending", 70, 10), 150: ("Pending", 50, 10), 250: ("Pending", 50, 10)}
    bronze = second.read("bronze_claim").collect()
    assert len(bronze) == 8 and {r.Merge_Flag for r in bronze} == {"True"}
    gold = {r.claim_status: (r.total_claim, r.total_claim_amount, r.updated_timestamp.date()) for r in second.read("gold_claims_by_type_status").collect()}
    assert gold == {"Approved": (1, 50.0, LATE), "Pending": (3, 170.0, LATE)}


def test_loading_a_batch_again_changes_nothing(spark, place):
    tables = standing_tables(spark, *place)
    batch = drops(spark, customer=[customer(1)], policy=[policy(10)], claim=[claim(1), claim(1), claim(2)])
    load_batch(tables, batch, EARLY)
    names = ["bronze_claim", "silver_claim", "silver_policy", "gold_claims_by_type_status"]
    once = [sorted(map(str, tables.read(n).collect())) for n in names]
    load_batch(tables, batch, EARLY)
    assert [sorted(map(str, tables.read(n).collect())) for n in names] == once


def test_next_session_finishes_a_stopped_copy(spark, place, monkeypatch):
    tables = standing_tables(spark, *place)
    load_batch(tables, drops(spark, customer=[customer(1)], policy=[policy(10)], claim=[claim(1)]), EARLY)

    def stop(table, staged):
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables, "_copy", stop)
    changed = tables.read("silver_claim").withColumn("claim_status", F.lit("Rejected"))
    with pytest.raises(RuntimeError):
        tables.replace("silver_claim", changed)
    assert tables.read("silver_claim").first().claim_status == "Pending"
    again = standing_tables(spark.newSession(), *place)
    assert [r.claim_status for r in again.read("silver_claim").collect()] == ["Rejected"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_loads_equal_two_merges_in_memory(spark, folder):
    cut, data_dir = dt.date(2023, 12, 31), f"{data_root()}/{folder}"
    f = feeds(spark, data_dir)
    state = {e: spark.createDataFrame([], schemas.SILVER[e]) for e in ("customer", "policy", "claim")}
    gold = spark.createDataFrame([], schemas.GOLD["claims_by_type_status"])
    last = max(x.agg(F.max("load_date")).first()[0] for x in (f.customer, f.policy, f.claim))
    for now, rule in ((cut, F.col("load_date") <= F.lit(cut)), (last, F.col("load_date") > F.lit(cut))):
        state["customer"] = S.upsert_customer(state["customer"], f.customer.filter(rule), now).persist()
        state["policy"] = S.upsert_policy(state["policy"], f.policy.filter(rule), state["customer"], now).persist()
        known = f.policy.filter(F.col("load_date") <= F.lit(now))
        state["claim"] = S.upsert_claim(state["claim"], f.claim.filter(rule), known, now).persist()
        gold = G.store(gold, G.claims_by_type_status(state["claim"], state["policy"], now), ["policy_type", "claim_status"], now)
    assert_same_rows(named_tables_next_load(spark, data_dir, cut).collect(), gold.collect())


def test_batches_are_landed_and_acknowledged_unshuffled(spark, place, monkeypatch):
    tables = standing_tables(spark, *place)
    monkeypatch.setattr(DataFrame, "repartitionByRange", None)
    rows = drops(spark, claim=[claim(1), claim(2)])["claim"].selectExpr("*", "'False' as Merge_Flag", "load_date as batch_day")
    for _ in range(2):
        tables.land("bronze_claim", rows)
    acknowledge(tables, "claim")
    assert sorted((r.claim_id, r.Merge_Flag) for r in tables.read("bronze_claim").collect()) == [(1, "True"), (2, "True")]
