"""Daily gold reports and agent history do not depend on how days are dealt into ranges, nor on stops."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from strata import schemas
from strata.jobs.common import Workspace
from strata.plans.daily import MedallionTables, _acknowledge_days, _as_of, run_days
from strata.sinks.tables import LayerTable

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 4, 7)]


class Drops:
    """Feeds made of a few rows: a claim is decided, a policy changes its price and agent, an agent moves."""

    def __init__(self, spark):
        at = {n: dt.datetime(2024, 1, n) for n in range(1, 9)}
        long = dt.datetime(2025, 1, 1)
        one, two, four, seven = DAYS
        rows = {
            "branch": [(1, "x", "y", one), (2, "x", "z", one)],
            "agent": [(5, "A", None, "0123456789", 1, at[1], one), (6, "B", "b@b", "0123456789", 1, at[1], one),
                      (5, "A", None, "0123456789", 2, at[1], four)],
            "customer": [("1", "a", "b", "e", "p", "c", "d", "2020-01-01", "1990-01-01", "Male", one)],
            "policy": [(10, "Auto", 1, at[1], long, 100, "5", one), (11, "Home", 1, at[1], long, 30, "5", two), (10, "Auto", 1, at[1], long, 120, "5", seven)],
            "policy_agent": [(10, 5, None), (11, 5, dt.datetime(2024, 1, 3, 12)), (11, 6, dt.datetime(2024, 1, 5, 23, 59)), (10, 6, dt.datetime(2024, 2, 1))],
            "claim": [(1, 10, at[1], 50, "Pending", at[1], one), (1, 10, at[1], 60, "Approved", at[2], two), (1, 10, at[1], 9, "Pending", at[1], four),
                      (2, 11, at[2], 70, "Rejected", at[4], four), (2, 10, at[2], 80, "Rejected", at[5], seven), (3, 12, at[2], 5, "Pending", at[2], two)],
        }
        for name, values in rows.items():
            setattr(self, name, spark.createDataFrame(values, schemas.LANDING[name]))


def state(tables):
    read = {f"gold {n}": t for n, t in tables.gold.items()} | {f"silver {n}": t for n, t in tables.silver.items()}
    return {n: sorted(str(tuple(r)) for r in t.read().collect()) for n, t in read.items()}


@pytest.fixture(scope="module")
def day_by_day(spark):
    tables = MedallionTables(spark, Workspace(spark, "one-day-ranges").root)
    run_days(tables, Drops(spark), DAYS, days_per_range=1)
    return state(tables), tables


def test_daily_reports_keep_each_groups_last_day(day_by_day):
    tables = day_by_day[1]
    claims = {(r.policy_type, r.claim_status): (r.total_claim, r.total_claim_amount, r.updated_timestamp.day) for r in tables.gold["claims_by_type_status"].read().collect()}
    assert claims == {("Auto", "Pending"): (1, 50.0, 1), ("Auto", "Approved"): (1, 60.0, 7), ("Home", "Rejected"): (1, 70.0, 4), ("Auto", "Rejected"): (1, 80.0, 7)}
    sales = {(r.branch_id, r.agent_id): (r.total_premium, r.total_sales, r.updated_timestamp.day) for r in tables.gold["sales_by_agent"].read().collect()}
    assert sales == {(1, 5): (100, 1, 2), (2, 5): (120, 1, 7), (1, 6): (30, 1, 7)}


@pytest.mark.parametrize("size", [2, 4])
def test_range_size_changes_nothing(spark, day_by_day, size):
    tables = MedallionTables(spark, Workspace(spark, "larger-ranges").root)
    run_days(tables, Drops(spark), DAYS, days_per_range=size)
    assert state(tables) == day_by_day[0]


@pytest.mark.parametrize("write", [3, 9, 14])
def test_stop_behind_a_write_changes_nothing(spark, day_by_day, monkeypatch, write):
    """The second range stops behind one of its table writes; a new run goes on from there."""
    root = Workspace(spark, "stopped").root
    run_days(MedallionTables(spark, root), Drops(spark), DAYS[:2], days_per_range=2)
    done, overwrite = [], LayerTable.overwrite

    def stopping(table, *args, **options):
        path = overwrite(table, *args, **options)
        done.append(path)
        if len(done) == write:
            raise RuntimeError("stopped")
        return path

    with monkeypatch.context() as patch:
        patch.setattr(LayerTable, "overwrite", stopping)
        with pytest.raises(RuntimeError):
            run_days(MedallionTables(spark, root), Drops(spark), DAYS, days_per_range=2)
    again = MedallionTables(spark, root)
    run_days(again, Drops(spark), DAYS, days_per_range=2)
    assert state(again) == day_by_day[0]


def test_children_are_not_shuffled_by_parent(spark):
    """Of the children, only the few that come before their parent are looked up."""
    one, two, four, _ = DAYS
    children = spark.createDataFrame([(1, one), (1, two), (2, four), (3, four), (None, four)], "policy_id bigint, load_date date")
    parents = spark.createDataFrame([(1, two), (2, two)], "policy_id bigint, first date")
    known = _as_of(children, parents, "policy_id", "first", LayerTable(spark, f"{Workspace(spark, 'early').root}/early"))
    assert sorted(map(tuple, known.collect())) == [(1, two), (2, four)]
    assert "hashpartitioning" not in known._jdf.queryExecution().executedPlan().toString()


def test_acknowledging_does_not_deal_rows_out_again(spark, monkeypatch):
    tables = MedallionTables(spark, Workspace(spark, "acknowledged").root)
    tables.bronze["branch"].replace_partitions(Drops(spark).branch.selectExpr("*", "'False' as Flag"))
    monkeypatch.setattr(DataFrame, "repartitionByRange", None)
    _acknowledge_days(tables, "branch", DAYS[0], DAYS[-1])
    assert sorted((r.branch_id, r.Flag) for r in tables.bronze["branch"].read().collect()) == [(1, "True"), (2, "True")]
