"""Edge cases of the general operators on small rows built by the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.history import scd2_apply
from strata.operators.latest import greatest_first, latest_per_key
from strata.operators.merge import Matched, NotMatched, merge, merge_aggregate, merge_upsert
from strata.operators.quality import Rule, delete_where, split
from strata.plans import bronze as B
from strata.session import new_workspace
from strata.sinks.tables import LayerTable

T0 = dt.datetime(2024, 11, 28, 12, 0, 0)
T1 = dt.datetime(2024, 11, 29, 12, 0, 0)
SCHEMA = "id bigint, name string, city string, merge_timestamp timestamp"


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def test_upsert_into_empty_target_inserts_all(spark):
    target = spark.createDataFrame([], SCHEMA)
    source = spark.createDataFrame([(1, "a", "x"), (None, "n", "y")], "id bigint, name string, city string")
    out = merge_upsert(target, source, ["id"], T0)
    assert rows(out, "id", "name", "merge_timestamp") == sorted([(1, "a", T0), (None, "n", T0)], key=str)


def test_upsert_with_empty_source_keeps_target(spark):
    target = spark.createDataFrame([(1, "a", "x", T0)], SCHEMA)
    source = spark.createDataFrame([], "id bigint, name string, city string")
    assert rows(merge_upsert(target, source, ["id"], T1), "id", "name", "city", "merge_timestamp") == [(1, "a", "x", T0)]


def test_source_null_overwrites_and_null_key_inserts(spark):
    target = spark.createDataFrame([(1, "a", "x", T0), (None, "k", "z", T0)], SCHEMA)
    source = spark.createDataFrame([(1, None, "x"), (None, "n", "y")], "id bigint, name string, city string")
    out = rows(merge_upsert(target, source, ["id"], T1), "id", "name", "city", "merge_timestamp")
    assert out == sorted([(1, None, "x", T1), (None, "k", "z", T0), (None, "n", "y", T1)], key=str)


def test_two_source_rows_for_a_matched_key_fail(spark):
    target = spark.createDataFrame([(1, "a", "x", T0)], SCHEMA)
    source = spark.createDataFrame([(1, "b", "x"), (1, "c", "x")], "id bigint, name string, city string")
    with pytest.raises(Exception, match="several source rows"):
        merge_upsert(target, source, ["id"], T1).collect()


def test_two_source_rows_for_an_unmatched_key_are_both_inserted(spark):
    target = spark.createDataFrame([(1, "a", "x", T0)], SCHEMA)
    source = spark.createDataFrame([(2, "b", "x"), (2, "c", "x")], "id bigint, name string, city string")
    assert merge_upsert(target, source, ["id"], T1).count() == 3


def test_partial_update_keeps_insert_stamp(spark):
    target = spark.createDataFrame([(1, "a", "x", T0)], SCHEMA)
    source = spark.createDataFrame([(1, "b", "y")], "id bigint, name string, city string")
    out = merge_upsert(target, source, ["id"], T1, update_cols=["name", "city"])
    assert rows(out, "id", "name", "city", "merge_timestamp") == [(1, "b", "y", T0)]


def test_first_true_clause_wins_and_delete(spark):
    target = spark.createDataFrame([(1, "a", "x", T0), (2, "b", "x", T0), (3, "c", "x", T0)], SCHEMA)
    source = spark.createDataFrame([(1, "a2", "x"), (2, "b", "x"), (4, "d", "x")], "id bigint, name string, city string")
    out = merge(
        target, source, ["id"],
        matched=[
            Matched(when=lambda s, t: s("name") != t("name"), assign=lambda s, t: {"name": s("name")}),
            Matched(delete=True),
        ],
        not_matched=[NotMatched(when=lambda s: s("id") > 3)],
    )
    assert rows(out, "id", "name") == [(1, "a2"), (3, "c"), (4, "d")]


def test_guard_skips_older_source(spark):
    target = spark.createDataFrame([(1, "new", "x", T1)], SCHEMA)
    source = spark.createDataFrame([(1, "old", "x", T0)], SCHEMA)
    out = merge_upsert(target, source, ["id"], T1, guard=lambda s, t: s("merge_timestamp") >= t("merge_timestamp"))
    assert rows(out, "name") == [("new",)]


def test_aggregate_upsert_keeps_vanished_groups(spark):
    target = spark.createDataFrame([("A", 1, T0), ("B", 2, T0), (None, 3, T0)], "k string, n bigint, updated_timestamp timestamp")
    report = spark.createDataFrame([("A", 10), (None, 30)], "k string, n bigint")
    out = rows(merge_aggregate(target, report, ["k"], T1), "k", "n", "updated_timestamp")
    assert out == sorted([("A", 10, T1), ("B", 2, T0), (None, 30, T1)], key=str)


HIST = "agent_id bigint, agent_name string, branch_id bigint, flag int, merge_timestamp timestamp"


def _snap(spark, data):
    return spark.createDataFrame(data, "agent_id bigint, agent_name string, branch_id bigint")


def test_scd2_a_b_a_gives_three_versions_one_current(spark):
    t = spark.createDataFrame([], HIST)
    for i, name in enumerate(["A", "B", "A"]):
        t = scd2_apply(t, _snap(spark, [(1, name, 10)]), ["agent_id"], ["agent_name", "branch_id"], T0 + dt.timedelta(days=i))
    got = rows(t, "agent_name", "flag", "merge_timestamp")
    assert got == sorted([("A", 0, T0 + dt.timedelta(days=1)), ("B", 0, T0 + dt.timedelta(days=2)),
                          ("A", 1, T0 + dt.timedelta(days=2))], key=str)


def test_scd2_reapplying_a_snapshot_changes_nothing(spark):
    t = spark.createDataFrame([], HIST)
    s = _snap(spark, [(1, "A", 10), (2, "B", 11)])
    once = scd2_apply(t, s, ["agent_id"], ["agent_name", "branch_id"], T0)
    twice = scd2_apply(once, s, ["agent_id"], ["agent_name", "branch_id"], T1)
    assert rows(once, *once.columns) == rows(twice, *twice.columns)


def test_scd2_null_and_branch_moves_open_versions(spark):
    t = spark.createDataFrame([], HIST)
    t = scd2_apply(t, _snap(spark, [(1, "A", 10), (2, "B", 11)]), ["agent_id"], ["agent_name", "branch_id"], T0)
    t = scd2_apply(t, _snap(spark, [(1, None, 10), (2, "B", 12)]), ["agent_id"], ["agent_name", "branch_id"], T1)
    current = rows(t.filter("flag = 1"), "agent_id", "agent_name", "branch_id")
    assert current == sorted([(1, None, 10), (2, "B", 12)], key=str)
    assert t.count() == 4
    assert t.groupBy("agent_id").agg(F.sum("flag").alias("c")).filter("c != 1").count() == 0


def test_delete_keeps_rows_with_unknown_condition(spark):
    df = spark.createDataFrame([("Pending",), ("pending",), (None,), ("Pending ",)], "s string")
    assert rows(delete_where(df, F.col("s") == "Pending"), "s") == sorted([("pending",), (None,), ("Pending ",)], key=str)


def test_split_keeps_every_row(spark):
    df = spark.createDataFrame([(1,), (None,), (-1,)], "v int")
    good, bad = split(df, [Rule("missing", F.col("v").isNotNull()), Rule("not_positive", F.col("v") > 0)])
    assert good.count() + bad.count() == 3
    assert rows(bad, "v", "reason") == sorted([(None, "missing"), (-1, "not_positive")], key=str)


def test_latest_per_key_breaks_ties_by_later_columns(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, None, "z"), (2, None, "x")], "k int, t int, v string")
    out = latest_per_key(df, ["k"], greatest_first("t", "v"))
    assert rows(out, "k", "t", "v") == [(1, 5, "b"), (2, None, "x")]


def test_append_with_new_column_reads_null_on_old_rows(spark):
    table = LayerTable(spark, new_workspace(spark, "t-append") + "/t")
    table.overwrite(spark.createDataFrame([(1,)], "a int"))
    table.append(spark.createDataFrame([(2, "x")], "a int, b string"))
    assert rows(table.read(merge_schema=True), "a", "b") == [(1, None), (2, "x")]


def test_overwrite_merging_schema_keeps_missing_column(spark):
    table = LayerTable(spark, new_workspace(spark, "t-merge-schema") + "/t")
    table.overwrite(spark.createDataFrame([(1, "x")], "a int, b string"))
    B.replace_table_merging_schema(table, spark.createDataFrame([(2,)], "a int"), None)
    out = table.read(merge_schema=True)
    assert set(out.columns) == {"a", "b"}
    assert rows(out, "a", "b") == [(2, None)]


def test_failed_rewrite_leaves_previous_state(spark):
    table = LayerTable(spark, new_workspace(spark, "t-fail") + "/t")
    table.overwrite(spark.createDataFrame([(1,), (2,)], "a int"))
    bad = table.read().withColumn("a", F.when(F.col("a") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("a")))
    with pytest.raises(Exception):
        table.overwrite(bad)
    assert rows(table.read(), "a") == [(1,), (2,)]


def test_acknowledge_flips_all_pending_and_keeps_rows(spark):
    table = LayerTable(spark, new_workspace(spark, "t-ack") + "/t")
    table.overwrite(spark.createDataFrame([(1, "False"), (2, "False"), (3, None), (4, "True")], "a int, Flag string"))
    B.acknowledge(table, "Flag")
    assert rows(table.read(), "a", "Flag") == sorted([(1, "True"), (2, "True"), (3, None), (4, "True")], key=str)
