"""Properties of the operators over generated small tables (values made up)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.history import scd2_apply
from strata.operators.merge import merge_upsert
from strata.operators.quality import Rule, split

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
NAMES = st.sampled_from(["a", "b", "c", None])
T0 = dt.datetime(2024, 1, 1)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-3, 3)), NAMES), max_size=12))
def test_split_accepts_plus_rejects_equals_input(spark, data):
    df = spark.createDataFrame(data, "v int, s string")
    good, bad = split(df, [Rule("v_missing", F.col("v").isNotNull()), Rule("v_not_positive", F.col("v") > 0),
                           Rule("s_not_a", F.col("s") == "a")])
    assert good.count() + bad.count() == len(data)


@SETTINGS
@given(st.dictionaries(st.integers(1, 30), NAMES, max_size=10), st.dictionaries(st.integers(1, 30), NAMES, max_size=10))
def test_upsert_is_idempotent_for_unique_keys(spark, target_rows, source_rows):
    target = spark.createDataFrame([(k, v, T0) for k, v in target_rows.items()], "id int, name string, merge_timestamp timestamp")
    source = spark.createDataFrame(list(source_rows.items()), "id int, name string")
    now = dt.datetime(2024, 2, 1)
    once = merge_upsert(target, source, ["id"], now)
    twice = merge_upsert(once, source, ["id"], now)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == len(set(target_rows) | set(source_rows))


@SETTINGS
@given(st.lists(st.dictionaries(st.integers(1, 5), NAMES, max_size=5), min_size=1, max_size=4))
def test_history_keeps_one_current_row_per_key(spark, snapshots):
    t = spark.createDataFrame([], "agent_id int, agent_name string, flag int, merge_timestamp timestamp")
    for i, snap in enumerate(snapshots):
        s = spark.createDataFrame(list(snap.items()), "agent_id int, agent_name string")
        t = scd2_apply(t, s, ["agent_id"], ["agent_name"], T0 + dt.timedelta(days=i))
    current = {r.agent_id: r.agent_name for r in t.filter("flag = 1").collect()}
    seen = set().union(*[set(s) for s in snapshots])
    assert set(current) == seen
    assert t.filter("flag = 1").count() == len(seen)
    last = {}
    for snap in snapshots:
        last.update(snap)
    assert current == last
