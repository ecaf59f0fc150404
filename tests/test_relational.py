"""Projection, join, aggregate and view helpers on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators import relational as R


def test_conform_casts_and_drops_extra_columns(spark):
    df = spark.createDataFrame([("12", "x", "extra"), ("bad", "y", "e")], "a string, b string, c string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType()), T.StructField("d", T.DateType())])
    out = R.conform(df, schema)
    assert out.columns == ["a", "b", "d"]
    assert sorted(out.collect(), key=str) == sorted([(12, "x", None), (None, "y", None)], key=str)


def test_null_fill_and_regexp(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",)], "e string")
    filled = R.null_fill(df, {"e": "d@x"})
    out = R.regexp_replace_all(filled, "e", "^$", "d@x")
    assert sorted(r.e for r in out.collect()) == sorted(["d@x", "d@x", " "])


def test_audit_stamp_date_only(spark):
    now = dt.datetime(2024, 11, 28, 12, 0)
    out = R.audit_stamp(spark.range(1), "ts", now, date_only=True).first()
    assert out.ts == dt.datetime(2024, 11, 28)


def test_parent_exists_does_not_multiply(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    parent = spark.createDataFrame([(1,), (1,), (3,)], "k int")
    assert sorted(R.parent_exists(child, parent, "k").collect()) == [(1, "a")]
    assert sorted(R.without_match(child, parent, ["k"]).collect(), key=str) == sorted([(2, "b"), (None, "c")], key=str)


def test_group_measures_with_expression_and_having(spark):
    df = spark.createDataFrame([("A", dt.date(2024, 1, 5), 1), ("A", dt.date(2023, 1, 9), 2), (None, dt.date(2024, 2, 1), 5)],
                               "t string, d date, n int")
    out = R.group_measures(df, ["t", F.month("d").alias("m")], {"n": F.sum("n")}, having=F.col("t").isNotNull())
    assert sorted(out.collect()) == [("A", 1, 3)]


def test_sort_nulls_first_and_views(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "v int")
    assert [r.v for r in R.sort_nulls_first(df, ["v"]).collect()] == [None, 1, 2]
    R.temp_view(df, "small_values")
    out = R.sql_with(spark, {"big": "SELECT v FROM small_values WHERE v > 1"}, "SELECT count(*) AS n FROM big")
    assert out.first().n == 1


def test_insert_values_parses_dates_and_fails_on_bad_text(spark):
    target = spark.createDataFrame([], "id bigint, name string, created timestamp, load_date date")
    rows = [(1, "Test1", "2021-12-05")]
    out = R.insert_values(spark, target, rows, "id bigint, name string, d string",
                          {"created": F.to_date("d", "yyyy-MM-dd").cast("timestamp")})
    assert out.first().created == dt.datetime(2021, 12, 5)
    bad = R.insert_values(spark, target, [(2, "Test2", "2021-13-45")], "id bigint, name string, d string",
                          {"created": F.to_date("d", "yyyy-MM-dd").cast("timestamp")})
    with pytest.raises(Exception):
        bad.collect()
