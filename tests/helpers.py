"""Comparing Spark results with DuckDB statements over the same feeds."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEED_TABLES = ("branch_feed", "agent_feed", "customer_feed", "policy_feed", "policy_agent_feed", "claim_feed")


def duck_connect(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck_connect(data_dir)
    try:
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(v, digits: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    return v


def normalise(rows, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def assert_same_rows(actual, expected, ordered: bool = False, digits: int = 6) -> None:
    a = normalise([tuple(r) for r in actual], digits)
    e = normalise(expected, digits)
    if not ordered:
        a = sorted(a, key=_key)
        e = sorted(e, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i}: {x} != {y}"
