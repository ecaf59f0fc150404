"""Newest row per key.

Rows are dealt out by key first and ranked after that. Otherwise the rows would
be sorted by key once more before the shuffle, in tasks as large as the input's
partitions, which may be uneven (after a join on another key) or very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_first(*cols: str | Column) -> list[Column]:
    """Sort keys meaning "greatest wins, NULLs lowest" for each column."""
    return [(F.col(c) if isinstance(c, str) else c).desc_nulls_last() for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], deal_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first row in ``order`` (give a total order).

    ``deal_by`` names those of the keys that a next step groups by, which then
    finds its rows together.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.repartition(*(deal_by or keys)).withColumn("_rank_in_key", F.row_number().over(w)).filter(F.col("_rank_in_key") == 1).drop("_rank_in_key")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows (NULL equals NULL); partial aggregation collapses copies map-side."""
    return df.dropDuplicates()


def first_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """First ``n`` rows in a fixed order (a distributed top-n, merged on one task)."""
    return df.orderBy(*order).limit(n)
