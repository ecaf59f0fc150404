"""Row rules: named predicates, first-failed-rule reasons and accepted/rejected splits.

A rule passes only when its predicate is true; a NULL predicate fails. That
keeps ``accepted + rejected == input`` even for rows whose tests cannot be
evaluated, which ``filter(p)`` / ``filter(~p)`` would both drop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import positive_decimal_text


@dataclass(frozen=True)
class Rule:
    """A named row rule; ``passes`` is true for rows that satisfy it."""

    name: str
    passes: Column


def holds(c: Column) -> Column:
    """A predicate with NULL read as false."""
    return F.coalesce(c, F.lit(False))


def all_set(*cols: str) -> Column:
    """True when every listed column is not NULL."""
    out = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        out = out & F.col(c).isNotNull()
    return out


def first_failed(rules: Sequence[Rule]) -> Column:
    """Name of the first rule the row fails, or NULL when it passes them all."""
    expr = None
    for r in rules:
        cond = ~holds(r.passes)
        expr = F.when(cond, F.lit(r.name)) if expr is None else expr.when(cond, F.lit(r.name))
    return expr


def passes_all(rules: Sequence[Rule]) -> Column:
    """AND of the rules, for ``filter``: a NULL test drops the row just as a
    false one does, and the bare predicates can be pushed down to the scan."""
    out = rules[0].passes
    for r in rules[1:]:
        out = out & r.passes
    return out


def accepted(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every rule."""
    return df.filter(passes_all(rules))


def with_reason(df: DataFrame, rules: Sequence[Rule], column: str = "reason") -> DataFrame:
    """Every row, with the name of its first failed rule (NULL when accepted)."""
    return df.withColumn(column, first_failed(rules))


def split(df: DataFrame, rules: Sequence[Rule], column: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(accepted rows, rejected rows with their reason); together they equal the input."""
    tagged = with_reason(df, rules, column)
    good = tagged.filter(F.col(column).isNull()).drop(column)
    bad = tagged.filter(F.col(column).isNotNull())
    return good, bad


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.filter(all_set(*cols))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Case-sensitive equality."""
    return df.filter(F.col(col) == F.lit(value))


def filter_allowed_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    return df.filter(F.col(col).isin(list(values)))


def filter_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are above zero; text columns are read as decimals."""
    out = df
    types = dict(df.dtypes)
    for c in cols:
        out = out.filter(positive_decimal_text(c) if types[c] == "string" else F.col(c) > 0)
    return out


def filter_column_order(df: DataFrame, later: str, earlier: str) -> DataFrame:
    """Keep rows where ``later`` is strictly after ``earlier``."""
    return df.filter(F.col(later) > F.col(earlier))


def filter_length(df: DataFrame, col: str, n: int) -> DataFrame:
    """Keep text of exactly ``n`` characters."""
    return df.filter(F.length(col) == n)


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-sensitive SQL LIKE."""
    return df.filter(F.col(col).like(pattern))


def filter_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Case-sensitive, character-by-character prefix match (pushed to the scan)."""
    return df.filter(F.col(col).startswith(prefix))


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.filter(~holds(cond))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``cond`` is true; other rows unchanged."""
    return df.withColumns({c: F.when(holds(cond), v).otherwise(F.col(c)) for c, v in assignments.items()})
