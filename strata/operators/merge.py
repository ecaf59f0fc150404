"""MERGE as a join that returns the table's next state.

Parquet tables cannot be updated in place, so every row-level change is
expressed as ``next_state = f(target, source)`` and written as a new version
of the table (see ``strata.sinks.tables``). One function covers upserts,
partial updates, conditional updates without insert and multi-clause merges:

* each side gets a non-null presence marker, because keys may be NULL and a
  NULL key never matches;
* the two sides are joined once on plain key equality (``full_outer``, or
  ``left`` when there is no insert clause);
* the first clause whose condition is true picks the action of a row, and
  each output column is chosen by that action. A source NULL overwrites: no
  ``coalesce(source, target)``;
* a target row matched by more than one source row is a cardinality error,
  raised from inside the plan with ``raise_error``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = "s__"
_T = "t__"


class Side:
    """Accessor for one side of a merge: ``s("col")`` is the source column."""

    def __init__(self, prefix: str):
        self._prefix = prefix

    def __call__(self, name: str) -> Column:
        return F.col(self._prefix + name)


SOURCE = Side(_S)
TARGET = Side(_T)


@dataclass
class Matched:
    """WHEN MATCHED [AND when] THEN UPDATE SET ... | DELETE.

    ``when`` and ``assign`` receive the source and target accessors. Columns
    missing from ``assign`` keep the target's value.
    """

    when: Callable[[Side, Side], Column] | None = None
    assign: Callable[[Side, Side], dict[str, Column]] | None = None
    delete: bool = False


@dataclass
class NotMatched:
    """WHEN NOT MATCHED [AND when] THEN INSERT ...

    ``values`` receives the source accessor; with ``values`` None every target
    column is taken from the source column of the same name (NULL if absent).
    """

    when: Callable[[Side], Column] | None = None
    values: Callable[[Side], dict[str, Column]] | None = None


class MergeCardinalityError(Exception):
    """Raised when several source rows match one target row."""


CARDINALITY_MESSAGE = "MERGE: several source rows matched one target row"


def merge(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    matched: Sequence[Matched] = (),
    not_matched: Sequence[NotMatched] = (),
    check_cardinality: bool = True,
) -> DataFrame:
    """Return the target's next state after MERGE ``source`` ON equal ``on`` keys.

    Set ``check_cardinality`` False only when the source is known to hold one
    row per key (for example after ``latest_per_key``); it saves a window.
    """
    tschema = target.schema
    t = target.select([F.col(c).alias(_T + c) for c in target.columns] + [F.lit(True).alias(_T + "_present")])
    s = source.select([F.col(c).alias(_S + c) for c in source.columns] + [F.lit(True).alias(_S + "_present")])
    if check_cardinality and matched:
        s = s.withColumn(_S + "_n", F.count(F.lit(1)).over(Window.partitionBy(*[_S + k for k in on])))
    cond = None
    for k in on:
        term = F.col(_T + k) == F.col(_S + k)
        cond = term if cond is None else cond & term
    how = "full_outer" if not_matched else "left"
    j = t.join(s, cond, how)

    t_present = F.col(_T + "_present").isNotNull()
    s_present = F.col(_S + "_present").isNotNull()
    is_match = t_present & s_present

    keep, drop = -1, -2
    action = F.when(t_present & ~s_present, F.lit(keep))
    for i, m in enumerate(matched):
        c = is_match if m.when is None else is_match & F.coalesce(m.when(SOURCE, TARGET), F.lit(False))
        action = action.when(c, F.lit(drop if m.delete else i))
    action = action.when(is_match, F.lit(keep))
    for j_, nm in enumerate(not_matched):
        c = ~t_present if nm.when is None else ~t_present & F.coalesce(nm.when(SOURCE), F.lit(False))
        action = action.when(c, F.lit(1000 + j_))
    action = action.otherwise(F.lit(drop))
    j = j.withColumn("_merge_action", action)

    if check_cardinality and matched:
        bad = is_match & (F.col(_S + "_n") > 1)
        j = j.filter(F.when(bad, F.raise_error(F.lit(CARDINALITY_MESSAGE)).cast("boolean")).otherwise(F.lit(True)))

    j = j.filter(F.col("_merge_action") != drop)

    assigns = [m.assign(SOURCE, TARGET) if (m.assign and not m.delete) else {} for m in matched]
    src_cols = set(source.columns)
    inserts = []
    for nm in not_matched:
        if nm.values is None:
            inserts.append({c: SOURCE(c) for c in target.columns if c in src_cols})
        else:
            inserts.append(nm.values(SOURCE))

    out = []
    act = F.col("_merge_action")
    for f in tschema.fields:
        c = f.name
        expr = F.when(act == keep, F.col(_T + c))
        for i, a in enumerate(assigns):
            expr = expr.when(act == i, a.get(c, F.col(_T + c)).cast(f.dataType))
        for j_, ins in enumerate(inserts):
            expr = expr.when(act == 1000 + j_, ins.get(c, F.lit(None)).cast(f.dataType))
        out.append(expr.alias(c))
    return j.select(out)


def merge_upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    now,
    stamp: str = "merge_timestamp",
    update_cols: Sequence[str] | None = None,
    guard: Callable[[Side, Side], Column] | None = None,
    check_cardinality: bool = True,
    stamp_from: str | None = None,
) -> DataFrame:
    """SCD type 1 upsert: a match overwrites the attributes and the stamp.

    ``update_cols`` limits which columns a match overwrites (the stamp is then
    left alone, so it stays the time of first insert). ``guard`` is an extra
    condition a match must meet to update, such as "source is not older".
    ``stamp_from`` names a source column holding each row's own run time,
    used instead of ``now`` (a day-by-day replay stamps rows with their day).
    """
    now_col = SOURCE(stamp_from).cast(T.TimestampType()) if stamp_from else F.lit(now).cast(T.TimestampType())
    src_cols = set(source.columns)
    if update_cols is None:
        cols = [c for c in target.columns if c not in keys and c != stamp and c in src_cols]

        def assign(s, t):
            return {**{c: s(c) for c in cols}, stamp: now_col}
    else:

        def assign(s, t):
            return {c: s(c) for c in update_cols}

    def values(s):
        return {**{c: s(c) for c in target.columns if c in src_cols}, stamp: now_col}

    return merge(
        target,
        source,
        keys,
        matched=[Matched(when=guard, assign=assign)],
        not_matched=[NotMatched(values=values)],
        check_cardinality=check_cardinality,
    )


def merge_aggregate(target: DataFrame, report: DataFrame, keys: Sequence[str], now, stamp: str = "updated_timestamp") -> DataFrame:
    """Upsert a recomputed aggregate: measures are replaced, vanished groups keep their row.

    Group keys may be NULL (a NULL group is a group of its own in a report),
    so they are matched NULL-safely; the report holds one row per group. With
    ``now`` None, rows keep the stamp that the report gives them.
    """
    now_col = F.col(stamp) if now is None else F.lit(now).cast(T.TimestampType())
    measures = [c for c in target.columns if c not in keys and c != stamp]
    t = target.alias("t")
    r = report.alias("r")
    cond = None
    for k in keys:
        term = F.col(f"t.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = term if cond is None else cond & term
    kept = t.join(r, cond, "left_anti")
    fresh = report.select(*keys, *measures, now_col.alias(stamp))
    return kept.unionByName(fresh.select(*target.columns))


def update_where_exists(
    target: DataFrame,
    source: DataFrame,
    cond: Callable[[Side, Side], Column],
    assignments: Callable[[Side], dict[str, Column]],
) -> DataFrame:
    """UPDATE target SET ... WHERE EXISTS (a source row meeting ``cond``).

    Unlike MERGE, several matching source rows are fine: the semi join lists
    each target row once, the anti join keeps the others unchanged.
    """
    t = target.select([F.col(c).alias(_T + c) for c in target.columns])
    s = source.select([F.col(c).alias(_S + c) for c in source.columns])
    c = cond(SOURCE, TARGET)
    hit = t.join(s, c, "left_semi")
    miss = t.join(s, c, "left_anti")
    a = assignments(TARGET)
    upd = hit.select([
        (a[f.name].cast(f.dataType) if f.name in a else F.col(_T + f.name)).alias(f.name) for f in target.schema.fields
    ])
    same = miss.select([F.col(_T + f.name).alias(f.name) for f in target.schema.fields])
    return same.unionByName(upd)
