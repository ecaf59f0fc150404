"""Slowly changing dimension, type 2: keep every version of a row.

A versioned table has a ``flag`` column (1 current, 0 expired) and a stamp
column. Expiring a version overwrites its stamp, so the stamp is a start time
on current rows and an end time on expired ones.

``scd2_replay`` applies any number of snapshots in one pass: per key, the
current stored row and the snapshot rows are ordered by application time, a
row opens a new version when its tracked columns differ (NULL-safely) from the
row before it, and each version is closed by the next one. The result equals
applying the snapshots one after another with ``scd2_apply``, but costs one
shuffle and one window instead of one full merge per snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import changed


def _current(target: DataFrame, flag: str) -> Column:
    return F.coalesce(F.col(flag) == 1, F.lit(False))


def scd2_replay(
    target: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    time_col: str,
    flag: str = "flag",
    stamp: str = "merge_timestamp",
) -> DataFrame:
    """Apply snapshots (one row per key and ``time_col``) to a versioned table.

    ``snapshots`` holds the target's attribute columns plus ``time_col``, the
    run time of its snapshot, which becomes the stamp of versions it opens or
    closes. Keys absent from a snapshot are left alone. A snapshot row older than
    its key's current version is ignored, so reapplying any snapshot changes
    nothing.
    """
    attrs = [c for c in target.columns if c not in (flag, stamp)]
    history = target.filter(~_current(target, flag))
    current = target.filter(_current(target, flag))

    cur = current.select(*attrs, F.col(stamp).alias("_t"), F.lit(0).alias("_src"))
    snap = snapshots.select(*attrs, F.col(time_col).cast(T.TimestampType()).alias("_t"), F.lit(1).alias("_src"))
    since = F.max(F.when(F.col("_src") == 0, F.col("_t"))).over(Window.partitionBy(*keys))
    rows = cur.unionByName(snap).withColumn("_since", since).filter("_src = 0 or _since is null or _t >= _since").drop("_since")

    w = Window.partitionBy(*keys).orderBy(F.col("_src"), F.col("_t"))
    prev = {c: F.lag(c).over(w) for c in tracked}
    first = F.lag("_src").over(w).isNull()
    opens = first | changed({c: F.col(c) for c in tracked}, prev, null_safe=True)
    versions = rows.withColumn("_opens", opens).filter("_opens")

    w2 = Window.partitionBy(*keys).orderBy(F.col("_src"), F.col("_t"))
    nxt = F.lead("_t").over(w2)
    out = versions.select(
        *attrs,
        F.when(nxt.isNull(), F.lit(1)).otherwise(F.lit(0)).cast(T.IntegerType()).alias(flag),
        F.coalesce(nxt, F.col("_t")).alias(stamp),
    )
    return history.unionByName(out.select(*target.columns))


def scd2_apply(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    now,
    flag: str = "flag",
    stamp: str = "merge_timestamp",
) -> DataFrame:
    """Apply one snapshot (one row per key): expire changed current rows,
    insert their successors and new keys; unchanged and absent keys stay."""
    snap = source.withColumn("_run_time", F.lit(now).cast(T.TimestampType()))
    return scd2_replay(target, snap, keys, tracked, "_run_time", flag=flag, stamp=stamp)
