"""Bronze layer: land raw drops unchanged, tagged as pending, and acknowledge them.

Bronze keeps every delivered row (repeats, NULLs and dirty values included).
Loads of whole days write the claim table partitioned by ``load_date`` with
dynamic partition overwrite, so replaying a day from the archive replaces
exactly that day and a load of many days is one job instead of one per day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import flip_flag
from strata.sinks.tables import LayerTable
from strata.sources.landing import read_days, read_drop


def tag_pending(df: DataFrame, flag: str) -> DataFrame:
    """Add the pending marker: the text ``'False'``, meaning not yet merged."""
    return df.withColumn(flag, F.lit("False"))


def pending_rows(df: DataFrame, flag: str) -> DataFrame:
    return df.filter(F.col(flag) == F.lit("False"))


def load_days_appending(
    bronze: LayerTable,
    drop_path: str,
    fmt: str,
    schema: T.StructType | None,
    days: Iterable,
    flag: str | None,
) -> None:
    """Run the daily load once per day, in ascending order, appending each drop.

    With ``schema`` None the drops keep the schemas stored in their files, so a
    drop with an extra column adds it (older rows read NULL when the table is
    read with ``merge_schema``).
    """
    spark = bronze.spark
    for day in sorted(days):
        if schema is None:
            df = spark.read.option("mergeSchema", "true").parquet(drop_path).filter(F.col("load_date") == F.lit(day))
        else:
            df = read_drop(spark, drop_path, fmt, schema, day)
        if flag:
            df = tag_pending(df, flag)
        bronze.append(df)


def load_day_range(
    bronze: LayerTable,
    drop_path: str,
    fmt: str,
    schema: T.StructType,
    flag: str | None,
    first=None,
    last=None,
) -> None:
    """Load every drop with ``first <= load_date <= last`` in one job.

    The table is partitioned by ``load_date`` and written with dynamic
    partition overwrite: each day's partition is (re)written whole, which is
    what running the days one after another would leave, and a day loaded
    again replaces itself.
    """
    df = read_days(bronze.spark, drop_path, fmt, schema, first, last)
    rows = df.count()
    if flag:
        df = tag_pending(df, flag)
    bronze.replace_partitions(df, rows=rows)


def replace_table(bronze: LayerTable, df: DataFrame, flag: str | None) -> None:
    """Full load: the drop replaces the bronze rows (and schema)."""
    bronze.overwrite(tag_pending(df, flag) if flag else df, "full_load")


def replace_table_merging_schema(bronze: LayerTable, df: DataFrame, flag: str | None) -> None:
    """Replace the rows; columns of the old table the drop lacks stay, reading NULL."""
    new = tag_pending(df, flag) if flag else df
    if bronze.exists():
        old = bronze.read(merge_schema=True)
        new = old.limit(0).unionByName(new, allowMissingColumns=True)
    bronze.overwrite(new, "full_load_merge_schema")


def acknowledge(bronze: LayerTable, flag: str) -> None:
    """Mark every pending row as merged, keeping all rows (rejects included).

    The new state is written as a new version, so the rewrite never reads and
    overwrites the same files; run it after the silver write has committed.
    The rows are read by partition, so they are not dealt out by it again.
    """
    df = bronze.read(merge_schema=True)
    bronze.overwrite(df.withColumn(flag, flip_flag(flag)), "acknowledge", deal_out=False)


def replay_incomplete_days(table: LayerTable, archive: DataFrame, flag: str) -> None:
    """Replace every day of which ``table`` holds another number of rows than the archive.

    The days come from the table itself, so a load may have stopped anywhere,
    and a second replay finds nothing to do.
    """
    kept = archive.groupBy("process_date").agg(F.count(F.lit(1)).alias("rows"))
    if table.exists():
        held = table.read().groupBy("load_date").agg(F.count(F.lit(1)).alias("held"))
        kept = kept.join(held, kept["process_date"].eqNullSafe(held["load_date"]) & (kept["rows"] == held["held"]), "left_anti")
    # The days are fixed before the table they were read from changes.
    days = kept.select(F.col("process_date").alias("day"), kept["rows"]).checkpoint()
    count = days.agg(F.sum("rows")).first()[0]
    if count:
        rows = archive.join(days, archive["process_date"].eqNullSafe(days["day"]), "left_semi").drop("process_date")
        table.replace_partitions(tag_pending(rows, flag), rows=count)
