"""Streaming claim jobs: silver upsert, version de-duplication, monthly counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.functions.columns import month_text, utc_date
from strata.operators.merge import merge_upsert
from strata.plans import silver as S
from strata.sinks.tables import LayerTable

VERSION_COLUMNS = ["claim_id", "policy_id", "date_of_claim", "claim_amount", "claim_status", "LastUpdatedTimeStamp"]
WATERMARK_DAYS = 30


def read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """Drops arriving as Parquet files under ``source`` (a folder or glob)."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(source)


def last_batch(table: LayerTable) -> int:
    """Id of the last micro-batch whose write committed (-1 when none)."""
    log = table.commit_log()
    if log is None:
        return -1
    row = log.filter(F.col("operation").startswith("batch:")).agg(
        F.max(F.substring_index("operation", ":", -1).cast("long"))
    ).first()
    return -1 if row[0] is None else int(row[0])


def run_available(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    q = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


# ------------------------------------------------------------------ upsert
def stream_claim_upsert(
    spark: SparkSession,
    source: str,
    policies: DataFrame,
    silver: LayerTable,
    checkpoint: str,
    now,
    max_files: int | None = None,
) -> None:
    """Validate each micro-batch of claim versions and merge it into silver.

    A stored version is replaced only by one that wins the claim ordering
    (time of the version, then drop day, then the other columns), so the
    final table does not depend on batch sizes or arrival order.
    """
    stream = read_stream(spark, source, schemas.CLAIM_LANDING, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(silver):
            return
        src = S.claim_to_silver(S.latest_claim(S.accept_claim_versions(batch, policies)), now)
        nxt = merge_upsert(silver.read(), src, ["claim_id"], now, guard=S.claim_not_older, check_cardinality=False)
        silver.overwrite(nxt, f"batch:{batch_id}")

    run_available(stream, handle, checkpoint)


# ------------------------------------------------------------------ dedup
def stream_claim_dedup(
    spark: SparkSession, source: str, table: LayerTable, checkpoint: str, max_files: int | None = None
) -> None:
    """One row per distinct claim version with the earliest drop day it arrived on.

    The versions seen so far live in the stream's state store (grouped by the
    full version, NULL equal to NULL); each batch emits the versions it
    touched, and the table keeps the earliest day per version.
    """
    stream = read_stream(spark, source, schemas.CLAIM_LANDING, max_files).filter(
        F.col("claim_id").isNotNull() & F.col("LastUpdatedTimeStamp").isNotNull()
    )
    seen = stream.groupBy(*VERSION_COLUMNS).agg(F.min("load_date").alias("first_load_date"))
    key = F.to_json(F.struct(*VERSION_COLUMNS), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(table):
            return
        fresh = batch.withColumn("_version", key)
        if table.exists():
            old = table.read()
            kept = old.join(fresh.select("_version"), "_version", "left_anti")
            merged = kept.unionByName(fresh.select(*old.columns))
        else:
            merged = fresh
        table.overwrite(merged.select("_version", *VERSION_COLUMNS, "first_load_date"), f"batch:{batch_id}")

    run_available(seen, handle, checkpoint, "update")


# ------------------------------------------------------------------ monthly counts
def stream_version_counts(
    spark: SparkSession, source: str, table: LayerTable, checkpoint: str, max_files: int | None = None
) -> None:
    """Running counts of claim versions per drop day, event month and status.

    The stream's state holds one row per (drop day, event month, status) with
    the count and the earliest and latest event times; after each batch the
    groups it changed are upserted into ``table``. The watermark rule is then
    applied by ``monthly_counts`` / ``late_rows`` over that table.
    """
    stream = read_stream(spark, source, schemas.CLAIM_LANDING, max_files)
    groups = stream.groupBy(
        "load_date", month_text(utc_date("LastUpdatedTimeStamp")).alias("event_month"), "claim_status"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("LastUpdatedTimeStamp").alias("min_event"),
        F.max("LastUpdatedTimeStamp").alias("max_event"),
    )
    keys = ["load_date", "event_month", "claim_status"]
    key = F.to_json(F.struct(*keys))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(table):
            return
        fresh = batch.withColumn("_group", key)
        if table.exists():
            old = table.read()
            merged = old.join(fresh.select("_group"), "_group", "left_anti").unionByName(fresh.select(*old.columns))
        else:
            merged = fresh
        table.overwrite(merged.select("_group", *keys, "rows", "min_event", "max_event"), f"batch:{batch_id}")

    run_available(groups, handle, checkpoint, "update")


def _with_watermark(counts: DataFrame, delay_days: int = WATERMARK_DAYS) -> DataFrame:
    """Attach each drop day's watermark: the latest event time of all earlier
    days minus the delay (NULL for the first day). One row per day reaches
    the window, and days are bounded by the calendar."""
    per_day = counts.groupBy("load_date").agg(F.max("max_event").alias("day_max"))
    w = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_day.select(
        "load_date",
        F.timestamp_micros(F.unix_micros(F.max("day_max").over(w)) - F.lit(delay_days * 86_400_000_000)).alias("watermark"),
    )
    month_end = F.timestamp_seconds(F.unix_date(F.add_months(F.to_date(F.concat(F.col("event_month"), F.lit("-01"))), 1)).cast("long") * 86400)
    return counts.join(F.broadcast(marks), "load_date").withColumn(
        "late", F.coalesce(month_end <= F.col("watermark"), F.lit(False)) & F.col("event_month").isNotNull()
    )


def monthly_counts(counts: DataFrame, delay_days: int = WATERMARK_DAYS) -> DataFrame:
    """Counted (not late) versions per event month and status."""
    c = _with_watermark(counts, delay_days).filter(F.col("event_month").isNotNull() & ~F.col("late"))
    return c.groupBy("event_month", "claim_status").agg(F.sum("rows").cast("bigint").alias("versions"))


def late_rows(counts: DataFrame, delay_days: int = WATERMARK_DAYS) -> DataFrame:
    """Per drop day with late rows: how many, and the largest lag behind the watermark."""
    c = _with_watermark(counts, delay_days).filter(F.col("late"))
    lag_days = F.floor((F.unix_micros("watermark") - F.unix_micros("min_event")) / F.lit(86_400_000_000))
    return c.groupBy("load_date").agg(
        F.sum("rows").cast("bigint").alias("late_rows"),
        F.max(lag_days).cast("int").alias("max_lag_days"),
    )


def run_stamp(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)
