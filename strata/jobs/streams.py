"""Streaming jobs over a feed: each feed file is a source the stream picks up
(new drops landing beside it would be picked up by the next trigger)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import NOW, Workspace, feeds
from strata.plans import medallion as M
from strata.sources.feeds import feed_path
from strata.streaming import claims as SC
from strata.streaming import policies as SP
from strata.streaming.overdue import stream_overdue_alerts


def feed_source(data_dir: str, entity: str) -> str:
    """A glob naming the feed's file(s), usable as a file stream source."""
    return feed_path(data_dir, entity) + "*"


def claim_stream_upsert(spark: SparkSession, data_dir: str, now=NOW, max_files: int | None = None) -> DataFrame:
    """Keep the silver claim table current from the arriving claim versions."""
    ws = Workspace(spark, "claim-stream-upsert")
    silver = ws.silver("claim")
    policies = feeds(spark, data_dir).policy
    SC.stream_claim_upsert(spark, feed_source(data_dir, "claim"), policies, silver, f"{ws.root}/_checkpoint", now, max_files)
    return silver.read().select(*SC.VERSION_COLUMNS)


def claim_stream_dedup(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Each distinct claim version once, with the first day it arrived."""
    ws = Workspace(spark, "claim-stream-dedup")
    table = ws.table("stream/claim_versions")
    SC.stream_claim_dedup(spark, feed_source(data_dir, "claim"), table, f"{ws.root}/_checkpoint", max_files)
    return table.read().select(*SC.VERSION_COLUMNS, "first_load_date")


def _version_counts(spark: SparkSession, data_dir: str, name: str, max_files: int | None):
    ws = Workspace(spark, name)
    table = ws.table("stream/claim_version_counts")
    SC.stream_version_counts(spark, feed_source(data_dir, "claim"), table, f"{ws.root}/_checkpoint", max_files)
    return table.read()


def claim_stream_monthly_counts(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Claim versions per event month and status, late rows (30-day watermark) dropped."""
    return SC.monthly_counts(_version_counts(spark, data_dir, "claim-stream-counts", max_files))


def claim_stream_late_rows(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Per drop day, the claim rows the monthly count drops as too late."""
    return SC.late_rows(_version_counts(spark, data_dir, "claim-stream-late", max_files))


def claim_stream_overdue_alerts(spark: SparkSession, data_dir: str, days: int = 60, max_files: int | None = None) -> DataFrame:
    """Claims still undecided a set time after they were first reported."""
    ws = Workspace(spark, "claim-stream-overdue")
    return stream_overdue_alerts(spark, feed_source(data_dir, "claim"), feeds(spark, data_dir).policy, ws.root, f"{ws.root}/_checkpoint", days, max_files)


def policy_stream_upsert(spark: SparkSession, data_dir: str, now=NOW, max_files: int | None = None) -> DataFrame:
    """Keep the silver policy table current from arriving policies."""
    ws = Workspace(spark, "policy-stream-upsert")
    customers = ws.silver("customer")
    customers.overwrite(M.silver_customers(feeds(spark, data_dir), now), "static")
    silver = ws.silver("policy")
    SP.stream_policy_upsert(
        spark, feed_source(data_dir, "policy"), customers.read(), silver, f"{ws.root}/_checkpoint", now, max_files
    )
    return silver.read().select(*M.silver_columns("policy")[:7])
