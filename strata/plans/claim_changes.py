"""What each drop day changed in the claims, for systems that follow them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import month_text
from strata.operators.latest import greatest_first
from strata.plans.silver import CLAIM_ORDER
from strata.plans.timeline import valid_days
from strata.sinks.tables import LayerTable

STATE = ["policy_id", "claim_amount", "claim_status", "LastUpdatedTimeStamp"]


def known_versions(claims: DataFrame, policy_feed: DataFrame) -> DataFrame:
    """Claim versions with the day from which they count: that of their drop or, if later, the first of their policy's."""
    landed = policy_feed.filter("policy_id is not null").groupBy("policy_id").agg(F.min("load_date").alias("_landed"))
    return claims.join(landed.hint("shuffle_hash"), "policy_id").withColumn("_known", F.greatest("load_date", "_landed")).drop("_landed")


def claim_changes(claims: DataFrame, policy_feed: DataFrame) -> DataFrame:
    """One row per day and claim whose newest known version differs from the day before.

    ``claims`` are the delivered versions that pass their row rules. Repeats, and
    versions older than one already known, change nothing.
    """
    versions = known_versions(claims, policy_feed)
    states = valid_days(versions, "claim_id", "_known", greatest_first(*CLAIM_ORDER), F.struct(*CLAIM_ORDER))
    by_day = Window.partitionBy("claim_id").orderBy("valid_from")
    followed = states.withColumn("_before", F.lag(F.struct(*STATE)).over(by_day))
    return followed.filter(~F.struct(*STATE).eqNullSafe(F.col("_before"))).select(
        F.col("valid_from").alias("changed_on"), "claim_id", F.when(F.col("_before").isNull(), "insert").otherwise("update").alias("change"),
        *STATE, F.col("_before.claim_amount").alias("previous_amount"), F.col("_before.claim_status").alias("previous_status"))


def publish_changes(table: LayerTable, changes: DataFrame, rows: int = 0) -> None:
    """Store changes by month; months that are published again replace themselves.

    ``rows`` is how many changes there are at most, such as the number of claim versions.
    """
    table.replace_partitions(changes.withColumn("changed_month", month_text("changed_on")), rows=rows)


def changes_since(table: LayerTable, day: dt.date | None = None) -> DataFrame:
    """Published changes from ``day`` on, or all; earlier months are not read."""
    changes = table.read()
    if day is not None:
        changes = changes.filter((F.col("changed_month") >= f"{day:%Y-%m}") & (F.col("changed_on") >= F.lit(day)))
    return changes.drop("changed_month")
