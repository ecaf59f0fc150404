"""Reports refreshed every day, computed for many days in one pass.

A report that is upserted daily keeps, for each group, the measures of the last
day on which the group had any rows. So it takes no run per day: each row that
counts towards a group is given the days during which it did (``valid_from`` up
to, not including, ``valid_to``, NULL while it lasts). The group's last day is
the latest on which one of its rows was valid, and its measures are those of
the rows valid on that day.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import month_text, utc_date
from strata.operators.latest import greatest_first, latest_per_key
from strata.plans import silver as S


def valid_days(rows: DataFrame, key: str, day: str, order: Sequence[Column], rising: Column | None = None) -> DataFrame:
    """The row that stands for each key from day to day.

    The first in ``order`` stands for its day, until a later day has a row. With
    ``rising``, a row that is less in it than an earlier day's never counts.
    """
    each = latest_per_key(rows, [key, day], order, deal_by=[key])
    by_day = Window.partitionBy(key).orderBy(day)
    if rising is not None:
        before = F.max(rising).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
        each = each.withColumn("_before", before).filter(F.col("_before").isNull() | (rising >= F.col("_before"))).drop("_before")
    return each.withColumn("valid_to", F.lead(day).over(by_day)).withColumnRenamed(day, "valid_from")


def while_both(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join on ``key``, for the days on which both rows are valid."""
    right = right.withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})
    both = left.join(right, key).withColumns({
        "valid_from": F.greatest("valid_from", "_from"), "valid_to": F.least("valid_to", "_to")}).drop("_from", "_to")
    return both.filter("valid_to is null or valid_from < valid_to")


def on_last_day(rows: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """The rows valid on any of ``days``, with the last such day as ``last_day``.

    ``days`` are ascending run days.
    """
    spark, first, last = rows.sparkSession, days[0], days[-1]
    calendar = [first + dt.timedelta(n) for n in range(1, (last - first).days + 1)]
    run_before = spark.createDataFrame([(d, days[bisect_left(days, d) - 1]) for d in calendar], "valid_to date, _run_before date")
    seen = rows.filter((F.col("valid_from") <= F.lit(last)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(first))))
    seen = seen.join(F.broadcast(run_before), "valid_to", "left").withColumn("last_day", F.coalesce("_run_before", F.lit(last)))
    return seen.filter("last_day >= valid_from").drop("_run_before")


def last_reports(seen: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Each group's measures on the last day on which it had rows, stamped with that day.

    A row that is valid on its group's last day has that day as ``last_day``, so
    the rows are summed up by it and each group's latest sums are kept.
    """
    sums = seen.groupBy(*keys, "last_day").agg(*[m.alias(n) for n, m in measures.items()])
    return latest_per_key(sums, keys, greatest_first("last_day")).withColumn(
        "updated_timestamp", F.col("last_day").cast("timestamp")).drop("last_day")


def policy_days(stored: DataFrame, accepted: DataFrame, before: dt.date) -> DataFrame:
    """Silver policies from day to day: the ``stored`` ones since ``before``, then the accepted rows of later drops.

    Each keeps the stamp of the policy's first accepted row.
    """
    stored = stored.withColumn("_day", F.lit(before))
    rows = stored.unionByName(S.stamp_and_day(accepted, None).withColumns({
        "merge_timestamp": F.col("load_date").cast("timestamp"), "_day": F.col("load_date")}).select(*[F.col(f.name).cast(f.dataType) for f in stored.schema]))
    days = valid_days(rows, "policy_id", "_day", greatest_first(*S.POLICY_COLUMNS[1:]))
    return days.withColumn("merge_timestamp", F.min("merge_timestamp").over(Window.partitionBy("policy_id")))


def claim_days(stored: DataFrame, accepted: DataFrame, before: dt.date) -> DataFrame:
    """Silver claims from day to day, stamped with their drop day; a version never gives way to an older one."""
    order = ["LastUpdatedTimeStamp", "source_load_date", "claim_status", "claim_amount", "policy_id", "date_of_claim"]
    fresh = S.claim_to_silver(accepted, None).withColumn("merge_timestamp", F.col("source_load_date").cast("timestamp"))
    rows = stored.withColumn("_day", F.lit(before)).unionByName(fresh.withColumn("_day", F.col("source_load_date")))
    return valid_days(rows, "claim_id", "_day", greatest_first(*order), F.struct(*order))


def current(days: DataFrame) -> DataFrame:
    """The rows that still stand after the last day."""
    return days.filter("valid_to is null").drop("valid_from", "valid_to")


def claim_sums(claims: DataFrame, policies: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Measures of the claims of typed policies by policy type, claim status and the last of ``days`` they stood on."""
    typed = policies.filter("policy_type is not null").select("policy_id", "policy_type", "valid_from", "valid_to")
    # One policy can hold a large share of the claims: they stream past the hashed policies, unsorted.
    both = while_both(claims.select("policy_id", "claim_status", "claim_amount", "valid_from", "valid_to"), typed.hint("shuffle_hash"), "policy_id")
    amount = F.col("claim_amount")
    return on_last_day(both, days).groupBy("policy_type", "claim_status", "last_day").agg(
        F.count(F.lit(1)).alias("claims"), F.sum(amount).alias("total"), F.count(amount).alias("amounts"),
        F.max(amount).alias("largest"), F.min(amount).alias("smallest"))


def credit_days(links: DataFrame, before: dt.date) -> DataFrame:
    """The agent credited with each policy from day to day; a link without a time counts from the start."""
    day = F.greatest(F.coalesce(utc_date("assigned_at"), F.lit(before)), F.lit(before))
    rows = links.filter("agent_id is not null").select("policy_id", "agent_id", "assigned_at", day.alias("_day"))
    return valid_days(rows, "policy_id", "_day", greatest_first("assigned_at", "agent_id")).drop("assigned_at")


def branch_days(agents: DataFrame, snapshots: DataFrame, before: dt.date) -> DataFrame:
    """Each agent's branch from day to day, from the current versions and the snapshots that follow."""
    rows = agents.filter("flag = 1").select("agent_id", "branch_id", F.lit(before).alias("_day")).unionByName(
        snapshots.select("agent_id", "branch_id", F.to_date("_run_time").alias("_day")))
    return valid_days(rows, "agent_id", "_day", greatest_first("branch_id"))


def daily_reports(policies: DataFrame, claimed: DataFrame, credits: DataFrame, branches: DataFrame, days: Sequence[dt.date]) -> dict[str, tuple[DataFrame, list[str]]]:
    """All gold reports as refreshing them on each of ``days`` leaves them, with their keys. ``claimed`` are the ``claim_sums``."""
    sold = while_both(while_both(policies.select("policy_id", "premium", "valid_from", "valid_to"), credits, "policy_id"), branches, "agent_id")
    months = policies.withColumn("sale_month", month_text(utc_date("start_date")))
    premium = F.sum(F.col("premium").cast("bigint"))
    reports = {
        "claim_analysis": (claimed, ["policy_type"], {
            "avg_claim_amount": F.try_divide(F.sum("total"), F.sum("amounts")), "max_claim_amount": F.max("largest"),
            "min_claim_amount": F.min("smallest"), "total_claims": F.sum("claims")}),
        "claims_by_type_status": (claimed, ["policy_type", "claim_status"], {
            "total_claim": F.sum("claims"), "total_claim_amount": F.sum("total")}),
        "premium_by_type_month": (on_last_day(months, days), ["policy_type", "sale_month"], {"total_premium": premium}),
        "sales_by_agent": (on_last_day(sold, days), ["branch_id", "agent_id"], {"total_premium": premium, "total_sales": F.count(F.lit(1))}),
    }
    return {name: (last_reports(seen, keys, measures), keys) for name, (seen, keys, measures) in reports.items()}
