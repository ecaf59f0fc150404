"""Silver and bronze states of the whole feeds, as DataFrames.

Reports and checks that need "silver as of all drops" read these: each is the
silver table that loading every drop into an empty table would produce, and
builds it in one plan (no intermediate writes) so Catalyst can prune columns
and push filters down to the feed scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.history import scd2_replay
from strata.plans import silver as S
from strata.schemas import SILVER, SILVER_AGENT
from strata.sources.feeds import Feeds


def silver_columns(entity: str) -> list[str]:
    """Column names of a silver table, in order."""
    return [f.name for f in SILVER[entity].fields]


def silver_branches(feeds: Feeds, now) -> DataFrame:
    return S.stamp_and_day(S.latest_branch(S.accept_branch(feeds.branch)), now).select(*silver_columns("branch"))


def silver_customers(feeds: Feeds, now) -> DataFrame:
    return S.stamp_and_day(S.latest_customer(S.accept_customer(feeds.customer)), now).select(*silver_columns("customer"))


def silver_policies(feeds: Feeds, now, customers: DataFrame | None = None) -> DataFrame:
    customers = silver_customers(feeds, now) if customers is None else customers
    return S.stamp_and_day(S.latest_policy(S.accept_policy(feeds.policy, customers)), now).select(*silver_columns("policy"))


def silver_claims(feeds: Feeds, now) -> DataFrame:
    versions = S.accept_claim_versions(feeds.claim, feeds.policy)
    return S.claim_to_silver(S.latest_claim(versions), now)


def agent_snapshots(feeds: Feeds, default_email: str = S.DEFAULT_AGENT_EMAIL) -> DataFrame:
    """Accepted agent rows, one per snapshot and agent, with the snapshot's run time."""
    acc = S.accept_agent(feeds.agent, feeds.branch, default_email)
    snap = S.agent_snapshot_rows(acc)
    return snap.select(*S.AGENT_ATTRS, F.col("load_date").cast("timestamp").alias("_run_time"), "load_date")


def silver_agent_history(feeds: Feeds, default_email: str = S.DEFAULT_AGENT_EMAIL, before=None) -> DataFrame:
    """Type-2 agent history after applying every snapshot in load_date order
    (or only those before ``before``)."""
    snaps = agent_snapshots(feeds, default_email)
    if before is not None:
        snaps = snaps.filter(F.col("load_date") < F.lit(before))
    empty = feeds.spark.createDataFrame([], SILVER_AGENT)
    return scd2_replay(empty, snaps.drop("load_date"), ["agent_id"], S.AGENT_TRACKED, "_run_time")

