"""Jobs that follow premiums, claims and cover through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import NOW, Workspace, feeds
from strata.operators.quality import passes_all
from strata.plans import claim_changes as C
from strata.plans import medallion as M
from strata.plans import periods as P
from strata.plans import silver as S


def premium_earned_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium earned pro rata over each policy's cover, per calendar month and policy type."""
    return P.premium_earned_by_month(M.silver_policies(feeds(spark, data_dir), NOW))


def claim_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open claims at the end of each drop day, per policy type, as known on that day."""
    f = feeds(spark, data_dir)
    return P.claim_backlog_by_day(f.claim.filter(passes_all(S.claim_row_rules())), f.policy, M.silver_policies(f, NOW), f.claim)


def claim_reserve_estimate(spark: SparkSession, data_dir: str, last_quarter: str = "2024-Q4") -> DataFrame:
    """What each accident quarter's claims will finally cost, from how earlier quarters developed.

    The development triangle is stored as a gold table, one row per policy type,
    accident quarter and age.
    """
    f, table = feeds(spark, data_dir), Workspace(spark, "claim-reserves").table("gold/claim_triangle")
    year, quarter = last_quarter.split("-Q")
    last = int(year) * 4 + int(quarter) - 1
    versions = S.accept_claim_versions(f.claim, f.policy)
    table.overwrite(P.claim_triangle(M.silver_claims(f, NOW), versions, M.silver_policies(f, NOW), last), "triangle")
    return P.claim_reserves(table.read(), last)


def claim_payouts_within_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved claims paid in order until each policy's coverage amount is used up."""
    f = feeds(spark, data_dir)
    return P.payouts_within_limit(M.silver_claims(f, NOW), M.silver_policies(f, NOW))


def customer_cover_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's periods of unbroken cover over all policies, and when they came back."""
    return P.customer_cover_periods(M.silver_policies(feeds(spark, data_dir), NOW))


def claim_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each drop day changed in the claims, published by month so that readers can take up from any day."""
    f, table = feeds(spark, data_dir), Workspace(spark, "claim-changes").table("gold/claim_changes", partition_by=["changed_month"])
    C.publish_changes(table, C.claim_changes(f.claim.filter(passes_all(S.claim_row_rules())), f.policy), rows=f.claim.count())
    return C.changes_since(table)
