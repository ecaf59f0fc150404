"""Analytical report jobs over the feeds (silver computed in the same plan)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import NOW, Workspace, feeds
from strata.operators.merge import merge_upsert
from strata.plans import analytics as AN
from strata.plans import gold as G
from strata.plans import medallion as M
from strata.plans import quality as QL
from strata.plans import silver as S

CLAIMS_AS_OF = dt.date(2024, 6, 30)


def _silver(spark: SparkSession, data_dir: str, now=NOW):
    f = feeds(spark, data_dir)
    customers = M.silver_customers(f, now)
    policies = M.silver_policies(f, now, customers)
    claims = M.silver_claims(f, now)
    return f, customers, policies, claims


def claim_settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a claim's first report to its first decision, per policy type."""
    f, _, policies, claims = _silver(spark, data_dir)
    versions = S.accept_claim_versions(f.claim, f.policy)
    return AN.settlement_lag(versions, claims, policies)


def claim_reopen_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of decided claims that later returned to Pending, per policy type and decision year."""
    f, _, policies, claims = _silver(spark, data_dir)
    return AN.reopen_rate(S.accept_claim_versions(f.claim, f.policy), claims, policies)


def claim_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How claims move between statuses across their accepted versions."""
    f = feeds(spark, data_dir)
    return AN.status_transitions(S.accept_claim_versions(f.claim, f.policy))


def customer_claim_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver customer: policies held, claims made and amount claimed."""
    _, customers, policies, claims = _silver(spark, data_dir)
    return AN.customer_claim_frequency(customers, policies, claims)


def policy_exposure_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies in force per calendar month (2016-01 to 2024-12) and policy type."""
    _, _, policies, _ = _silver(spark, data_dir)
    return AN.exposure_by_month(policies)


def _premium_by_agent(spark: SparkSession, data_dir: str):
    f, _, policies, _ = _silver(spark, data_dir)
    agents = M.silver_agent_history(f)
    return f, G.premium_by_agent_branch(policies, f.policy_agent, agents)


def agent_top_by_premium(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The top agents by premium within each branch, ties included."""
    _, per_agent = _premium_by_agent(spark, data_dir)
    return AN.agent_top_by_premium(per_agent, k)


def branch_rank_by_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches ranked by total premium of their agents' policies."""
    f, per_agent = _premium_by_agent(spark, data_dir)
    return AN.branch_rank_by_premium(per_agent, M.silver_branches(f, NOW))


def top_policies_by_claims(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The policies with the most silver claims, ties at the cut included."""
    _, _, policies, claims = _silver(spark, data_dir)
    return AN.top_policies_by_claims(claims, policies, k)


def claim_status_at_date(spark: SparkSession, data_dir: str, as_of=CLAIMS_AS_OF) -> DataFrame:
    """Each claim's state as known at the end of ``as_of`` (late drops ignored)."""
    f = feeds(spark, data_dir)
    return AN.status_as_of(f.claim, f.policy, as_of, S.accept_claim_versions, S.latest_claim)


def policy_customer_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies whose customer is missing from the feed or was rejected."""
    f, customers, _, _ = _silver(spark, data_dir)
    return AN.policy_customer_orphans(f.policy, f.customer, customers)


def claim_policy_period_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims whose day of loss falls outside their policy's cover."""
    _, _, policies, claims = _silver(spark, data_dir)
    return AN.claim_policy_period_check(claims, policies)


def loss_ratio_by_type_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved claim amounts over written premium, per policy type and start year."""
    _, _, policies, claims = _silver(spark, data_dir)
    return AN.loss_ratio_by_type_year(policies, claims)


def premium_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies, customers and premium per customer country."""
    _, customers, policies, _ = _silver(spark, data_dir)
    return AN.premium_by_country(policies, customers)


def claim_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest raw row per claim id, without validation."""
    return AN.claim_latest_version(feeds(spark, data_dir).claim)


def feed_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw claim rows with exact repeats removed."""
    return feeds(spark, data_dir).claim.dropDuplicates()


def claim_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each claim row's day of loss as a date and as MM-dd-yyyy text."""
    return AN.claim_date_text(feeds(spark, data_dir).claim)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each raw feed."""
    f = feeds(spark, data_dir)
    out = None
    for entity in ("branch", "agent", "customer", "policy", "policy_agent", "claim"):
        c = getattr(f, entity).groupBy().agg(F.count(F.lit(1)).alias("row_count"))
        c = c.select(F.lit(f"{entity}_feed").alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def quality_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows rejected by the silver cleansing, per entity and first failed rule."""
    f, customers, _, _ = _silver(spark, data_dir)
    tagged = {
        "branch": QL.branch_reasons(f.branch),
        "agent": QL.agent_reasons(f.agent, f.branch),
        "customer": QL.customer_reasons(f.customer),
        "policy": QL.policy_reasons(f.policy, customers),
        "claim": QL.claim_reasons(f.claim, f.policy),
    }
    return QL.reject_report(spark, tagged)


def claim_quarantine(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Split bronze claims into accepted rows (upserted into silver) and a
    quarantine of rejected rows with the first rule they fail."""
    f = feeds(spark, data_dir)
    ws = Workspace(spark, "claim-quarantine")
    tagged = QL.claim_reasons(f.claim, f.policy)
    quarantine = ws.table("quarantine/claim")
    quarantine.overwrite(tagged.filter("reason IS NOT NULL").select(*f.claim.columns, "reason"), "quarantine")
    silver = ws.silver("claim")
    accepted = tagged.filter("reason IS NULL").select(*f.claim.columns)
    src = S.claim_to_silver(S.latest_claim(accepted), now)
    silver.overwrite(merge_upsert(silver.read(), src, ["claim_id"], now, guard=S.claim_not_older, check_cardinality=False))
    return quarantine.read()


def approx_distinct_claimants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers with a claim, per policy type (HyperLogLog++)."""
    _, _, policies, claims = _silver(spark, data_dir)
    return AN.approx_distinct_claimants(claims.filter("policy_id IS NOT NULL"), policies)


def claim_amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim amount per policy type."""
    _, _, policies, claims = _silver(spark, data_dir)
    return AN.claim_amount_quantiles(claims, policies)


def approx_top_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies holding at least 1% of the raw claim rows."""
    return AN.heavy_policies(feeds(spark, data_dir).claim)
