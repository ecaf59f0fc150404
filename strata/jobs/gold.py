"""Gold jobs: recompute a report from silver and upsert it into its gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import NOW, Workspace, feeds
from strata.plans import gold as G
from strata.plans import medallion as M


def _silver(spark: SparkSession, data_dir: str, now=NOW):
    f = feeds(spark, data_dir)
    customers = M.silver_customers(f, now)
    policies = M.silver_policies(f, now, customers)
    claims = M.silver_claims(f, now)
    return f, customers, policies, claims


def _upsert(spark: SparkSession, name: str, report: DataFrame, keys: list[str], now) -> DataFrame:
    ws = Workspace(spark, f"gold-{name}")
    table = ws.gold(name)
    table.overwrite(G.store(table.read(), report, keys, now), "merge")
    return table.read()


def gold_claim_analysis(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Mean, largest, smallest amount and distinct claims per policy type, upserted into gold."""
    _, _, policies, claims = _silver(spark, data_dir, now)
    return _upsert(spark, "claim_analysis", G.claim_analysis(claims, policies, now), ["policy_type"], now)


def gold_claims_by_type_status(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Claims and amount per policy type and claim status, upserted into gold."""
    _, _, policies, claims = _silver(spark, data_dir, now)
    report = G.claims_by_type_status(claims, policies, now)
    return _upsert(spark, "claims_by_type_status", report, ["policy_type", "claim_status"], now)


def gold_premium_by_type_month(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Written premium per policy type and start month, upserted into gold."""
    _, _, policies, _ = _silver(spark, data_dir, now)
    report = G.premium_by_type_month(policies, now)
    return _upsert(spark, "premium_by_type_month", report, ["policy_type", "sale_month"], now)


def gold_sales_by_type_month(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Dated claims per policy type and month of loss, all years together, sorted."""
    _, _, policies, claims = _silver(spark, data_dir, now)
    return G.sales_by_type_month(claims, policies)


def gold_types_with_unclaimed_policies(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Policy types that have a policy with no claim."""
    _, _, policies, claims = _silver(spark, data_dir, now)
    return G.types_with_unclaimed_policies(claims, policies)


def _agents(spark: SparkSession, data_dir: str, now=NOW):
    f, _, policies, _ = _silver(spark, data_dir, now)
    return f, policies, M.silver_agent_history(f)


def gold_premium_by_agent_branch(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Premium per branch and agent, crediting each policy to its latest agent."""
    f, policies, agents = _agents(spark, data_dir, now)
    return G.premium_by_agent_branch(policies, f.policy_agent, agents)


def gold_sales_by_agent_branch(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Policies sold per branch and agent."""
    f, policies, agents = _agents(spark, data_dir, now)
    return G.sales_by_agent_branch(policies, f.policy_agent, agents)
