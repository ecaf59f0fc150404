"""One wide view of every claim, readable by name from plain SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.plans import gold as G
from strata.plans import medallion as M
from strata.sinks.named import NamedTables, TableSpec
from strata.sources.feeds import Feeds

VIEW = "claim_detail"
_SPECS = {
    "silver_claim": TableSpec(schemas.SILVER["claim"], key="claim_id"),
    "silver_policy": TableSpec(schemas.SILVER["policy"], key="policy_id"),
    "silver_customer": TableSpec(schemas.SILVER["customer"], key="customer_id"),
    "silver_branch": TableSpec(schemas.SILVER["branch"]),
}


def policy_sellers(links: DataFrame, agents: DataFrame) -> DataFrame:
    """(policy_id, agent_id, agent_name, branch_id): the credited agent of each policy, as currently recorded."""
    current = agents.filter("flag = 1").select("agent_id", "agent_name", "branch_id")
    return G.policy_agent(links).join(current, "agent_id").select("policy_id", "agent_id", "agent_name", "branch_id")


def publish_claim_detail(spark: SparkSession, feeds: Feeds, database: str, root: str, now) -> str:
    """Fill the named tables below the view and (re)create it; returns its name.

    Policies meet their customer, agent and branch first, one row per policy, so
    that a claim needs a single lookup and is never multiplied or lost.
    """
    sellers = policy_sellers(feeds.policy_agent, M.silver_agent_history(feeds))
    tables = NamedTables(spark, database, root, _SPECS | {"policy_seller": TableSpec(sellers.schema, key="policy_id")})
    tables.replace("silver_claim", M.silver_claims(feeds, now))
    tables.replace("silver_customer", M.silver_customers(feeds, now))
    tables.replace("silver_policy", M.silver_policies(feeds, now, tables.read("silver_customer")))
    tables.replace("silver_branch", M.silver_branches(feeds, now))
    tables.replace("policy_seller", sellers)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {database}.{VIEW} AS
        SELECT c.claim_id, c.date_of_claim, c.claim_amount, c.claim_status, c.LastUpdatedTimeStamp, c.policy_id,
               p.policy_type, p.premium, p.customer_id, p.country, p.city,
               p.agent_id, p.agent_name, p.branch_id, p.branch_country, p.branch_city
        FROM {database}.silver_claim c LEFT JOIN (
            SELECT p.policy_id, p.policy_type, p.premium, p.customer_id, u.country, u.city,
                   s.agent_id, s.agent_name, s.branch_id, b.branch_country, b.branch_city
            FROM {database}.silver_policy p
            LEFT JOIN {database}.silver_customer u ON u.customer_id = p.customer_id
            LEFT JOIN {database}.policy_seller s ON s.policy_id = p.policy_id
            LEFT JOIN {database}.silver_branch b ON b.branch_id = s.branch_id
        ) p ON p.policy_id = c.policy_id""")
    return f"{database}.{VIEW}"
