"""Gold reports over silver claims, policies and agents.

Claims refer to policies, and one group plan can hold a large share of all
claims. Reports therefore aggregate claims per policy first, which collapses the
hot policy on the map side, and join the per-policy result to policies instead
of every claim row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import month_text, utc_date
from strata.operators.latest import greatest_first, latest_per_key
from strata.operators.merge import merge_aggregate


def claims_per_policy(claims: DataFrame, policies: DataFrame, *keys) -> DataFrame:
    """Measures of silver claims per policy (and ``keys``) with the policy's type.

    Claims of unknown policies drop out.
    """
    amount = F.col("claim_amount")
    per = claims.groupBy("policy_id", *keys).agg(
        F.count(F.lit(1)).alias("claims"), F.sum(amount.cast("double")).alias("total"),
        F.count(amount).alias("amounts"), F.max(amount).alias("largest"), F.min(amount).alias("smallest"),
    )
    return per.join(policies.select("policy_id", "policy_type"), "policy_id")


def claim_analysis(claims: DataFrame, policies: DataFrame, now) -> DataFrame:
    """Mean, largest, smallest claim amount and number of claims per non-null policy type."""
    per = claims_per_policy(claims, policies.filter(F.col("policy_type").isNotNull()))
    return per.groupBy("policy_type").agg(
        F.try_divide(F.sum("total"), F.sum("amounts")).alias("avg_claim_amount"),
        F.max("largest").cast("double").alias("max_claim_amount"),
        F.min("smallest").cast("double").alias("min_claim_amount"),
        F.sum("claims").alias("total_claims"),
    ).withColumn("updated_timestamp", F.lit(now).cast("timestamp"))


def claims_by_type_status(claims: DataFrame, policies: DataFrame, now) -> DataFrame:
    """Number and total amount of claims per non-null policy type and claim status."""
    per = claims_per_policy(claims, policies.filter(F.col("policy_type").isNotNull()), "claim_status")
    return per.groupBy("policy_type", "claim_status").agg(
        F.sum("claims").alias("total_claim"), F.sum("total").alias("total_claim_amount"),
    ).withColumn("updated_timestamp", F.lit(now).cast("timestamp"))


def sales_by_type_month(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Dated claims per policy type (NULL a group) and month number, all years together, sorted."""
    month = F.month("date_of_claim").cast("int").alias("sale_month")
    per = claims_per_policy(claims.filter(F.col("date_of_claim").isNotNull()), policies, month)
    return (
        per.groupBy("policy_type", "sale_month").agg(F.sum("claims").alias("total_sales"))
        .orderBy(F.col("policy_type").asc_nulls_first(), F.col("sale_month").asc())
    )


def types_with_unclaimed_policies(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per policy type that has a policy with no claim; the count is over the
    missing claims, so it is always 0 and the month always NULL."""
    claimed = claims.select("policy_id").filter(F.col("policy_id").isNotNull()).distinct()
    unclaimed = policies.join(claimed, "policy_id", "left_anti")
    return unclaimed.select("policy_type").distinct().select(
        "policy_type",
        F.lit(None).cast("int").alias("sale_month"),
        F.lit(0).cast("bigint").alias("total_sales"),
    )


def premium_by_type_month(policies: DataFrame, now) -> DataFrame:
    """Written premium per policy type (NULL a group) and start month ``yyyy-MM``."""
    return policies.groupBy("policy_type", month_text(utc_date("start_date")).alias("sale_month")).agg(
        F.sum(F.col("premium").cast("bigint")).alias("total_premium")
    ).withColumn("updated_timestamp", F.lit(now).cast("timestamp"))


def policy_agent(links: DataFrame) -> DataFrame:
    """The agent credited with each policy: among links with an agent, the latest
    ``assigned_at`` (NULL lowest), ties to the larger agent id."""
    return latest_per_key(
        links.filter(F.col("agent_id").isNotNull()), ["policy_id"], greatest_first("assigned_at", "agent_id")
    ).select("policy_id", "agent_id")


def policies_with_agent(policies: DataFrame, links: DataFrame, agents: DataFrame) -> DataFrame:
    """Silver policies with their credited agent and that agent's current branch."""
    current = agents.filter(F.col("flag") == 1).select("agent_id", "branch_id")
    credited = policy_agent(links).join(current, "agent_id", "inner")
    return policies.select("policy_id", "premium").join(credited, "policy_id", "inner")


def premium_by_agent_branch(policies: DataFrame, links: DataFrame, agents: DataFrame) -> DataFrame:
    return policies_with_agent(policies, links, agents).groupBy("branch_id", "agent_id").agg(
        F.sum(F.col("premium").cast("bigint")).alias("total_premium")
    )


def sales_by_agent_branch(policies: DataFrame, links: DataFrame, agents: DataFrame) -> DataFrame:
    return policies_with_agent(policies, links, agents).groupBy("branch_id", "agent_id").agg(
        F.count_distinct("policy_id").alias("total_sales")
    )


def store(target: DataFrame, report: DataFrame, keys: list[str], now) -> DataFrame:
    """Upsert a recomputed report into its gold table (next state)."""
    return merge_aggregate(target, report.select(*target.columns), keys, now)
