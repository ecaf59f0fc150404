"""Data-quality views of the silver cleansing: reasons, quarantines and counts.

Every feed row gets the name of the first silver rule it fails (NULL when
accepted). Parent checks become boolean columns through a left join against
the distinct parent keys, so no row is multiplied or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import with_reason
from strata.plans import silver as S

ENTITY_RULES = {
    "branch": ["id_missing"],
    "agent": ["id_missing", "branch_unknown", "phone_length"],
    "customer": ["id_invalid", "gender_invalid", "date_invalid", "registration_not_after_birth"],
    "policy": ["id_missing", "customer_unknown", "premium_not_positive", "coverage_not_positive", "end_not_after_start"],
    "claim": ["required_missing", "amount_not_positive", "policy_unknown"],
}


def branch_reasons(branch_feed: DataFrame) -> DataFrame:
    return with_reason(branch_feed, S.branch_rules())


def agent_reasons(agent_feed: DataFrame, branch_feed: DataFrame) -> DataFrame:
    return with_reason(S.known(agent_feed, branch_feed, "branch_id", "_branch_known"), S.agent_rules())


def customer_reasons(customer_feed: DataFrame) -> DataFrame:
    return with_reason(S.customer_typed(customer_feed), S.customer_rules())


def policy_reasons(policy_feed: DataFrame, customers: DataFrame) -> DataFrame:
    return with_reason(S.known(policy_feed, customers, "customer_id", "_customer_known"), S.policy_rules())


def claim_reasons(claim_feed: DataFrame, policy_feed: DataFrame) -> DataFrame:
    return with_reason(S.known(claim_feed, policy_feed, "policy_id", "_policy_known"), S.claim_rules())


def reject_report(spark: SparkSession, tagged: dict[str, DataFrame]) -> DataFrame:
    """Rows per entity and first failed rule; every rule listed, zeros included."""
    counts = None
    for entity, df in tagged.items():
        c = df.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).withColumn("entity", F.lit(entity))
        counts = c if counts is None else counts.unionByName(c)
    totals = counts.groupBy("entity").agg(F.sum("n").alias("input_rows"))
    rules = spark.createDataFrame(
        [(e, r) for e, rs in ENTITY_RULES.items() for r in rs], "entity string, rule string"
    )
    rejected = counts.filter(F.col("reason").isNotNull()).withColumnRenamed("reason", "rule")
    out = rules.join(rejected, ["entity", "rule"], "left").join(totals, "entity", "left")
    return out.select(
        "entity", "rule",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.coalesce("input_rows", F.lit(0)).cast("bigint").alias("input_rows"),
    )
