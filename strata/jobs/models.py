"""Identity, approval and fraud jobs over the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import NOW, feeds
from strata.plans import medallion as M
from strata.plans.identity import identity_clusters
from strata.plans.models import approval_scores, fraud_scores


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers grouped into parties linked by a shared email or phone."""
    return identity_clusters(M.silver_customers(feeds(spark, data_dir), NOW))


def claim_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold approval probability of every decided silver claim."""
    f = feeds(spark, data_dir)
    return approval_scores(M.silver_claims(f, NOW), M.silver_policies(f, NOW))


def claim_fraud_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based fraud score of every silver claim with a silver policy."""
    f = feeds(spark, data_dir)
    return fraud_scores(M.silver_claims(f, NOW), M.silver_policies(f, NOW))
