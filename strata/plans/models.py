"""Claim scoring: a learned approval model and a rule-based fraud score.

Both work on silver claims joined to their silver policy. Features are
plain column expressions (ratios of the amount to coverage and premium,
timing against the cover period, the policy type), computed by Spark;
training and scoring use Spark ML, so the data never leaves the cluster.
Policies are hashed for the join, so that the claims of one large policy are
never sorted in one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import utc_date

NUMERIC_FEATURES = [
    "log_amount", "log_amount_to_coverage", "log_amount_to_premium", "amount_to_coverage",
    "amount_to_premium", "years_since_start", "early_claim", "outside_cover", "report_delay_days",
]


def claim_features(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Silver claims with model features; every claim with a silver policy."""
    p = policies.select(
        "policy_id", "policy_type", "premium", "start_date", "end_date",
        F.trim("coverage_amount").try_cast("double").alias("coverage"),
    )
    j = claims.join(p.hint("shuffle_hash"), "policy_id")
    amount = F.col("claim_amount")
    since = F.datediff(F.col("date_of_claim"), utc_date("start_date"))
    return j.select(
        "claim_id", "policy_id", "claim_status", F.coalesce("policy_type", F.lit("unknown")).alias("policy_type"),
        F.log1p(amount).alias("log_amount"),
        F.log1p(amount / F.col("coverage")).alias("log_amount_to_coverage"),
        F.log1p(amount / F.col("premium")).alias("log_amount_to_premium"),
        (amount / F.col("coverage")).alias("amount_to_coverage"),
        (amount / F.col("premium")).alias("amount_to_premium"),
        (since / F.lit(365.0)).alias("years_since_start"),
        (since < 60).cast("double").alias("early_claim"),
        ((F.col("date_of_claim") < utc_date("start_date")) | (F.col("date_of_claim") > utc_date("end_date")))
        .cast("double").alias("outside_cover"),
        F.datediff(utc_date("LastUpdatedTimeStamp"), F.col("date_of_claim")).cast("double")
        .alias("report_delay_days"),
    ).na.fill(0.0, NUMERIC_FEATURES)


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="policy_type", outputCol="type_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["type_idx"], outputCols=["type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=NUMERIC_FEATURES + ["type_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="approved", maxIter=50, regParam=0.001),
    ])


def approval_scores(claims: DataFrame, policies: DataFrame, folds: int = 3) -> DataFrame:
    """Out-of-fold approval scores for decided claims (Approved / Rejected).

    Examples are split into ``folds`` by a hash of the claim id; each fold is
    scored by a model trained on the others, so no example scores itself.
    """
    ex = claim_features(claims, policies).filter(F.col("claim_status").isin("Approved", "Rejected"))
    ex = ex.withColumn("approved", (F.col("claim_status") == "Approved").cast("int")).withColumn(
        "_fold", F.pmod(F.xxhash64("claim_id"), F.lit(folds))
    ).drop("claim_status").checkpoint()
    out = None
    for k in range(folds):
        model = _pipeline().fit(ex.filter(F.col("_fold") != k).withColumn("approved", F.col("approved").cast("double")))
        scored = model.transform(ex.filter(F.col("_fold") == k)).select(
            "claim_id", "approved", vector_to_array("probability")[1].alias("score")
        )
        out = scored if out is None else out.unionByName(scored)
    return out


def fraud_scores(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """A 0-1 fraud score from transparent signals, with the signals that fired.

    Signals: the amount is large against the cover (over a quarter of it) or
    against the premium (over ten times); the loss falls in the first 30 days
    of cover or outside it; the report comes more than 90 days after the
    loss; the policy has an unusual number of claims (over twice its type's
    mean per policy with claims). Type means meet policies, never single claims.
    """
    per_policy = claims.groupBy("policy_id").agg(F.count(F.lit(1)).alias("policy_claims")).join(
        policies.select("policy_id", F.coalesce("policy_type", F.lit("unknown")).alias("type")), "policy_id")
    type_mean = per_policy.groupBy("type").agg(F.avg("policy_claims").alias("type_mean_claims"))
    frequent = per_policy.join(type_mean, "type").select(
        "policy_id", (F.col("policy_claims") > 2 * F.col("type_mean_claims")).alias("frequent_claimant"))
    f = claim_features(claims, policies).join(frequent.hint("shuffle_hash"), "policy_id")
    signals = {
        "large_vs_cover": F.col("amount_to_coverage") > 0.25,
        "large_vs_premium": F.col("amount_to_premium") > 10,
        "early_in_cover": F.col("years_since_start") * 365 < 30,
        "outside_cover": F.col("outside_cover") > 0,
        "late_report": F.col("report_delay_days") > 90,
        "frequent_claimant": F.col("frequent_claimant"),
    }
    weights = {"large_vs_cover": 0.3, "large_vs_premium": 0.2, "early_in_cover": 0.15, "outside_cover": 0.2,
               "late_report": 0.05, "frequent_claimant": 0.1}
    score = sum(F.when(c, F.lit(w)).otherwise(F.lit(0.0)) for (n, c), w in zip(signals.items(), weights.values()))
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in signals.items()]), lambda x: x.isNotNull())
    return f.select("claim_id", "policy_id", F.round(score, 4).alias("fraud_score"), reasons.alias("signals"))
