"""Identity clusters, approval model, fraud score and the approximate reports."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from strata.jobs import analytics as AJ
from strata.jobs import duckdb_sql as Q
from strata.jobs import models as J
from strata.operators.graph import connected_components
from strata.plans.identity import identity_clusters
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_sql(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same_rows(J.customer_identity_clusters(spark, data_dir).collect(),
                     duck_rows(data_dir, Q.CUSTOMER_IDENTITY_CLUSTERS_SQL))


def test_identity_links_ignore_case_spacing_and_punctuation(spark):
    # Made-up customers for the test.
    rows = [
        (1, " Ann@Example.COM ", "555-000-0001"),
        (2, "ann@example.com", None),
        (3, None, "(555) 000 0001"),
        (4, "", "555"),
        (5, "other@example.com", "5550000009"),
        (6, "OTHER@example.com\t", None),
        (7, None, None),
    ]
    df = spark.createDataFrame(rows, "customer_id bigint, email string, phone string")
    got = {(r.customer_id, r.cluster_id, r.cluster_size) for r in identity_clusters(df).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 2), (6, 5, 2)}


def test_components_on_a_long_chain(spark):
    n = 200
    nodes = spark.range(n).select(F.col("id").alias("node"))
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    comp = connected_components(nodes, edges)
    assert comp.agg(F.countDistinct("component")).first()[0] == 1
    assert comp.agg(F.max("component")).first()[0] == 0


def test_approval_model_scores_held_out_examples(spark):
    data_dir = f"{data_root()}/sf0.01"
    out = J.claim_approval_model(spark, data_dir)
    rows = out.count()
    assert rows == out.select("claim_id").distinct().count()
    assert out.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="approved").evaluate(
        out.withColumn("approved", F.col("approved").cast("double"))
    )
    assert auc >= 0.70


def test_fraud_scores_are_bounded(spark):
    out = J.claim_fraud_score(spark, f"{data_root()}/sf0.001")
    assert out.filter((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    assert out.count() == out.select("claim_id").distinct().count()


def test_approximate_reports_within_bounds(spark):
    data_dir = f"{data_root()}/sf0.01"
    exact = dict(duck_rows(data_dir, f"""
        WITH {Q.SILVER_CTES}
        SELECT p.policy_type, count(DISTINCT p.customer_id) FROM silver_claim c JOIN silver_policy p USING (policy_id)
        WHERE p.policy_type IS NOT NULL GROUP BY 1"""))
    approx = {r.policy_type: r.claimants for r in AJ.approx_distinct_claimants(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v

    groups = {}
    for t, a in duck_rows(data_dir, f"""
            WITH {Q.SILVER_CTES}
            SELECT p.policy_type, c.claim_amount FROM silver_claim c JOIN silver_policy p USING (policy_id)
            WHERE p.policy_type IS NOT NULL"""):
        groups.setdefault(t, []).append(a)
    for r in AJ.claim_amount_quantiles_by_type(spark, data_dir).collect():
        values = sorted(groups[r.policy_type])
        n = len(values)
        assert r.claims == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)

    counts = dict(duck_rows(data_dir, "SELECT policy_id, count(*) FROM claim_feed GROUP BY 1"))
    total = sum(counts.values())
    got = {r.policy_id: r.est_rows for r in AJ.approx_top_policies(spark, data_dir).collect()}
    for pid, c in counts.items():
        if pid is not None and c >= 0.01 * total:
            assert pid in got
    for pid, est in got.items():
        assert counts[pid] >= 0.005 * total
        assert abs(est - counts[pid]) <= 0.005 * total
