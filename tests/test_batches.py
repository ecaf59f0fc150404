"""Silver merges over two batches: arrival order does not change the business
columns, and policy updates keep their insert stamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.plans import medallion as M
from strata.plans import silver as S
from strata.schemas import SILVER_CLAIM, SILVER_POLICY
from strata.sources.feeds import Feeds
from tests.conftest import data_root
from tests.helpers import assert_same_rows

N1 = dt.datetime(2024, 11, 28, 12, 0, 0)
N2 = dt.datetime(2024, 11, 29, 12, 0, 0)
CLAIM_COLS = ["claim_id", "policy_id", "date_of_claim", "claim_amount", "claim_status", "LastUpdatedTimeStamp"]


def test_claim_batches_in_reverse_order_equal_one_batch(spark):
    f = Feeds(spark, f"{data_root()}/odd")
    claims = f.claim
    cut = F.col("LastUpdatedTimeStamp") < F.lit(dt.datetime(2021, 1, 1))
    early = claims.filter(cut)
    late = claims.filter(~F.coalesce(cut, F.lit(False)))
    t = spark.createDataFrame([], SILVER_CLAIM)
    t = S.upsert_claim(t, late, f.policy, N1)
    t = S.upsert_claim(t, early, f.policy, N2)
    one = M.silver_claims(f, N1)
    assert_same_rows(t.select(*CLAIM_COLS).collect(), [tuple(r) for r in one.select(*CLAIM_COLS).collect()])


def test_policy_update_keeps_insert_stamp(spark):
    f = Feeds(spark, f"{data_root()}/odd")
    customers = M.silver_customers(f, N1)
    days = f.policy.select(F.percentile_approx("load_date", 0.5)).first()[0]
    first = f.policy.filter(F.col("load_date") <= F.lit(days))
    second = f.policy.filter(F.col("load_date") > F.lit(days))
    t = spark.createDataFrame([], SILVER_POLICY)
    t = S.upsert_policy(t, first, customers, N1)
    t = S.upsert_policy(t, second, customers, N2)
    one = M.silver_policies(f, N1, customers)
    cols = S.POLICY_COLUMNS
    assert_same_rows(t.select(*cols).collect(), [tuple(r) for r in one.select(*cols).collect()])
    first_ids = S.latest_policy(S.accept_policy(first, customers)).select("policy_id")
    stamps = t.join(first_ids, "policy_id").select("merge_timestamp").distinct().collect()
    assert [r[0] for r in stamps] == [N1]
