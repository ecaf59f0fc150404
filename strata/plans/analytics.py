"""Analytical reports over the silver layer and the raw feeds.

Patterns used throughout, so the reports hold up when one policy (the group
plan) or one customer carries a large share of the claims:

* claims are aggregated per ``policy_id`` before they meet policies, so the
  hot policy is collapsed by partial aggregation on the map side;
* single claims that must meet policies do so in a hash join, which lets the
  hot policy's claims stream past instead of sorting them in one task;
* rankings that keep "the top k, ties included" find the k-th value with a
  distributed top-k and rank only the rows at or above it;
* calendar reports use difference arrays (+1 at the first month, -1 after the
  last) and a running sum over months, so work is linear in policies rather
  than in policy-months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import changed, date_to_text, month_text, parse_id_text, utc_date
from strata.operators.latest import greatest_first, latest_per_key
from strata.session import checkpoint_root

DECIDED = ("Approved", "Rejected")
DAY_MICROS = 86_400_000_000.0


def settlement_lag(versions: DataFrame, claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Days from a claim's first version to its first decision, per policy type."""
    per_claim = versions.groupBy("claim_id").agg(
        F.min("LastUpdatedTimeStamp").alias("first_seen"),
        F.min(F.when(F.col("claim_status").isin(list(DECIDED)), F.col("LastUpdatedTimeStamp"))).alias("decided_at"),
    ).filter(F.col("decided_at").isNotNull())
    typed = (
        per_claim.join(claims.select("claim_id", "policy_id"), "claim_id")
        .join(policies.select("policy_id", "policy_type").hint("shuffle_hash"), "policy_id")
        .filter(F.col("policy_type").isNotNull())
    )
    lag = (F.unix_micros("decided_at") - F.unix_micros("first_seen")) / F.lit(DAY_MICROS)
    return typed.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("decided_claims"),
        F.avg(lag).alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )


def status_transitions(versions: DataFrame) -> DataFrame:
    """Counts of consecutive status pairs across each claim's distinct versions."""
    cols = ["claim_id", "LastUpdatedTimeStamp", "claim_status", "claim_amount", "policy_id", "date_of_claim"]
    w = Window.partitionBy("claim_id").orderBy(*cols[1:])
    # Sorted by all their columns, repeats of a version follow each other.
    pairs = versions.repartition("claim_id").select(
        F.lag("claim_status").over(w).alias("from_status"), F.col("claim_status").alias("to_status"), F.row_number().over(w).alias("_k"),
        changed({c: F.col(c) for c in cols}, {c: F.lag(c).over(w) for c in cols}, null_safe=True).alias("_new"))
    return pairs.filter((F.col("_k") > 1) & F.col("_new")).groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("transitions"))


def reopen_rate(versions: DataFrame, claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Decided claims that later went back to 'Pending', per policy type and
    year of the first decision.

    Versions are the accepted claim versions without repeats, ordered per
    claim by version time (ties by status, then amount); a claim is reopened
    when a 'Pending' version follows an 'Approved' or 'Rejected' one.
    """
    cols = ["claim_id", "LastUpdatedTimeStamp", "claim_status", "claim_amount"]
    v = versions.select(*cols).repartition("claim_id").dropDuplicates()
    w = Window.partitionBy("claim_id").orderBy("LastUpdatedTimeStamp", "claim_status", "claim_amount")
    decided = F.col("claim_status").isin(list(DECIDED))
    v = v.withColumn("_seen_decision", F.max(decided.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, -1)))
    per_claim = v.groupBy("claim_id").agg(
        F.min(F.when(decided, F.col("LastUpdatedTimeStamp"))).alias("first_decision"),
        F.max(((F.col("claim_status") == "Pending") & (F.col("_seen_decision") == 1)).cast("int")).alias("reopened"),
    ).filter(F.col("first_decision").isNotNull())
    typed = per_claim.join(claims.select("claim_id", "policy_id"), "claim_id").join(
        policies.select("policy_id", "policy_type").hint("shuffle_hash"), "policy_id"
    ).filter(F.col("policy_type").isNotNull())
    return typed.groupBy("policy_type", F.year(utc_date("first_decision")).cast("int").alias("decision_year")).agg(
        F.count(F.lit(1)).alias("decided_claims"),
        F.sum(F.coalesce("reopened", F.lit(0))).cast("bigint").alias("reopened_claims"),
    ).withColumn("reopen_rate", F.col("reopened_claims") / F.col("decided_claims"))


def claims_per_policy(claims: DataFrame, status: str | None = None) -> DataFrame:
    """(policy_id, claim count, amount) with the hot policy collapsed map-side."""
    c = claims if status is None else claims.filter(F.col("claim_status") == F.lit(status))
    return c.groupBy("policy_id").agg(
        F.count("claim_id").alias("claims"), F.sum("claim_amount").alias("claimed_amount")
    )


def customer_claim_frequency(customers: DataFrame, policies: DataFrame, claims: DataFrame) -> DataFrame:
    per_policy = claims_per_policy(claims)
    pol = policies.select("policy_id", "customer_id").join(per_policy, "policy_id", "left")
    per_customer = pol.groupBy("customer_id").agg(
        F.count("policy_id").alias("policies"),
        F.sum("claims").alias("claims"),
        F.sum("claimed_amount").alias("claimed_amount"),
    )
    out = customers.select("customer_id").join(per_customer, "customer_id", "left")
    return out.select(
        "customer_id",
        F.coalesce("policies", F.lit(0)).cast("bigint").alias("policies"),
        F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"),
        F.coalesce("claimed_amount", F.lit(0.0)).cast("double").alias("claimed_amount"),
    )


def exposure_by_month(policies: DataFrame, first_month: dt.date = dt.date(2016, 1, 1), last_month: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Policies in force (and their premium) per month and policy type.

    A policy is in force in month m when it starts before m ends and ends
    after m begins: the months from its start month to the month of the
    instant just before its end, clipped to the report range.
    """
    lo, hi = F.lit(first_month), F.lit(last_month)
    p = policies.filter(F.col("policy_type").isNotNull()).select(
        "policy_type",
        F.col("premium").cast("bigint").alias("premium"),
        F.greatest(F.trunc(utc_date("start_date"), "month"), lo).alias("m0"),
        F.least(
            F.trunc(utc_date(F.col("end_date") - F.expr("INTERVAL 1 MICROSECOND")), "month"), hi
        ).alias("m1"),
    ).filter(F.col("m0") <= F.col("m1"))
    starts = p.select("policy_type", F.col("m0").alias("month"), F.lit(1).alias("d"), F.col("premium").alias("dp"))
    ends = p.select("policy_type", F.add_months("m1", 1).alias("month"), F.lit(-1).alias("d"), (-F.col("premium")).alias("dp"))
    deltas = starts.unionByName(ends).groupBy("policy_type", "month").agg(
        F.sum("d").alias("d"), F.sum("dp").alias("dp")
    )
    grid = deltas.select("policy_type").distinct().select(
        "policy_type", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    w = Window.partitionBy("policy_type").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    run = grid.join(deltas, ["policy_type", "month"], "left").select(
        "policy_type", "month",
        F.sum(F.coalesce("d", F.lit(0))).over(w).alias("in_force"),
        F.sum(F.coalesce("dp", F.lit(0))).over(w).alias("in_force_premium"),
    )
    return run.filter(F.col("in_force") > 0).select(
        month_text("month").alias("month"), "policy_type",
        F.col("in_force").cast("bigint").alias("in_force"),
        F.col("in_force_premium").cast("bigint").alias("in_force_premium"),
    )


def top_within(df: DataFrame, group: str, measure: str, k: int, rank_col: str) -> DataFrame:
    """Rows ranked at most ``k`` by ``measure`` (descending) within ``group``; equal
    values share a rank. Catalyst adds a partial window-group limit before the
    shuffle, so a large group sends at most its top rows per partition."""
    w = Window.partitionBy(group).orderBy(F.col(measure).desc())
    return df.withColumn(rank_col, F.rank().over(w).cast("int")).filter(F.col(rank_col) <= k)


def top_k_with_ties(df: DataFrame, measure: str, k: int, rank_col: str) -> DataFrame:
    """Global top ``k`` by ``measure`` (descending), ties at the cut included.

    The k-th largest value comes from a distributed top-k (k rows per task);
    only rows at or above it are ranked, through a histogram of their values
    that holds at most k rows.
    """
    cut = df.select(measure).orderBy(F.col(measure).desc()).limit(k).agg(F.min(measure)).scalar()
    top = df.filter(F.col(measure) >= cut)
    hist = top.groupBy(measure).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(measure).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(measure, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col))
    return top.join(F.broadcast(ranks), measure)


def top_policies_by_claims(claims: DataFrame, policies: DataFrame, k: int = 20) -> DataFrame:
    per = claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("claim_amount").alias("total_claim_amount")
    )
    top = top_k_with_ties(per, "claim_count", k, "claim_rank")
    return top.join(policies.select("policy_id", "policy_type"), "policy_id", "left").select(
        "policy_id", "policy_type", "claim_count", F.col("total_claim_amount").cast("double"), "claim_rank"
    )


def agent_top_by_premium(premium_by_agent: DataFrame, k: int = 3) -> DataFrame:
    return top_within(premium_by_agent, "branch_id", "total_premium", k, "premium_rank").select(
        "branch_id", "agent_id", "total_premium", "premium_rank"
    )


def branch_rank_by_premium(premium_by_agent: DataFrame, branches: DataFrame) -> DataFrame:
    """Branches by total premium. The ranking window holds one row per branch
    (a master list that does not grow with policies), so one task ranks them."""
    per = premium_by_agent.groupBy("branch_id").agg(F.sum("total_premium").alias("total_premium"))
    named = per.join(branches.select("branch_id", "branch_country", "branch_city"), "branch_id", "left")
    w = Window.orderBy(F.col("total_premium").desc())
    return named.select(
        "branch_id", "branch_country", "branch_city", F.col("total_premium").cast("bigint"),
        F.rank().over(w).cast("int").alias("branch_rank"),
    )


def status_as_of(claim_feed: DataFrame, policy_feed: DataFrame, as_of, accept, latest) -> DataFrame:
    """Each claim as known at the end of ``as_of``: only drops up to that day count."""
    day = F.lit(as_of)
    known = claim_feed.filter(F.col("load_date") <= day)
    parents = policy_feed.filter(F.col("load_date") <= day)
    return latest(accept(known, parents)).select(
        "claim_id", "policy_id", "claim_amount", "claim_status", "LastUpdatedTimeStamp"
    )


def policy_customer_orphans(policy_feed: DataFrame, customer_feed: DataFrame, customers: DataFrame) -> DataFrame:
    pairs = policy_feed.filter(F.col("policy_id").isNotNull() & F.col("customer_id").isNotNull()).select(
        "policy_id", "customer_id"
    ).distinct()
    orphans = pairs.join(customers.select("customer_id"), "customer_id", "left_anti")
    delivered = customer_feed.select(parse_id_text("customer_id").alias("customer_id")).filter(
        F.col("customer_id").isNotNull()
    ).distinct().withColumn("_seen", F.lit(True))
    return orphans.join(delivered, "customer_id", "left").select(
        "policy_id", "customer_id",
        F.when(F.col("_seen"), F.lit("customer_rejected")).otherwise(F.lit("customer_missing")).alias("reason"),
    )


def claim_policy_period_check(claims: DataFrame, policies: DataFrame) -> DataFrame:
    p = policies.select("policy_id", utc_date("start_date").alias("start_date"), utc_date("end_date").alias("end_date"))
    j = claims.filter(F.col("date_of_claim").isNotNull()).select("claim_id", "policy_id", "date_of_claim").join(p.hint("shuffle_hash"), "policy_id")
    return j.filter((F.col("date_of_claim") < F.col("start_date")) | (F.col("date_of_claim") > F.col("end_date"))).select(
        "claim_id", "policy_id", "date_of_claim", "start_date", "end_date"
    )


def loss_ratio_by_type_year(policies: DataFrame, claims: DataFrame) -> DataFrame:
    approved = claims_per_policy(claims, "Approved").select("policy_id", F.col("claimed_amount").alias("approved"))
    p = policies.filter(F.col("policy_type").isNotNull()).select(
        "policy_id", "policy_type", F.year(utc_date("start_date")).alias("start_year"), F.col("premium").cast("bigint").alias("premium")
    ).join(approved, "policy_id", "left")
    g = p.groupBy("policy_type", "start_year").agg(
        F.sum("premium").alias("written_premium"),
        F.coalesce(F.sum("approved"), F.lit(0.0)).cast("double").alias("approved_amount"),
    )
    return g.select(
        "policy_type", F.col("start_year").cast("int"), "written_premium", "approved_amount",
        (F.col("approved_amount") / F.col("written_premium")).alias("loss_ratio"),
    )


def premium_by_country(policies: DataFrame, customers: DataFrame) -> DataFrame:
    j = policies.select("customer_id", "premium").join(customers.select("customer_id", "country"), "customer_id")
    return j.groupBy("country").agg(
        F.count(F.lit(1)).alias("policies"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(F.col("premium").cast("bigint")).alias("total_premium"),
    )


def claim_latest_version(claim_feed: DataFrame) -> DataFrame:
    """Newest raw row per claim, no validation beyond a claim id and a version time."""
    rows = claim_feed.filter(F.col("claim_id").isNotNull() & F.col("LastUpdatedTimeStamp").isNotNull())
    order = greatest_first("LastUpdatedTimeStamp", "load_date", "claim_status", "claim_amount", "policy_id", "date_of_claim")
    return latest_per_key(rows, ["claim_id"], order)


def claim_date_text(claim_feed: DataFrame) -> DataFrame:
    d = utc_date("date_of_claim")
    return claim_feed.select(
        "claim_id", "LastUpdatedTimeStamp", "load_date", d.alias("claim_date"), date_to_text(d).alias("date_text")
    )


def approx_distinct_claimants(claims: DataFrame, policies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers with a claim, per policy type."""
    j = claims.select("policy_id").join(policies.select("policy_id", "policy_type", "customer_id").hint("shuffle_hash"), "policy_id")
    return j.filter(F.col("policy_type").isNotNull()).groupBy("policy_type").agg(
        F.approx_count_distinct("customer_id", rsd).alias("claimants")
    )


def claim_amount_quantiles(claims: DataFrame, policies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of claim amount per policy type
    (rank error at most 1/accuracy of the group)."""
    j = claims.select("policy_id", "claim_amount").join(policies.select("policy_id", "policy_type").hint("shuffle_hash"), "policy_id")
    q = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], accuracy)
    g = j.filter(F.col("policy_type").isNotNull()).groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("claims"), q.alias("_q")
    )
    return g.select(
        "policy_type", "claims",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def heavy_policies(claim_feed: DataFrame, share: float = 0.01) -> DataFrame:
    """Policies holding at least ``share`` of all raw claim rows, with their row count.

    One pass over the raw rows: they are counted per policy with partial
    aggregation (a hot policy becomes one row per task before the shuffle)
    and the per-policy counts are checkpointed; the total (NULL policy
    included) and the cut are then taken from those counts.
    """
    checkpoint_root(claim_feed.sparkSession)
    counts = claim_feed.groupBy("policy_id").agg(F.count(F.lit(1)).alias("est_rows")).checkpoint()
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.filter(F.col("policy_id").isNotNull() & (F.col("est_rows") >= F.lit(share) * total)).select(
        "policy_id", "est_rows"
    )
