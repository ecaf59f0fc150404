"""Silver jobs: land the feed in bronze, upsert the pending rows into silver,
then acknowledge bronze (silver is written first, so a retry is safe)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import SILVER_OUTPUT_COLUMNS, NOW, Workspace, feeds
from strata.operators.history import scd2_replay
from strata.plans import bronze as B
from strata.plans import medallion as M
from strata.plans import silver as S
from strata.plans.daily import MedallionTables, run_days
from strata.schemas import PENDING_FLAG


def _land(ws: Workspace, entity: str, df: DataFrame):
    table = ws.bronze(entity)
    B.replace_table(table, df, PENDING_FLAG.get(entity))
    return table


def run_branch(ws: Workspace, bronze, now) -> DataFrame:
    silver = ws.silver("branch")
    nxt = S.upsert_branch(silver.read(), B.pending_rows(bronze.read(), "Flag"), now)
    silver.overwrite(nxt, "merge")
    B.acknowledge(bronze, "Flag")
    return silver.read()


def run_customer(ws: Workspace, bronze, now) -> DataFrame:
    silver = ws.silver("customer")
    nxt = S.upsert_customer(silver.read(), B.pending_rows(bronze.read(), "Flag"), now)
    silver.overwrite(nxt, "merge")
    B.acknowledge(bronze, "Flag")
    return silver.read()


def run_policy(ws: Workspace, bronze, customers: DataFrame, now) -> DataFrame:
    silver = ws.silver("policy")
    nxt = S.upsert_policy(silver.read(), B.pending_rows(bronze.read(), "Merge_Flag"), customers, now)
    silver.overwrite(nxt, "merge")
    B.acknowledge(bronze, "Merge_Flag")
    return silver.read()


def run_claim(ws: Workspace, bronze, bronze_policies: DataFrame, now) -> DataFrame:
    silver = ws.silver("claim")
    nxt = S.upsert_claim(silver.read(), B.pending_rows(bronze.read(), "Merge_Flag"), bronze_policies, now)
    silver.overwrite(nxt, "merge")
    B.acknowledge(bronze, "Merge_Flag")
    return silver.read()


def silver_branch_upsert(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Cleanse pending bronze branches, upsert them into silver, acknowledge bronze."""
    ws = Workspace(spark, "silver-branch")
    bronze = _land(ws, "branch", feeds(spark, data_dir).branch)
    return run_branch(ws, bronze, now).select(*SILVER_OUTPUT_COLUMNS["branch"])


def silver_customer_upsert(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Validate bronze customers (id, gender, dates) and upsert them into silver."""
    ws = Workspace(spark, "silver-customer")
    bronze = _land(ws, "customer", feeds(spark, data_dir).customer)
    return run_customer(ws, bronze, now).select(*SILVER_OUTPUT_COLUMNS["customer"])


def silver_policy_upsert(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Validate bronze policies against silver customers and amounts; upsert, stamping inserts only."""
    ws = Workspace(spark, "silver-policy")
    f = feeds(spark, data_dir)
    customers = run_customer(ws, _land(ws, "customer", f.customer), now)
    bronze = _land(ws, "policy", f.policy)
    return run_policy(ws, bronze, customers, now).select(*SILVER_OUTPUT_COLUMNS["policy"])


def silver_claim_upsert(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Validate bronze claim versions and upsert the newest version of each claim."""
    ws = Workspace(spark, "silver-claim")
    f = feeds(spark, data_dir)
    bronze = _land(ws, "claim", f.claim)
    # Parent check against every delivered policy id, valid or not.
    return run_claim(ws, bronze, f.policy, now).select(*SILVER_OUTPUT_COLUMNS["claim"])


def silver_agent_history(spark: SparkSession, data_dir: str, default_email: str = S.DEFAULT_AGENT_EMAIL) -> DataFrame:
    """Type-2 agent history: every snapshot, in load_date order, expires changed
    current versions and inserts successors and new agents."""
    ws = Workspace(spark, "silver-agent")
    table = ws.silver("agent")
    f = feeds(spark, data_dir)
    snaps = M.agent_snapshots(f, default_email).drop("load_date")
    nxt = scd2_replay(table.read(), snaps, ["agent_id"], S.AGENT_TRACKED, "_run_time")
    table.overwrite(nxt, "history")
    return table.read()


def _run_all_days(spark: SparkSession, data_dir: str, days_per_range: int) -> MedallionTables:
    f = feeds(spark, data_dir)
    tables = MedallionTables(spark, Workspace(spark, "daily-run").root)
    days = f.claim.select("load_date")
    for e in ("branch", "agent", "customer", "policy"):
        days = days.unionByName(getattr(f, e).select("load_date"))
    all_days = [r[0] for r in days.distinct().filter(F.col("load_date").isNotNull()).orderBy("load_date").collect()]
    run_days(tables, f, all_days, days_per_range)
    return tables


def daily_medallion_run(spark: SparkSession, data_dir: str, days_per_range: int = 4000) -> DataFrame:
    """Run bronze, silver and gold over every drop day of the feeds, in order,
    and return the final silver claim table.

    A backfill of years of drops runs as few large day ranges (each range is
    one pass with day-by-day results); daily operation passes the new day.
    """
    return _run_all_days(spark, data_dir, days_per_range).silver["claim"].read().select(*SILVER_OUTPUT_COLUMNS["claim"])


def daily_agent_report_run(spark: SparkSession, data_dir: str, days_per_range: int = 4000) -> DataFrame:
    """Premium and policies sold per branch and agent, as refreshing them on every day of the daily run leaves them."""
    return _run_all_days(spark, data_dir, days_per_range).gold["sales_by_agent"].read()
