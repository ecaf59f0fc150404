"""Agent jobs.

Most agent statements take ``T``, the agent history after every snapshot but
the last, and ``S``, the last snapshot's accepted rows with the email
defaulted (repeats kept): the state and the batch of the next monthly load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import null_or_empty_default
from strata.jobs.common import NOW, Workspace, feeds
from strata.operators.history import scd2_replay
from strata.operators.latest import first_rows, greatest_first, latest_per_key
from strata.operators.quality import filter_prefix
from strata.plans import agents as A
from strata.plans import medallion as M
from strata.plans import silver as S
from strata.schemas import AGENT_LANDING, SILVER_AGENT

AS_OF = dt.date(2024, 10, 31)

# Two hand-written test agents, appended to bronze by ``agent_literal_insert``
# (made-up values): id, name, email, phone, branch, creation day as text.
TEST_AGENTS = [
    (90000000001, "Test Agent One", "test.agent.one@example.com", "5550100001", 1001, "2021-12-05"),
    (90000000002, "Test Agent Two", "test.agent.two@example.com", "5550100002", 1002, "2021-06-08"),
]


def _last_day(agent_feed: DataFrame):
    return agent_feed.agg(F.max("load_date")).scalar()


def state_and_batch(spark: SparkSession, data_dir: str, default_email: str = S.DEFAULT_AGENT_EMAIL):
    """(T, S): history before the last snapshot, and that snapshot's accepted rows."""
    f = feeds(spark, data_dir)
    last = _last_day(f.agent)
    snaps = M.agent_snapshots(f, default_email).filter(F.col("load_date") < last).drop("load_date")
    empty = spark.createDataFrame([], SILVER_AGENT)
    target = scd2_replay(empty, snaps, ["agent_id"], S.AGENT_TRACKED, "_run_time")
    source = S.accept_agent(f.agent, f.branch, default_email).filter(F.col("load_date") == last)
    return target, source.select(*A.S_COLUMNS)


def _stored(spark: SparkSession, name: str, df: DataFrame):
    """Write a state as a table (cuts the lineage between statements)."""
    table = Workspace(spark, name).table("agent", SILVER_AGENT)
    table.overwrite(df.select(*[f.name for f in SILVER_AGENT.fields]))
    return table


def agent_changed_pairs(spark: SparkSession, data_dir: str, null_safe: bool = False) -> DataFrame:
    """Source/target agent pairs whose name, email or phone differ."""
    t, s = state_and_batch(spark, data_dir)
    return A.changed_pairs(t, s, null_safe)


def agent_changed_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored agent rows that some source row would change, each once."""
    t, s = state_and_batch(spark, data_dir)
    return A.changed_targets(t, s)


def agent_expire_changed(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Conditional update without insert: expire stored agents a source row changes."""
    t, s = state_and_batch(spark, data_dir)
    table = _stored(spark, "agent-expire", t)
    table.overwrite(A.expire_changed(table.read(), s, now), "merge")
    return table.read()


def agent_expire_where_exists(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Expire stored agents that have any differing source row."""
    t, s = state_and_batch(spark, data_dir)
    table = _stored(spark, "agent-expire-exists", t)
    table.overwrite(A.expire_where_exists(table.read(), s, now), "update")
    return table.read()


def agent_new_or_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source agent rows that are new, or once per stored row they differ from."""
    t, s = state_and_batch(spark, data_dir)
    return A.new_or_changed(s, t)


def agent_history_three_step(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """The history load as first written: three statements, each seeing the one before."""
    t, s = state_and_batch(spark, data_dir)
    table = _stored(spark, "agent-three-step", t)
    table.overwrite(A.insert_unseen_branches(table.read(), s, now), "step1")
    table.overwrite(A.expire_where_exists(table.read(), s, now), "step2")
    table.overwrite(A.insert_new_or_changed(table.read(), s, now), "step3")
    return table.read()


def agent_merge_latest_per_branch(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Three-clause merge on branch after keeping the newest source agent per branch."""
    t, s = state_and_batch(spark, data_dir)
    table = _stored(spark, "agent-merge-branch-latest", t)
    table.overwrite(A.merge_latest_per_branch(table.read(), s, now), "merge")
    return table.read()


def agent_merge_by_branch(spark: SparkSession, data_dir: str, now=NOW) -> DataFrame:
    """Three-clause merge keyed on branch alone (first applicable clause per stored row)."""
    t, s = state_and_batch(spark, data_dir)
    table = _stored(spark, "agent-merge-branch", t)
    table.overwrite(A.merge_by_branch(table.read(), s, now), "merge")
    return table.read()


def agent_history_as_of(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """Each agent's details as recorded on ``as_of``: its row in the latest snapshot up to then."""
    f = feeds(spark, data_dir)
    snaps = M.agent_snapshots(f).filter(F.col("load_date") <= F.lit(as_of))
    latest = latest_per_key(snaps, ["agent_id"], greatest_first("load_date"))
    return latest.select("agent_id", "agent_name", "agent_email", "agent_phone", "branch_id")


def agent_literal_insert(spark: SparkSession, data_dir: str, rows=None) -> DataFrame:
    """Append hand-written agents (date given as text) to bronze agent.

    A date text that does not parse fails the job (ANSI ``to_date``) before
    any file is committed, so nothing is appended.
    """
    rows = TEST_AGENTS if rows is None else rows
    f = feeds(spark, data_dir)
    ws = Workspace(spark, "agent-literal")
    bronze = ws.bronze("agent")
    bronze.overwrite(f.agent.filter(F.col("load_date") == _last_day(f.agent)), "full_load")
    lit = spark.createDataFrame(
        rows, "agent_id bigint, agent_name string, agent_email string, agent_phone string, branch_id bigint, create_date string"
    )
    lit = lit.select(
        "agent_id", "agent_name", "agent_email", "agent_phone", "branch_id",
        F.to_date("create_date", "yyyy-MM-dd").cast("timestamp").alias("create_timestamp"),
        F.lit(None).cast("date").alias("load_date"),
    )
    bronze.append(lit)
    return bronze.read()


def agents_name_prefix(spark: SparkSession, data_dir: str, prefix: str = "Test") -> DataFrame:
    """Agent rows whose name starts with ``prefix`` (case-sensitive)."""
    return filter_prefix(feeds(spark, data_dir).agent, "agent_name", prefix)


def agent_save_as_table(spark: SparkSession, data_dir: str, name: str = "bronze_agent_history", location: str | None = None) -> DataFrame:
    """Append each agent snapshot, in load_date order, to a named external table."""
    f = feeds(spark, data_dir)
    location = location or f"{Workspace(spark, 'agent-external').root}/{name}"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    days = [r[0] for r in f.agent.select("load_date").distinct().orderBy("load_date").collect()]
    for day in days:
        snap = f.agent.filter(F.col("load_date") == F.lit(day)) if day is not None else f.agent.filter(F.col("load_date").isNull())
        snap.write.mode("append").format("parquet").option("path", location).saveAsTable(name)
    return spark.table(name)


def first_agents_sorted(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First ``n`` agent rows ordered by id, day, then the other columns (NULLs first)."""
    order = ["agent_id", "load_date", "agent_name", "agent_email", "agent_phone", "branch_id", "create_timestamp"]
    return first_rows(feeds(spark, data_dir).agent, n, [F.col(c).asc_nulls_first() for c in order]).select(
        *[f.name for f in AGENT_LANDING.fields]
    )


def email_null_or_empty_default(spark: SparkSession, data_dir: str, default_email: str = S.DEFAULT_AGENT_EMAIL) -> DataFrame:
    """Agent rows with a NULL or empty email replaced by ``default_email``."""
    a = feeds(spark, data_dir).agent
    return a.withColumn("agent_email", null_or_empty_default("agent_email", default_email))


def agent_detail_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agents whose name, email, phone or branch changed, per snapshot day and
    the branch they were in before the change, read off the type-2 history
    (an expired version's stamp is the day its successor opened)."""
    history = M.silver_agent_history(feeds(spark, data_dir))
    return history.filter(F.col("flag") == 0).groupBy(
        F.to_date("merge_timestamp").alias("change_day"), "branch_id"
    ).agg(F.count(F.lit(1)).alias("changed_agents"))
