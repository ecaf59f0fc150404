"""The daily bronze → silver → gold run, applied to a range of drop days at once.

Operating the project means, for each drop day in order: append the day's
rows of every feed to bronze; update silver in the order branch, agent,
customer, policy, claim, each entity checking its parents as they stand after
the day's earlier steps; refresh gold; acknowledge bronze. Running one job
per day replays thousands of days one after another, so ``run_days`` applies
a contiguous range of days in one pass with the same result:

* a parent check "as of the child's day" becomes a comparison with the first
  day the parent key appeared (in bronze, or among accepted rows); those
  first days live in small key tables folded forward range by range, so a run
  reads only its own range of bronze, never the whole history;
* the row a day-by-day run would leave per key is the latest row by the
  entity's ordering, stamped with the day it arrived (policies keep the day
  of their first accepted row);
* agent history replays every snapshot of the range in one window pass;
* gold reports are those of each group's last day, see ``timeline``.

Each range ends with a commit record of its last day; a stopped run resumes
at the first day after the last committed range. Bronze tables are
partitioned by drop day and written with dynamic partition overwrite, so a
range that is run again replaces its own rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.functions.columns import flip_flag
from strata.operators.history import scd2_replay
from strata.operators.merge import merge_upsert
from strata.plans import bronze as B
from strata.plans import gold as G
from strata.plans import silver as S
from strata.plans import timeline as T_
from strata.sinks.tables import LayerTable
from strata.sources.feeds import Feeds

ENTITIES = ("branch", "agent", "customer", "policy", "claim")


class MedallionTables:
    """Bronze, silver and gold tables of one deployment, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = {
            e: LayerTable(spark, f"{self.root}/bronze/{e}", schemas.BRONZE[e], ["load_date"]) for e in ENTITIES
        }
        self.links = LayerTable(spark, f"{self.root}/bronze/policy_agent", schemas.POLICY_AGENT_LANDING)
        self.silver = {e: LayerTable(spark, f"{self.root}/silver/{e}", schemas.SILVER[e]) for e in ENTITIES}
        self.gold = {g: LayerTable(spark, f"{self.root}/gold/{g}", schemas.GOLD[g]) for g in schemas.GOLD}
        self.progress = LayerTable(spark, f"{self.root}/_progress")
        # Policies and claims of the range being run, from day to day, and the
        # claims' sums: silver and all reports are taken from these.
        self.days = {name: LayerTable(spark, f"{self.root}/days/{name}") for name in ("policy", "claim", "claim_sums")}
        # First drop day of each parent key, kept up to date range by range so
        # that parent checks never rescan the bronze history.
        self.first_seen = {
            name: LayerTable(spark, f"{self.root}/keys/{name}", T.StructType([
                T.StructField(key, T.LongType()), T.StructField("first_day", T.DateType())
            ]))
            for name, key in (("branch", "branch_id"), ("accepted_customer", "customer_id"), ("policy", "policy_id"))
        }
        self.early = {e: LayerTable(spark, f"{self.root}/keys/early_{e}") for e in ("agent", "policy", "claim")}

    def last_done_day(self):
        log = self.progress.commit_log()
        if log is None:
            return None
        row = log.filter(F.col("operation").startswith("through:")).agg(
            F.max(F.to_date(F.substring_index("operation", ":", -1)))
        ).first()
        return row[0]

    def mark_done(self, day: dt.date) -> None:
        paths = {e: t.current_path() for e, t in self.silver.items()}
        marker = self.spark.createDataFrame([(day, paths)], "through date, silver map<string,string>")
        self.progress.overwrite(marker, f"through:{day.isoformat()}")

    def silver_when_done(self, entity: str) -> DataFrame:
        """A silver table as the last finished range left it, whatever a stopped one has written since."""
        if not self.progress.exists():
            return self.spark.createDataFrame([], schemas.SILVER[entity])
        path = self.progress.read().first()["silver"][entity]
        return self.spark.read.schema(schemas.SILVER[entity]).parquet(path)


def _day_stamp(col: str = "load_date"):
    return F.col(col).cast("timestamp")


def _first_day(df: DataFrame, key: str, name: str = "first_day") -> DataFrame:
    """First drop day on which each key appeared."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("load_date").alias(name))


def _advance(table: LayerTable, fresh: DataFrame, key: str, name: str) -> DataFrame:
    """Fold a range's first days into the key table; returns (key, ``name``)."""
    merged = table.read().unionByName(fresh).groupBy(key).agg(F.min("first_day").alias("first_day"))
    table.overwrite(merged, "advance")
    return table.read().withColumnRenamed("first_day", name)


def _as_of(children: DataFrame, parents_first: DataFrame, key: str, first_col: str, early: LayerTable) -> DataFrame:
    """Children whose parent key had appeared on or before the child's day.

    Few children come before their parent. So the keys of these are found
    first and written to ``early``, whose size Spark then knows: as long as it
    is small it is broadcast, and the children are not shuffled by key.
    """
    needed = children.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("load_date").alias("_needed"))
    late = needed.join(parents_first.hint("shuffle_hash"), key, "left").filter(F.col(first_col).isNull() | (F.col(first_col) > F.col("_needed")))
    early.overwrite(late.select(key, F.coalesce(first_col, F.lit(dt.date.max)).alias(first_col)), "early")
    j = children.filter(F.col(key).isNotNull()).join(early.read(), key, "left")
    return j.filter(F.col(first_col).isNull() | (F.col(first_col) <= F.col("load_date"))).drop(first_col)


def _in_range(df: DataFrame, first, last) -> DataFrame:
    return df.filter((F.col("load_date") >= F.lit(first)) & (F.col("load_date") <= F.lit(last)))


def _acknowledge_days(t: MedallionTables, entity: str, first, last) -> None:
    """Mark the range's bronze rows as merged, the very rows that were read.

    Dynamic partition overwrite writes all rows aside before it replaces the
    range's partitions, so these may be read and replaced in one step. The rows
    are read by day, so they are not dealt out by day again.
    """
    flag = schemas.PENDING_FLAG[entity]
    rows = _in_range(t.bronze[entity].read(), first, last)
    t.bronze[entity].replace_partitions(rows.withColumn(flag, flip_flag(flag)), deal_out=False)


def run_range(t: MedallionTables, feeds: Feeds, days: list[dt.date], default_email: str = S.DEFAULT_AGENT_EMAIL) -> None:
    """Apply consecutive drop days, ascending, to bronze, silver and gold."""
    first, last = days[0], days[-1]
    before = first - dt.timedelta(1)
    old = {e: t.silver_when_done(e) for e in ("agent", "policy", "claim")}
    # ---- bronze: the range's drops, tagged pending
    for e in ENTITIES:
        rows = _in_range(getattr(feeds, e), first, last)
        flag = schemas.PENDING_FLAG.get(e)
        t.bronze[e].replace_partitions(B.tag_pending(rows, flag) if flag else rows, rows=rows.count())
    t.links.overwrite(feeds.policy_agent, "snapshot")
    bronze = {e: _in_range(t.bronze[e].read(), first, last) for e in ENTITIES}
    pending = dict(bronze)
    for e, flag in schemas.PENDING_FLAG.items():
        pending[e] = B.pending_rows(pending[e], flag)

    # ---- silver branch
    br = S.stamp_and_day(S.latest_branch(S.accept_branch(pending["branch"])), None).withColumn("merge_timestamp", _day_stamp())
    t.silver["branch"].overwrite(
        merge_upsert(t.silver["branch"].read(), br, ["branch_id"], None, guard=S.branch_not_older, check_cardinality=False,
                     stamp_from="source_load_date"),
        "merge",
    )

    # ---- silver agent (history), branch known on or before the snapshot day
    branch_first = _advance(t.first_seen["branch"], _first_day(bronze["branch"], "branch_id"), "branch_id", "_branch_first")
    ag = pending["agent"].filter(F.col("agent_id").isNotNull() & (F.length("agent_phone") == 10))
    ag = _as_of(ag, branch_first, "branch_id", "_branch_first", t.early["agent"])
    ag = ag.withColumn("agent_email", S.null_or_empty_default("agent_email", default_email))
    snaps = S.agent_snapshot_rows(ag).select(*S.AGENT_ATTRS, _day_stamp().alias("_run_time"))
    t.silver["agent"].overwrite(scd2_replay(t.silver["agent"].read(), snaps, ["agent_id"], S.AGENT_TRACKED, "_run_time"), "history")

    # ---- silver customer
    cu = S.stamp_and_day(S.latest_customer(S.accept_customer(pending["customer"])), None).withColumn("merge_timestamp", _day_stamp())
    t.silver["customer"].overwrite(
        merge_upsert(t.silver["customer"].read(), cu, ["customer_id"], None, guard=S.customer_not_older, check_cardinality=False,
                     stamp_from="source_load_date"),
        "merge",
    )

    # ---- silver policy: customer accepted on or before the policy's day
    cust_ok = _advance(
        t.first_seen["accepted_customer"], _first_day(S.accept_customer(bronze["customer"]), "customer_id"),
        "customer_id", "_cust_first",
    )
    po = pending["policy"].filter(S.passes_all(S.policy_row_rules()))
    po = _as_of(po, cust_ok, "customer_id", "_cust_first", t.early["policy"]).select(*S.POLICY_COLUMNS, "load_date")
    t.days["policy"].overwrite(T_.policy_days(old["policy"], po, before), "range")
    policies = t.days["policy"].read()
    t.silver["policy"].overwrite(T_.current(policies), "merge")

    # ---- silver claim: policy in bronze on or before the claim's day
    pol_first = _advance(t.first_seen["policy"], _first_day(bronze["policy"], "policy_id"), "policy_id", "_policy_first")
    cl = pending["claim"].filter(S.passes_all(S.claim_row_rules()))
    cl = _as_of(cl, pol_first, "policy_id", "_policy_first", t.early["claim"])
    t.days["claim"].overwrite(T_.claim_days(old["claim"], cl, before), "range")
    claims = t.days["claim"].read()
    t.silver["claim"].overwrite(T_.current(claims), "merge")

    # ---- gold, as a refresh on each day leaves it
    t.days["claim_sums"].overwrite(T_.claim_sums(claims, policies, days), "range")
    reports = T_.daily_reports(
        policies, t.days["claim_sums"].read(), T_.credit_days(t.links.read(), before), T_.branch_days(old["agent"], snaps, before), days)
    for name, (report, keys) in reports.items():
        t.gold[name].overwrite(G.store(t.gold[name].read(), report, keys, None), "merge")

    # ---- acknowledge bronze, after silver and gold are written
    for e in schemas.PENDING_FLAG:
        _acknowledge_days(t, e, first, last)
    t.mark_done(last)


def run_days(t: MedallionTables, feeds: Feeds, days: list[dt.date], days_per_range: int = 400) -> None:
    """Run every day in ``days`` not yet done, in ascending ranges of at most
    ``days_per_range`` consecutive drop days."""
    done = t.last_done_day()
    todo = sorted(d for d in days if done is None or d > done)
    for i in range(0, len(todo), days_per_range):
        chunk = todo[i:i + days_per_range]
        run_range(t, feeds, chunk)
