"""Alerts for claims that stay undecided too long, raised while claims arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.columns import month_text
from strata.operators.quality import passes_all
from strata.plans import silver as S
from strata.sinks.tables import LayerTable
from strata.streaming.claims import read_stream, run_available

DECISIONS = ("Approved", "Rejected")
WATCHED = "claim_id long, reported_on date, decided_on date, due_on date, due_month string, batch long"
DAYS = "last_day date, batch long"
ALERTS = "claim_id long, reported_on date, due_on date, batch long"


def overdue_tables(spark: SparkSession, root: str) -> tuple[LayerTable, LayerTable, LayerTable]:
    """The tables (watched claims, days reached, alerts) of one stream."""
    def table(name: str, columns: str, by: list[str]) -> LayerTable:
        return LayerTable(spark, f"{root}/{name}", spark.createDataFrame([], columns).schema, by)

    return table("watched", WATCHED, ["due_month", "batch"]), table("days", DAYS, ["batch"]), table("alerts", ALERTS, ["batch"])


def stream_overdue_alerts(
    spark: SparkSession, source: str, policies: DataFrame, root: str, checkpoint: str, days: int = 60, max_files: int | None = None
) -> DataFrame:
    """(claim_id, reported_on, due_on) of claims without a decision ``days`` days after their first report.

    Drops arrive in the order of their days. The stream's state keeps the first
    report and first decision of every claim. An alert is raised by the batch
    that brings the first row, of any claim and valid or not, from after the due
    day. A batch reads only the claims that fell due since the one before, and
    replaces only its own parts of the tables, so one that is run again after a
    stop neither loses nor repeats an alert.
    """
    watched, reached, alerts = overdue_tables(spark, root)
    rows = S.known(read_stream(spark, source, schemas.CLAIM_LANDING, max_files), policies, "policy_id", "_known")
    valid = F.coalesce(F.col("_known") & passes_all(S.claim_row_rules()), F.lit(False))
    # Rejected rows share the group without an id, which tells how far the feed has come.
    claims = rows.groupBy(F.when(valid, F.col("claim_id")).alias("claim_id")).agg(
        F.min("load_date").alias("reported_on"), F.max("load_date").alias("last_day"),
        F.min(F.when(F.col("claim_status").isin(*DECISIONS), F.col("load_date"))).alias("decided_on"))

    def handle(batch: DataFrame, number: int) -> None:
        batch = batch.withColumn("batch", F.lit(number).cast("long")).persist()
        due = F.date_add("reported_on", days)
        watched.replace_partitions(batch.filter("claim_id is not null").select(
            "claim_id", "reported_on", "decided_on", due.alias("due_on"), month_text(due).alias("due_month"), "batch"))
        reached.replace_partitions(batch.groupBy("batch").agg(F.max("last_day").alias("last_day")).select("last_day", "batch"))
        batch.unpersist()
        seen = reached.read().agg(F.max(F.when(F.col("batch") < number, F.col("last_day"))).alias("before"),
                                  F.max(F.when(F.col("batch") <= number, F.col("last_day"))).alias("now")).first()
        if seen["now"] is None:
            return
        fallen = watched.read().filter((F.col("batch") <= number) & (F.col("due_month") <= f"{seen['now']:%Y-%m}") & (F.col("due_on") < F.lit(seen["now"])))
        if seen["before"] is not None:
            fallen = fallen.filter((F.col("due_month") >= f"{seen['before']:%Y-%m}") & (F.col("due_on") >= F.lit(seen["before"])))
        late = fallen.groupBy("claim_id", "reported_on", "due_on").agg(F.min("decided_on").alias("decided_on")).filter(
            "decided_on is null or decided_on > due_on")
        alerts.replace_partitions(late.select("claim_id", "reported_on", "due_on", F.lit(number).cast("long").alias("batch")))

    run_available(claims, handle, checkpoint, "update")
    return alerts.read().drop("batch")
