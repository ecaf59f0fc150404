"""Jobs that hold rows back for later, or erase data from every layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.jobs.common import NOW, Workspace, feeds
from strata.jobs.silver import run_customer
from strata.plans import bronze as B
from strata.plans.erasure import erase_customers, retention_limit
from strata.plans.held_claims import load_holding_back
from strata.session import checkpoint_root


def hold_and_retry_claims(ws: Workspace, claims: DataFrame, policies: DataFrame, ends: list[dt.date], now=NOW):
    """Load all claim drops in batches that end on the days ``ends``; returns the tables (quarantine, released, silver)."""
    held = claims.schema
    quarantine, silver = ws.table("quarantine/claim", held), ws.silver("claim")
    released = ws.table("quarantine/released", T.StructType([*held, T.StructField("released_on", T.DateType()), T.StructField("batch_end", T.DateType())]), ["batch_end"])
    after = None
    for end in ends:
        batch = claims.filter(F.col("load_date") <= F.lit(end))
        batch = batch if after is None else batch.filter(F.col("load_date") > F.lit(after))
        load_holding_back(batch, policies.filter(F.col("load_date") <= F.lit(end)), quarantine, released, silver, end, now)
        after = end
    return quarantine, released, silver


def claim_quarantine_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every claim row that landed before its policy, with the day on which it was released.

    The drops are loaded in one batch per year, as a backfill; daily operation
    loads one batch a day with the same outcome.
    """
    f = feeds(spark, data_dir)
    days = f.claim.select("load_date").unionByName(f.policy.select("load_date"))
    ends = [r[0] for r in days.groupBy(F.year("load_date")).agg(F.max("load_date").alias("day")).select("day").orderBy("day").collect()]
    quarantine, released, _ = hold_and_retry_claims(Workspace(spark, "claim-retry"), f.claim, f.policy, ends)
    return released.read().drop("batch_end").unionByName(quarantine.read().withColumn("released_on", F.lit(None).cast("date")))


def customer_data_erasure(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 11, 28), years: int = 5) -> DataFrame:
    """Silver customers after erasing the personal data of those whose retention period is over, in silver, bronze and archive."""
    checkpoint_root(spark)
    f, ws = feeds(spark, data_dir), Workspace(spark, "erasure")
    bronze, archive = ws.bronze("customer"), ws.table("archive/customer", T.StructType([*f.customer.schema, T.StructField("process_date", T.DateType())]), ["process_date"])
    archive.overwrite(f.customer.withColumn("process_date", F.col("load_date")), "archive")
    B.replace_table(bronze, f.customer, schemas.PENDING_FLAG["customer"])
    run_customer(ws, bronze, NOW)
    out = erase_customers(ws.silver("customer"), [bronze, archive], f.policy, retention_limit(as_of, years))
    return out.drop("merge_timestamp", "source_load_date")
