"""Jobs on tables that outlive a run and are found by name."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.common import NOW, feeds
from strata.plans.claim_detail import publish_claim_detail
from strata.plans.standing import ENTITIES, load_batch, standing_tables
from strata.session import new_workspace


def named_tables_next_load(spark: SparkSession, data_dir: str, cut: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """Load the drops up to ``cut`` into named tables, then the later ones from another session; return the claim report.

    The second load shares nothing with the first but the names of the tables.
    """
    database, root = f"standing_{uuid.uuid4().hex[:12]}", new_workspace(spark, "standing")
    all_feeds = feeds(spark, data_dir)
    drops = {e: getattr(all_feeds, e) for e in ENTITIES}
    load_batch(standing_tables(spark, database, root), {e: rows.filter(F.col("load_date") <= F.lit(cut)) for e, rows in drops.items()}, cut)

    later = spark.newSession()
    all_feeds = feeds(later, data_dir)
    drops = {e: getattr(all_feeds, e).filter(F.col("load_date") > F.lit(cut)) for e in ENTITIES}
    days = [rows.agg(F.max("load_date")).first()[0] for rows in drops.values()]
    last = max((d for d in days if d is not None), default=None)
    if last is not None:
        load_batch(standing_tables(later, database, root), drops, last)
    return spark.table(f"{database}.gold_claims_by_type_status")


def claim_detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver claim with its policy, customer, agent and branch, read by name from a view that stays in the catalog."""
    name = publish_claim_detail(spark, feeds(spark, data_dir), f"detail_{uuid.uuid4().hex[:12]}", new_workspace(spark, "claim-detail"), NOW)
    return spark.sql(f"SELECT * FROM {name}")
