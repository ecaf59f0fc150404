"""Loads into standing tables: each batch finds the named tables that earlier loads left.

A batch lands in its own bronze partition, marked as pending. Its pending rows
are merged into silver, the claim report is refreshed in gold, and then the
batch is marked as merged; rejected rows stay in bronze. A batch that stopped
before that mark can be loaded again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata import schemas
from strata.functions.columns import flip_flag, parse_id_text
from strata.plans import bronze as B
from strata.plans import gold as G
from strata.plans import silver as S
from strata.sinks.named import KEYS_PER_PARTITION, NamedTables, TableSpec

ENTITIES = ("customer", "policy", "claim")
BATCH = "batch_day"


def standing_tables(spark: SparkSession, database: str, root: str, keys_per_partition: int = KEYS_PER_PARTITION) -> NamedTables:
    """Attach, or create if missing, ``bronze_<entity>``, ``silver_<entity>`` and ``gold_claims_by_type_status``."""
    specs = {f"bronze_{e}": TableSpec(T.StructType([*schemas.BRONZE[e].fields, T.StructField(BATCH, T.DateType())]), by=BATCH) for e in ENTITIES}
    specs |= {f"silver_{e}": TableSpec(schemas.SILVER[e], key=f"{e}_id") for e in ENTITIES}
    specs["gold_claims_by_type_status"] = TableSpec(schemas.GOLD["claims_by_type_status"])
    return NamedTables(spark, database, root, specs, keys_per_partition)


def load_batch(tables: NamedTables, drops: dict[str, DataFrame], day: dt.date) -> dict[str, list[int]]:
    """Load customers, policies and claims of one batch, then refresh the claim report.

    ``drops`` holds the delivered rows by entity, ``day`` names the batch and
    stamps what it changes. Loading a batch again replaces its bronze rows.
    Returns the silver partitions that were rewritten, by entity.
    """
    now = dt.datetime(day.year, day.month, day.day)
    for e in ENTITIES:
        tables.land(f"bronze_{e}", B.tag_pending(drops[e], schemas.PENDING_FLAG[e]).withColumn(BATCH, F.lit(day)))
    pending = {e: B.pending_rows(tables.read(f"bronze_{e}"), schemas.PENDING_FLAG[e]) for e in ENTITIES}
    touched = {
        "customer": tables.merge("silver_customer", pending["customer"].select(parse_id_text("customer_id")),
                                 lambda stored: S.upsert_customer(stored, pending["customer"], now)),
    }
    customers = tables.read("silver_customer")
    touched["policy"] = tables.merge("silver_policy", pending["policy"].select("policy_id"),
                                     lambda stored: S.upsert_policy(stored, pending["policy"], customers, now))
    touched["claim"] = tables.merge("silver_claim", pending["claim"].select("claim_id"),
                                    lambda stored: S.upsert_claim(stored, pending["claim"], tables.read("bronze_policy"), now))
    report = G.claims_by_type_status(tables.read("silver_claim"), tables.read("silver_policy"), now)
    gold = "gold_claims_by_type_status"
    tables.replace(gold, G.store(tables.read(gold), report, ["policy_type", "claim_status"], now))
    for e in ENTITIES:
        acknowledge(tables, e)
    return touched


def acknowledge(tables: NamedTables, entity: str) -> None:
    """Mark the batches that hold pending rows as merged, keeping all their rows; other batches are left alone."""
    name, flag = f"bronze_{entity}", schemas.PENDING_FLAG[entity]
    rows = tables.read(name)
    days = [r[0] for r in B.pending_rows(rows, flag).select(BATCH).distinct().collect()]
    if days:
        tables.replace(name, rows.filter(F.col(BATCH).isin(days)).withColumn(flag, flip_flag(flag)))
