"""Create the silver and gold databases and their typed, empty tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.sinks import catalog

SILVER_TABLES = {name: schemas.SILVER[name] for name in ("branch", "agent", "customer", "policy", "claim")}
GOLD_TABLES = {
    "claim_analysis": schemas.GOLD_CLAIM_ANALYSIS,
    "claims_by_type_status": schemas.GOLD_CLAIMS_BY_TYPE_STATUS,
    "premium_by_type_month": schemas.GOLD_PREMIUM_BY_TYPE_MONTH,
}


def setup_layer_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create ``silver`` and ``gold`` (below ``root``) and their tables if missing;
    returns the catalog listing of both databases."""
    root = root.rstrip("/")
    for db, tables in (("silver", SILVER_TABLES), ("gold", GOLD_TABLES)):
        catalog.create_database(spark, db, f"{root}/{db}.db")
        for name, schema in tables.items():
            catalog.create_table_if_missing(spark, f"{db}.{name}", schema, f"{root}/{db}.db/{name}")
    return spark.sql("SHOW TABLES IN silver").unionByName(spark.sql("SHOW TABLES IN gold"))
