"""Layer databases and typed empty tables; dropping a table."""

from __future__ import annotations

from strata.jobs.setup import GOLD_TABLES, SILVER_TABLES, setup_layer_tables
from strata.session import new_workspace
from strata.sinks import catalog


def test_setup_creates_typed_empty_tables_once(spark):
    root = new_workspace(spark, "layer-setup")
    listing = setup_layer_tables(spark, root)
    names = {(r.namespace, r.tableName) for r in listing.collect()}
    assert {("silver", n) for n in SILVER_TABLES} <= names
    assert {("gold", n) for n in GOLD_TABLES} <= names
    claim = spark.table("silver.claim")
    assert claim.count() == 0
    assert dict(claim.dtypes)["claim_amount"] == "double"
    setup_layer_tables(spark, root)
    assert not catalog.drop_table(spark, "gold.claim_analysis")
    assert spark.catalog.tableExists("gold.claims_by_type_status")
