"""Shared pieces of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.session import DEFAULT_NOW, new_workspace
from strata.sinks.tables import LayerTable
from strata.sources.feeds import Feeds

NOW = DEFAULT_NOW

SILVER_OUTPUT_COLUMNS = {
    "branch": ["branch_id", "branch_country", "branch_city", "merge_timestamp"],
    "customer": [f.name for f in schemas.SILVER_CUSTOMER.fields if f.name != "source_load_date"],
    "policy": [f.name for f in schemas.SILVER_POLICY.fields if f.name != "source_load_date"],
    "claim": [f.name for f in schemas.SILVER_CLAIM.fields if f.name != "source_load_date"],
    "agent": [f.name for f in schemas.SILVER_AGENT.fields],
}


class Workspace:
    """Layer tables of one job run, below a fresh folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_workspace(spark, name)

    def bronze(self, entity: str, partition_by=None, spread_by=None) -> LayerTable:
        return LayerTable(
            self.spark, f"{self.root}/bronze/{entity}", schemas.BRONZE[entity], partition_by, spread_by=spread_by
        )

    def silver(self, entity: str) -> LayerTable:
        return LayerTable(self.spark, f"{self.root}/silver/{entity}", schemas.SILVER[entity])

    def gold(self, name: str) -> LayerTable:
        return LayerTable(self.spark, f"{self.root}/gold/{name}", schemas.GOLD[name])

    def table(self, path: str, schema=None, partition_by=None) -> LayerTable:
        return LayerTable(self.spark, f"{self.root}/{path}", schema, partition_by)


def feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(spark, data_dir)


def pending(df: DataFrame, flag: str) -> DataFrame:
    """Rows not yet merged into silver."""
    return df.filter(F.col(flag) == F.lit("False"))


def with_pending_flag(df: DataFrame, flag: str) -> DataFrame:
    """Tag freshly landed rows as not yet merged."""
    return df.withColumn(flag, F.lit("False"))
