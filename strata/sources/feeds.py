"""The raw insurance feeds as the landing zone delivers them.

Each feed is one Parquet dataset named ``<entity>_feed.parquet`` in a data
folder, carrying every drop with its ``load_date``. Reading with the declared
schema keeps stored types as stored (a 64-bit amount is never reinterpreted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas

FEEDS = ("branch", "agent", "customer", "policy", "policy_agent", "claim")


def feed_path(data_dir: str, entity: str) -> str:
    return f"{data_dir.rstrip('/')}/{entity}_feed.parquet"


def read_feed(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """All rows of one feed, with its declared landing schema."""
    return spark.read.schema(schemas.LANDING[entity]).parquet(feed_path(data_dir, entity))


class Feeds:
    """Lazy access to the feeds of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, entity: str) -> DataFrame:
        if entity not in FEEDS:
            raise AttributeError(entity)
        return read_feed(self.spark, self.data_dir, entity)

    def path(self, entity: str) -> str:
        return feed_path(self.data_dir, entity)
