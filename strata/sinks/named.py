"""Layer tables that outlive a session: found by name, rewritten by partition.

The tables are plain Parquet tables of Spark's catalog with fixed locations. A
later session whose catalog knows them uses them as they are; one with an empty
catalog registers them again at the same locations.

Tables keyed by an id are partitioned by ranges of it. Ids grow, so a day's new
rows and updates fall into few ranges, and a merge reads and rewrites only the
partitions that its batch touches. New rows are written aside first and noted
in a journal, then copied over the partitions that they replace. A run that
stops while copying leaves its rows in the journal, and the next run, or anyone
who attaches the tables, finishes the copy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEYS_PER_PARTITION = 1_000_000
RANGE = "key_range"
_JOURNAL = "name string, staged string, done boolean, at timestamp"


@dataclass(frozen=True)
class TableSpec:
    """Columns of a table, and what parts it: ranges of the id ``key``, or the column ``by``."""

    schema: T.StructType
    key: str | None = None
    by: str | None = None

    @property
    def partition(self) -> str | None:
        return RANGE if self.key else self.by


class NamedTables:
    """The tables ``database.<name>``, stored below ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str, specs: dict[str, TableSpec], keys_per_partition: int = KEYS_PER_PARTITION):
        self.spark, self.database, self.root, self.specs = spark, database, root.rstrip("/"), specs
        self.keys_per_partition = keys_per_partition
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        for name, spec in specs.items():
            fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in spec.schema.fields]
            fields += [f"{RANGE} bigint"] if spec.key else []
            if spec.partition:  # an empty folder, unless there is one
                columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
                columns += [F.lit(None).cast("bigint").alias(RANGE)] if spec.key else []
                empty = spark.range(0).select(*columns)
                empty.write.mode("ignore").partitionBy(spec.partition).parquet(self.location(name))
            parts = f"PARTITIONED BY (`{spec.partition}`)" if spec.partition else ""
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(name)} ({', '.join(fields)}) USING parquet {parts} LOCATION '{self.location(name)}'")
            self._notice(name)
        self.finish_stopped()

    def name(self, table: str) -> str:
        return f"{self.database}.{table}"

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        """The table by its name, without the column that only parts it."""
        return self.spark.table(self.name(table)).select(*self.specs[table].schema.names)

    def _notice(self, table: str) -> None:
        """Let the catalog know of partitions and files written since."""
        if self.specs[table].partition:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(self.name(table))

    # ------------------------------------------------------------ writing
    def _note(self, table: str, staged: str, done: bool) -> None:
        entry = {"name": F.lit(table), "staged": F.lit(staged), "done": F.lit(done), "at": F.current_timestamp()}
        self.spark.range(1, numPartitions=1).select(*[c.alias(n) for n, c in entry.items()]).write.mode("append").json(f"{self.root}/_journal")

    def _copy(self, table: str, staged: str) -> None:
        """Put staged rows in place of the partitions that they belong to, or of the whole table."""
        partition = self.specs[table].partition
        writer = self.spark.read.parquet(staged).write.mode("overwrite")
        if partition:
            writer = writer.partitionBy(partition).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.location(table))
        self._note(table, staged, True)
        self._notice(table)

    def finish_stopped(self) -> None:
        """Copy what a stopped run had written aside but not put in place."""
        try:
            journal = self.spark.read.schema(_JOURNAL).json(f"{self.root}/_journal")
        except AnalysisException:
            return
        for r in journal.groupBy("name", "staged").agg(F.max("done").alias("done"), F.min("at").alias("at")).filter("not done").orderBy("at").collect():
            if r.name in self.specs:
                self._copy(r.name, r.staged)

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace the partitions that ``rows`` belong to (the whole table if it has none)."""
        spec, staged = self.specs[table], f"{self.root}/_staged/{table}-{uuid.uuid4().hex[:12]}"
        rows = rows.select(*spec.schema.names)
        if spec.key:
            # A large range is split over several tasks, a small one makes one file.
            # Other tables get a few partitions at a time, which need no shuffle.
            rows = rows.withColumn(RANGE, self.range_of(F.col(spec.key)))
            rows = rows.repartitionByRange(RANGE, F.xxhash64(*spec.schema.names))
        rows.write.parquet(staged)
        self._note(table, staged, False)
        self._copy(table, staged)

    def land(self, table: str, rows: DataFrame) -> None:
        """Like ``replace``, for rows from outside that can be delivered again: they are not written aside first."""
        spec = self.specs[table]
        rows.select(*spec.schema.names).write.mode("overwrite").partitionBy(spec.by).option("partitionOverwriteMode", "dynamic").parquet(self.location(table))
        self._notice(table)

    def range_of(self, key: Column) -> Column:
        return F.floor(key / F.lit(self.keys_per_partition)).cast("bigint")

    def merge(self, table: str, keys: DataFrame, next_state: Callable[[DataFrame], DataFrame]) -> list[int]:
        """Rewrite the partitions that ``keys`` fall into; returns their numbers.

        ``keys`` has one column with the ids of the batch. ``next_state`` turns the
        stored rows of these partitions into their new rows. At most as many
        numbers reach the driver as the table has partitions.
        """
        numbers = keys.select(self.range_of(F.col(keys.columns[0])).alias(RANGE)).filter(f"{RANGE} is not null").distinct()
        touched = sorted(r[0] for r in numbers.collect())
        if touched:
            stored = self.spark.table(self.name(table)).filter(F.col(RANGE).isin(touched))
            self.replace(table, next_state(stored.select(*self.specs[table].schema.names)))
        return touched
