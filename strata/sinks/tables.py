"""Layer tables stored as Parquet, with an atomic switch between versions.

A Parquet folder cannot be overwritten by a plan that reads it (the job fails
and leaves the folder empty), so a table that changes row by row is kept as a
series of version folders. A new state is written to a fresh folder; only
when that write has committed is a one-row record appended to the table's
commit log, and readers follow the newest record. A failed write therefore
leaves the previous state readable, and a rewrite of a table from itself
never reads and overwrites the same files.

Appends (bronze loads) add files to the current version. Appends of whole
days go through dynamic partition overwrite, so replaying a day replaces that
day instead of duplicating it.

This is deliberately small: one writer per table, no concurrent commits, no
compaction of old versions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Rows that a task sorts by partition before it writes them; a million claims take some 160 MB.
ROWS_PER_TASK = 1_000_000

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("operation", T.StringType()),
])


def write_tasks(spark: SparkSession, rows: int) -> int:
    """Tasks among which rows are dealt out for a write by partition: as many as
    the session shuffles to, and more for many rows, as each task sorts its share."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


class LayerTable:
    """A named table of one layer, living below ``root``.

    ``schema`` (optional) is used to read the table back and to create it
    empty; ``partition_by`` names partition columns for appends by day.
    ``catalog_name`` (optional) keeps a session catalog table pointed at the
    current version.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType | None = None,
        partition_by: list[str] | None = None,
        catalog_name: str | None = None,
        spread_by: list[str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by or []
        self.catalog_name = catalog_name
        self.spread_by = spread_by or []
        self._known_head = None

    # ------------------------------------------------------------ log
    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def commit_log(self) -> DataFrame | None:
        """One row per committed version: version, path, time and operation."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self._log)
        except AnalysisException:
            return None

    def _head(self):
        # One writer per table: after this object commits, it knows the head
        # without reading the log again.
        if self._known_head is not None:
            return self._known_head
        log = self.commit_log()
        if log is None:
            return None
        head = log.orderBy(F.col("version").desc()).select("version", "path").first()
        if head is not None:
            self._known_head = {"version": head["version"], "path": head["path"]}
        return self._known_head

    def current_path(self) -> str | None:
        head = self._head()
        return None if head is None else head["path"]

    def exists(self) -> bool:
        return self._head() is not None

    def _commit(self, path: str, operation: str) -> None:
        head = self._head()
        version = 1 if head is None else head["version"] + 1
        rec = self.spark.createDataFrame(
            [(version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), operation)], _LOG_SCHEMA
        )
        rec.coalesce(1).write.mode("append").json(self._log)
        self._known_head = {"version": version, "path": path}
        self._register(path)

    def _register(self, path: str) -> None:
        if not self.catalog_name:
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name}")
        self.spark.catalog.createTable(self.catalog_name, path=path, source="parquet")

    # ------------------------------------------------------------ read
    def read(self, merge_schema: bool = False) -> DataFrame:
        """Current state. ``merge_schema`` unions the columns of all files."""
        path = self.current_path()
        if path is None:
            if self.schema is None:
                raise FileNotFoundError(f"table at {self.root} has no committed version")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if merge_schema:
            reader = reader.option("mergeSchema", "true")
        elif self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(path)

    # ------------------------------------------------------------ write
    def _writer(self, df: DataFrame, deal_out: bool = True, rows: int = 0):
        if self.partition_by and not deal_out:
            return df.write.partitionBy(*self.partition_by)
        if self.partition_by:
            # Range-partition on (partition columns, spread columns): each task
            # writes a contiguous run of partitions, so the write makes few
            # files per partition, and a partition holding a large share of
            # the rows is still split over several tasks by the spread columns
            # or, without any, by a hash of the row.
            n = write_tasks(self.spark, rows)
            df = df.repartitionByRange(n, *self.partition_by, *(self.spread_by or [F.xxhash64(*df.columns)]))
            return df.write.partitionBy(*self.partition_by)
        return df.write

    def overwrite(self, df: DataFrame, operation: str = "overwrite", deal_out: bool = True, rows: int = 0) -> str:
        """Write ``df`` as the new state (rows and schema) and switch to it.

        ``deal_out`` and ``rows`` are those of :meth:`replace_partitions`.
        """
        path = f"{self.root}/v-{uuid.uuid4().hex}"
        self._writer(df, deal_out, rows).mode("errorifexists").parquet(path)
        self._commit(path, operation)
        return path

    def create_if_missing(self) -> None:
        """Create the table empty, with its declared schema, if it has no version."""
        if not self.exists():
            if self.schema is None:
                raise ValueError("a schema is needed to create an empty table")
            self.overwrite(self.spark.createDataFrame([], self.schema), "create")

    def append(self, df: DataFrame) -> None:
        """Add rows to the current version (creating the table if needed)."""
        path = self.current_path()
        if path is None:
            self.overwrite(df, "append")
            return
        self._writer(df).mode("append").parquet(path)

    def replace_partitions(self, df: DataFrame, deal_out: bool = True, rows: int = 0) -> None:
        """Overwrite only the partitions ``df`` holds rows for (replaying a day).

        Files are written to a staging folder and moved into place when the job
        commits, so a failed write leaves the table as it was. ``deal_out`` False
        spares the shuffle by partition, for rows read from this very table: they
        are dealt out already, and a file read by one task makes one file.
        ``rows`` is how many rows ``df`` has at most, if that is known: many rows
        are dealt out among more tasks, so that a task's share stays small.
        """
        if not self.partition_by:
            raise ValueError("replace_partitions needs partition columns")
        path = self.current_path()
        if path is None:
            self.overwrite(df, "replace_partitions", deal_out, rows)
            return
        (
            self._writer(df, deal_out, rows)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .parquet(path)
        )
