"""Session-level helpers: the shared working folder and run timestamps."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Run timestamp used by jobs that take ``now`` but are started without one, so
# that two runs over the same input give the same rows.
DEFAULT_NOW = dt.datetime(2025, 7, 1, 0, 0, 0)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Layer tables, archives and stream checkpoints of a job live below it, so
    every executor sees them and they survive the loss of an executor. When
    the setting is absent on a local master (tests, a laptop) a private
    temporary folder is set; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="strata-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"


def as_timestamp(value: dt.datetime | dt.date | str | None) -> dt.datetime:
    """Normalise a run time given as datetime, date or ISO text."""
    if value is None:
        return DEFAULT_NOW
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
