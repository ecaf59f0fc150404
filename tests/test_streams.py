"""Streaming jobs: agreement with SQL, and results independent of batch sizes
and of a stop and restart from the checkpoint."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from strata.jobs import duckdb_sql as Q
from strata.jobs import period_sql as PQ
from strata.jobs import streams as J
from strata.jobs.common import NOW
from strata.schemas import SILVER_CLAIM
from strata.sinks.tables import LayerTable
from strata.streaming import claims as SC
from strata.streaming.overdue import stream_overdue_alerts
from tests.conftest import data_root
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (J.claim_stream_upsert, Q.CLAIM_STREAM_UPSERT_SQL),
    (J.claim_stream_dedup, Q.CLAIM_STREAM_DEDUP_SQL),
    (J.claim_stream_monthly_counts, Q.CLAIM_STREAM_MONTHLY_COUNTS_SQL),
    (J.claim_stream_late_rows, Q.CLAIM_STREAM_LATE_ROWS_SQL),
    (J.policy_stream_upsert, Q.POLICY_STREAM_UPSERT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_matches_sql(spark, job, sql):
    data_dir = f"{data_root()}/odd"
    assert_same_rows(job(spark, data_dir).collect(), duck_rows(data_dir, sql))


def _split_drops(spark, data_dir: str, parts: int) -> str:
    """Write the claim feed as ``parts`` files, one group of drop days each."""
    root = tempfile.mkdtemp(prefix="claim-drops-")
    claims = spark.read.parquet(f"{data_dir}/claim_feed.parquet")
    days = claims.select("load_date").distinct().orderBy("load_date").collect()
    step = max(1, len(days) // parts)
    for i in range(0, len(days), step):
        chunk = [r[0] for r in days[i:i + step]]
        claims.filter(F.col("load_date").isin(chunk)).coalesce(1).write.parquet(f"{root}/src/part={i:06d}")
    return root


def test_claim_upsert_independent_of_batches_and_restart(spark):
    data_dir = f"{data_root()}/sf0.001"
    root = _split_drops(spark, data_dir, 6)
    policies = spark.read.parquet(f"{data_dir}/policy_feed.parquet")
    one = LayerTable(spark, f"{root}/one", SILVER_CLAIM)
    SC.stream_claim_upsert(spark, f"{root}/src", policies, one, f"{root}/ck-one", NOW)
    many = LayerTable(spark, f"{root}/many", SILVER_CLAIM)
    SC.stream_claim_upsert(spark, f"{root}/src", policies, many, f"{root}/ck-many", NOW, max_files=1)
    a = [tuple(r) for r in one.read().select(*SC.VERSION_COLUMNS).collect()]
    b = [tuple(r) for r in many.read().select(*SC.VERSION_COLUMNS).collect()]
    assert_same_rows(a, b)
    # Restarting from the checkpoint after the stream caught up changes nothing.
    SC.stream_claim_upsert(spark, f"{root}/src", policies, many, f"{root}/ck-many", NOW, max_files=1)
    assert_same_rows(many.read().select(*SC.VERSION_COLUMNS).collect(), b)


def test_monthly_counts_independent_of_batches(spark):
    data_dir = f"{data_root()}/sf0.001"
    root = _split_drops(spark, data_dir, 5)
    t1 = LayerTable(spark, f"{root}/c1")
    SC.stream_version_counts(spark, f"{root}/src", t1, f"{root}/ck1")
    t2 = LayerTable(spark, f"{root}/c2")
    SC.stream_version_counts(spark, f"{root}/src", t2, f"{root}/ck2", max_files=2)
    assert_same_rows(SC.monthly_counts(t1.read()).collect(), [tuple(r) for r in SC.monthly_counts(t2.read()).collect()])
    assert_same_rows(SC.late_rows(t1.read()).collect(), [tuple(r) for r in SC.late_rows(t2.read()).collect()])


def test_claim_upsert_resumes_when_more_drops_arrive(spark):
    data_dir = f"{data_root()}/sf0.001"
    root = _split_drops(spark, data_dir, 6)
    policies = spark.read.parquet(f"{data_dir}/policy_feed.parquet")
    parts = sorted(p.name for p in Path(f"{root}/src").iterdir() if p.name.startswith("part="))
    staged = f"{root}/arriving"
    # The stream runs while only the first half of the drops has landed, stops,
    # and restarts from its checkpoint after the rest arrives.
    for name in parts[: len(parts) // 2]:
        shutil.copytree(f"{root}/src/{name}", f"{staged}/{name}")
    table = LayerTable(spark, f"{root}/resumed", SILVER_CLAIM)
    SC.stream_claim_upsert(spark, staged, policies, table, f"{root}/ck-resume", NOW, max_files=1)
    for name in parts[len(parts) // 2:]:
        shutil.copytree(f"{root}/src/{name}", f"{staged}/{name}")
    SC.stream_claim_upsert(spark, staged, policies, table, f"{root}/ck-resume", NOW, max_files=1)
    whole = LayerTable(spark, f"{root}/whole", SILVER_CLAIM)
    SC.stream_claim_upsert(spark, f"{root}/src", policies, whole, f"{root}/ck-whole", NOW)
    assert_same_rows(table.read().select(*SC.VERSION_COLUMNS).collect(),
                     [tuple(r) for r in whole.read().select(*SC.VERSION_COLUMNS).collect()])


@pytest.mark.parametrize("failing_write", [None, 4, 5, 6])
def test_overdue_alerts_in_many_batches_and_after_a_stop(spark, monkeypatch, failing_write):
    data_dir = f"{data_root()}/sf0.001"
    root = _split_drops(spark, data_dir, 4)
    policies = spark.read.parquet(f"{data_dir}/policy_feed.parquet")

    def run():
        return stream_overdue_alerts(spark, f"{root}/src", policies, f"{root}/alerts", f"{root}/ck", max_files=1)

    if failing_write is not None:
        write, calls = LayerTable.replace_partitions, []

        def stopping(table, df):
            calls.append(table)
            if len(calls) == failing_write:
                raise RuntimeError("stopped")
            write(table, df)

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(LayerTable, "replace_partitions", stopping)
            run()
    expected = duck_rows(data_dir, PQ.CLAIM_STREAM_OVERDUE_ALERTS_SQL)
    assert_same_rows(run().collect(), expected)
    assert_same_rows(run().collect(), expected)
