"""Streaming policy upsert against a static table of silver customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.operators.merge import merge_upsert
from strata.plans import silver as S
from strata.sinks.tables import LayerTable
from strata.streaming.claims import last_batch, run_available, read_stream


def stream_policy_upsert(
    spark: SparkSession,
    source: str,
    customers: DataFrame,
    silver: LayerTable,
    checkpoint: str,
    now,
    max_files: int | None = None,
) -> None:
    stream = read_stream(spark, source, schemas.POLICY_LANDING, max_files)
    update = S.POLICY_COLUMNS[1:] + ["source_load_date"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(silver):
            return
        src = S.stamp_and_day(S.latest_policy(S.accept_policy(batch, customers)), now)
        nxt = merge_upsert(
            silver.read(), src, ["policy_id"], now, update_cols=update, guard=S.policy_not_older, check_cardinality=False
        )
        silver.overwrite(nxt, f"batch:{batch_id}")

    run_available(stream, handle, checkpoint)
