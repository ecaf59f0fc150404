"""Structured Streaming versions of the incremental loads.

Each stream reads arriving drops (Parquet files of a landing or archive
folder, or a feed), keeps its progress in a checkpoint folder and writes its
table after every micro-batch through ``foreachBatch``. Writes are
idempotent per batch id, so a batch replayed after a crash is not applied
twice, and the results do not depend on how drops are grouped into batches.
"""
