"""Comparing large groups block by block, with results no larger than the blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, group: list[str], node: str, blocks: Column) -> DataFrame:
    """Deal each group's members into blocks and pair the blocks, each with itself too.

    ``blocks`` aggregates a group to its number of blocks. A member gets one row
    for each pair its block is in, with columns ``low``, ``high`` and ``block``.
    """
    counts = members.groupBy(*group).agg(blocks.cast("long").alias("blocks"))
    return (
        members.join(counts, group)
        .withColumn("block", F.pmod(F.xxhash64(node), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def least_reachable(linked: np.ndarray, a: np.ndarray, b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each of ``a`` and ``b`` reaches over the links between them.

    ``linked`` is a matrix of ``a`` by ``b``; ``same`` says that both are one block.
    """
    most = np.iinfo(np.int64).max
    x, y = a, b
    while True:
        x2 = np.minimum(x, np.where(linked, y[None, :], most).min(1))
        y2 = np.minimum(y, np.where(linked, x2[:, None], most).min(0))
        if same:
            x2 = y2 = np.minimum(x2, y2)
        if (x2 == x).all() and (y2 == y).all():
            return x, y
        x, y = x2, y2
