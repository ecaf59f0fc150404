"""Mixing documents to target shares by iterative proportional fitting.

Tokens are summed per cell (source, language, topic). The cells' weights are
then raked to the target share of every source, language and topic in turn,
never above the tokens that exist, and each document is drawn with its cell's
weight over its cell's tokens as probability. Raking goes on until the weights
stay as they are; marginals that still miss their targets are logged. All steps are DataFrame operations
on the cell table, which has a row per combination, not per document.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

log = logging.getLogger(__name__)
DIMENSIONS = ("source", "lang", "topic")
WORDS = r"if(btrim({0}, ' \u0009\u000A\u000B\u000C\u000D') = '', 0, size(split(btrim({0}, ' \u0009\u000A\u000B\u000C\u000D'), '[ \\x09-\\x0D]+')))"


def text_form(text: str = "text") -> Column:
    """A topic for corpora without one: note, article or long form, by length."""
    n = F.length(F.coalesce(text, F.lit("")))
    return F.when(n < 1000, "note").when(n < 10000, "article").otherwise("long form")


def token_count(text: str = "text") -> Column:
    """White-space separated words of a text, at least one, so that every document weighs something."""
    return F.greatest(F.lit(1), F.expr(WORDS.format(f"coalesce({text}, '')"))).cast("long")


def _targets(cells: DataFrame, name: str, shares: dict[str, float] | None, temper: float) -> DataFrame:
    """(value, target share) of one dimension; without given shares, tempered shares of the data."""
    sums = cells.groupBy(name).agg(F.sum("tokens").alias("n"))
    if shares is None:
        wanted = sums.select(name, F.pow("n", F.lit(temper)).alias("part"))
    else:
        given = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]) if shares else F.lit(None)
        wanted = sums.select(name, F.coalesce(given[F.col(name)] if shares else F.lit(None).cast("double"), F.lit(0.0)).alias("part"))
    total = wanted.agg(F.sum("part")).first()[0] or 1.0
    return wanted.select(F.col(name).alias("value"), (F.col("part") / total).alias(f"to_{name}"))


def rake(cells: DataFrame, keep: float = 0.5, targets: dict[str, dict[str, float]] | None = None,
         temper: float = 0.7, tolerance: float = 1e-4, rounds: int = 300) -> DataFrame:
    """Cells (source, lang, topic, tokens) with ``probability``, the share of each to keep.

    ``gap_source``, ``gap_lang`` and ``gap_topic`` tell by how much the share of
    the cell's source, language and topic misses its target. Raking ends when a
    round moves less than ``tolerance`` of the wanted tokens, at the latest
    after ``rounds`` rounds.

    ``keep`` is the share of all tokens wanted. ``targets`` gives shares by
    dimension and value; a value left out is not wanted. A dimension without
    targets aims at its own shares to the power ``temper``, which lifts small
    groups. Where too few tokens exist, all are taken and the others make up for
    them as far as the remaining marginals allow.
    """
    checkpoint_root(cells.sparkSession)
    cells = cells.checkpoint()
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumns({"probability": F.lit(0.0)} | {f"gap_{name}": F.lit(0.0) for name in DIMENSIONS})
    for name in DIMENSIONS:
        aim = _targets(cells, name, (targets or {}).get(name), temper)
        cells = cells.join(aim, cells[name].eqNullSafe(aim["value"])).drop("value")
    cells = cells.withColumn("weight", F.col("tokens") * keep)
    wanted = float(keep * total)
    for _ in range(0, rounds, 3):
        for _ in range(3):
            cells = cells.withColumn("last", F.col("weight"))
            for name in DIMENSIONS:
                summed = F.sum("weight").over(Window.partitionBy(name))
                cells = cells.withColumn("reached", summed).withColumn(
                    "weight", F.when(F.col("reached") > 0, F.col("weight") * F.col(f"to_{name}") * wanted / F.col("reached")).otherwise(0.0))
            cells = cells.withColumn("weight", F.least("weight", F.col("tokens").cast("double")))
        cells = cells.checkpoint()
        if cells.agg(F.sum(F.abs(F.col("weight") - F.col("last")))).first()[0] <= tolerance * wanted:
            break
    for name in DIMENSIONS:
        cells = cells.withColumn(f"gap_{name}", F.sum("weight").over(Window.partitionBy(name)) / wanted - F.col(f"to_{name}"))
    cells = cells.checkpoint()
    for name in DIMENSIONS:
        missed = cells.filter(F.abs(f"gap_{name}") > 10 * tolerance).select(name, f"gap_{name}").distinct()
        for value, gap in missed.orderBy(F.desc(F.abs(f"gap_{name}"))).limit(20).collect():
            log.warning("share of %s %s is off its target by %+.4f", name, value, gap)
    return cells.select(*DIMENSIONS, "tokens", (F.col("weight") / F.col("tokens")).alias("probability"), *[f"gap_{name}" for name in DIMENSIONS])


def mix(docs: DataFrame, keep: float = 0.5, targets: dict[str, dict[str, float]] | None = None,
        topic: Column | None = None, seed: int = 17) -> DataFrame:
    """``docs`` (doc_id, text, lang, source, ...) as (row, tokens, topic, probability, kept).

    ``row`` is the whole input row. A null source or language is a group of its
    own. The draw is a hash of the id and ``seed``, so repeated rows and reruns
    share it; a row without an id is drawn by its text.
    """
    marked = docs.select(F.struct("*").alias("row"), "source", "lang", (text_form() if topic is None else topic).alias("topic"),
                         token_count().alias("tokens"), F.coalesce("doc_id", F.xxhash64("text")).alias("draw"))
    raked = rake(marked.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), keep, targets)
    chance = raked.select(*[F.col(d).alias(f"cell_{d}") for d in DIMENSIONS], "probability")
    same = [marked[d].eqNullSafe(chance[f"cell_{d}"]) for d in DIMENSIONS]
    unit = F.shiftrightunsigned(F.xxhash64("draw", F.lit(seed)), 11) / float(1 << 53)
    return marked.join(chance, same[0] & same[1] & same[2]).select("row", "tokens", "topic", "probability", (unit < F.col("probability")).alias("kept"))
