"""Claims that land before their policy: held back, and accepted once it lands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.merge import merge_upsert
from strata.operators.quality import passes_all
from strata.plans import silver as S
from strata.sinks.tables import LayerTable


def load_holding_back(claims: DataFrame, policies: DataFrame, quarantine: LayerTable, released: LayerTable, silver: LayerTable, last: dt.date, now: dt.datetime) -> None:
    """Load a batch of claim drops, and try again what earlier batches held back.

    ``claims`` are the drops that follow those loaded before; ``policies`` all
    policy rows landed by ``last``, the last day of the batch. A claim row that passes its
    row rules is held unless a row of its policy, valid or not, had landed by its
    own day. It is released on the day on which the first one lands. Accepted
    and released rows are merged into ``silver``, never over a newer version;
    the rows still waiting stay in ``quarantine``. A batch may cover any number
    of days. One that stopped may be loaded again: silver takes a version twice
    without harm, the batch's part of ``released`` is replaced, and the
    quarantine, from which both follow, changes last.
    """
    columns = claims.columns
    landed = policies.filter("policy_id is not null").groupBy("policy_id").agg(F.min("load_date").alias("_landed"))
    waiting = quarantine.read().select(*columns, F.lit(True).alias("_held"))
    fresh = claims.filter(passes_all(S.claim_row_rules())).select(*columns, F.lit(False).alias("_held"))
    tried = waiting.unionByName(fresh).join(landed, "policy_id", "left")
    accepted = tried.filter("_landed is not null")
    source = S.claim_to_silver(S.latest_claim(accepted.select(*columns)), now)
    silver.overwrite(merge_upsert(silver.read(), source, ["claim_id"], now, guard=S.claim_not_older, check_cardinality=False), "merge")
    late = accepted.filter("_landed > load_date").select(*columns, F.col("_landed").alias("released_on"), F.lit(last).alias("batch_end"))
    still = tried.filter("_landed is null").select(*columns)
    released.replace_partitions(late)
    quarantine.overwrite(still, "hold")
