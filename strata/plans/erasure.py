"""Erasing the personal data of customers whose retention period is over."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import parse_id_text
from strata.sinks.tables import LayerTable

PERSONAL = ("first_name", "last_name", "email", "phone", "date_of_birth")


def retention_limit(as_of: dt.date, years: int) -> dt.datetime:
    """Midnight UTC of the day that many calendar years before ``as_of`` (28 February for a missing leap day)."""
    day = as_of.replace(year=as_of.year - years, day=28 if (as_of.month, as_of.day) == (2, 29) else as_of.day)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def customers_due(customers: DataFrame, policy_feed: DataFrame, limit: dt.datetime) -> DataFrame:
    """Ids of silver customers registered before ``limit`` none of whose delivered policies, valid or not, lasts until then.

    A policy without an end keeps its customer; having no policy does not.
    """
    before = F.lit(limit)
    kept = policy_feed.filter(F.col("end_date").isNull() | (F.col("end_date") >= before)).select("customer_id").filter("customer_id is not null").distinct()
    return customers.filter(F.col("registration_date") < before).select("customer_id").join(kept, "customer_id", "left_anti")


def blank(rows: DataFrame, customer_id, due: DataFrame) -> DataFrame:
    """``rows`` with the personal fields NULL where the id is due, and whether it is as ``erased``."""
    marked = due.select(F.col("customer_id").alias("_due")).distinct()
    joined = rows.withColumn("_id", customer_id).join(marked, F.col("_id") == F.col("_due"), "left").withColumn("erased", F.col("_due").isNotNull())
    return joined.withColumns({c: F.when(~F.col("erased"), F.col(c)) for c in PERSONAL}).select(*rows.columns, "erased")


def erase_customers(silver: LayerTable, raw: list[LayerTable], policy_feed: DataFrame, limit: dt.datetime) -> DataFrame:
    """Blank the personal fields of all due customers in ``silver`` and in the ``raw`` tables, which hold the id as text.

    No row is removed. Each table switches to its new state once that is
    written whole, so a run that stops leaves all tables readable; running again
    finishes it, and changes nothing after that. Silver comes last, as it tells
    who is due. Superseded states stay on storage until its own clean-up
    removes them. Returns silver with the column ``erased``.
    """
    due = customers_due(silver.read(), policy_feed, limit).checkpoint()
    for table in raw:
        table.overwrite(blank(table.read(), parse_id_text("customer_id"), due).drop("erased"), "erase")
    result = blank(silver.read(), F.col("customer_id"), due)
    silver.overwrite(result.drop("erased"), "erase")
    return blank(silver.read(), F.col("customer_id"), due)
