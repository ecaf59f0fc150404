"""Customer identity clusters: customers linked through a shared email or phone.

Links are built as stars, never as all pairs: every customer sharing a
normalised email (or phone) is linked to the smallest customer id holding it,
so a value shared by many customers adds one edge per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import digits_only, normalise_email
from strata.operators.graph import connected_components

MIN_PHONE_DIGITS = 10


def identity_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) for each usable email and phone of a customer."""
    email = customers.select("customer_id", F.concat(F.lit("e:"), normalise_email("email")).alias("key"))
    digits = digits_only("phone")
    phone = customers.select(
        "customer_id",
        F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), digits)).alias("key"),
    )
    return email.unionByName(phone).filter(F.col("key").isNotNull()).distinct()


def star_edges(keys: DataFrame) -> DataFrame:
    anchors = keys.groupBy("key").agg(F.min("customer_id").alias("dst"))
    return keys.join(anchors, "key").select(F.col("customer_id").alias("src"), "dst")


def identity_clusters(customers: DataFrame) -> DataFrame:
    """One row per customer in a cluster of two or more customers."""
    keys = identity_keys(customers)
    comp = connected_components(customers.select(F.col("customer_id").alias("node")), star_edges(keys))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").filter(F.col("cluster_size") >= 2).select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
