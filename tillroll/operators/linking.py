"""Grouping customer accounts that belong to one person.

Accounts are linked by an equal email (letter case folded) or an equal phone
number, and groups are the connected sets of those links, chains included.
Instead of emitting every pair of accounts that share a value (quadratic in
a popular value), each account is linked to the smallest account with that value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.graph import connected_components, stored


def shared_values(customers: DataFrame) -> DataFrame:
    """(customer_id, value) for every email or phone held by two or more accounts."""
    emails = customers.select("customer_id", F.concat(F.lit("e:"), F.lower("email")).alias("value"))
    phones = customers.select("customer_id", F.concat(F.lit("p:"), F.col("phone_number")).alias("value"))
    held = (
        emails.unionByName(phones)
        .where(F.col("value").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )
    shared = held.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("value")
    return held.join(shared, "value", "left_semi")


def connected_labels(members: DataFrame) -> DataFrame:
    """(customer_id, label): the smallest customer_id reachable through shared values."""
    members = stored(members, "shared-values")
    first = stored(members.groupBy("value").agg(F.min("customer_id").alias("b")), "first-holders")
    edges = members.join(first, "value").select(F.col("customer_id").alias("a"), "b")
    return connected_components(edges).select(F.col("node").alias("customer_id"), F.col("component").alias("label"))


def duplicate_customer_accounts(customers: DataFrame) -> DataFrame:
    """One row per account in a group of two or more: group_id and group_size."""
    labels = connected_labels(shared_values(customers))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        "customer_id", F.col("label").alias("group_id"), "group_size"
    )
