"""Correcting totals by group when new order versions arrive, without recomputing from scratch.

Current orders are the state: an arriving batch only touches the orders it
names.  Aggregates kept beside it are corrected by a delta: the old versions
of the touched orders are subtracted and their new winners added, so a
correction that moves an order to another store or day moves its count and
revenue with it, and re-applying a batch yields a zero delta.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_keys() -> dict:
    return {"store_id": F.col("store_id"), "order_date": F.to_date("order_timestamp")}


def has_day_and_store() -> Column:
    return F.col("store_id").isNotNull() & F.col("order_timestamp").isNotNull()


def group_parts(orders: DataFrame, keys: dict, keep, sign: int) -> DataFrame:
    """Order count, total and count of non-null totals per group, times ``sign``."""
    rows = orders if keep is None else orders.where(keep)
    return rows.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(
        (F.count(F.lit(1)) * sign).alias("orders"),
        (F.sum(F.coalesce("total_amount", F.lit(0).cast("decimal(10,2)"))) * sign).alias("revenue"),
        (F.count("total_amount") * sign).alias("priced"),
    )


def apply_group_delta(state: DataFrame, old: DataFrame, new: DataFrame, keys: dict, keep=None) -> DataFrame:
    """Group totals with the old versions of touched orders subtracted and the new ones added.

    Null group keys are ordinary groups here (the null-hour row of a report).
    Groups left with no order disappear.
    """
    names = list(keys)
    parts = group_parts(old, keys, keep, -1).unionByName(group_parts(new, keys, keep, 1))
    return (
        state.unionByName(parts)
        .groupBy(*names)
        .agg(
            F.sum("orders").cast("bigint").alias("orders"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
            F.sum("priced").cast("bigint").alias("priced"),
        )
        .where(F.col("orders") > 0)
    )


def empty_group_state(spark, keys_schema: str) -> DataFrame:
    return spark.createDataFrame([], f"{keys_schema}, orders bigint, revenue decimal(20,2), priced bigint")


def group_view(state: DataFrame, names: list[str]) -> DataFrame:
    """Published columns of a group state: revenue is null when no total was non-null."""
    return state.select(
        *names,
        F.col("orders").cast("bigint"),
        F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(20,2)").alias("revenue"),
    )
