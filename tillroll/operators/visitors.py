"""Distinct customers of each store in any period, from stored daily sketches.

A sketch is a small summary of a set.  Sketches can be merged, so the customers of a period are estimated from its
days without reading orders, and somebody who came on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import current_orders
from tillroll.sources.versioned import VersionedTable

#: 2 ** 13 registers give a standard error of about 1 %.
SKETCH_BITS = 13
SKETCHES = "store_id bigint, day date, sketch binary"


def daily_sketches(headers: DataFrame) -> DataFrame:
    """``store_id``, ``day`` and ``sketch``, the customers who ordered there that day."""
    orders = current_orders(headers).select("store_id", F.to_date("order_timestamp").alias("day"), "customer_id").dropna()
    return orders.groupBy("store_id", "day").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))


def renew_sketches(held: VersionedTable, headers: DataFrame, days: DataFrame) -> DataFrame:
    """Work out the sketches of ``days`` (a column ``day``) again and keep all others.

    Needed for the old and the new day of each order that was corrected.  ``headers`` are the orders with their corrections.
    There is one sketch for each store and day, so writing the table anew costs little beside reading orders.
    """
    days = F.broadcast(days.select("day").distinct())
    kept = held.read(SKETCHES).join(days, "day", "left_anti")
    return held.write(kept.unionByName(daily_sketches(headers).join(days, "day", "left_semi")).select("store_id", "day", "sketch"))


def customers_by_period(sketches: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Estimated customers of each store in every period of whole months between the two months.

    Periods in which a store had no customer are left out.
    """
    months = F.sequence(F.to_date(F.lit(first_month)), F.to_date(F.lit(last_month)), F.expr("INTERVAL 1 MONTH"))
    monthly = sketches.groupBy("store_id", F.trunc("day", "month").alias("last_month")).agg(F.hll_union_agg("sketch").alias("sketch"))
    every = sketches.select("store_id").distinct().withColumn("last_month", F.explode(months))
    # From each first month on, the sketches are merged month by month, so each period takes one more merge.
    growing = Window.partitionBy("store_id", "first_month").orderBy("last_month")
    return (
        every.join(monthly, ["store_id", "last_month"], "left")
        .withColumn("first_month", F.explode(F.filter(months, lambda m: m <= F.col("last_month"))))
        .select("store_id", "first_month", "last_month", F.hll_sketch_estimate(F.hll_union_agg("sketch").over(growing)).alias("customers"))
        .where("customers > 0")
    )
