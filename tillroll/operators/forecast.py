"""Forecasting each store's orders per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import current_orders

HISTORY_DAYS = 56
HORIZON_DAYS = 28


def _before(headers: DataFrame, cutoff: str) -> DataFrame:
    return headers.where(F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz"))


def daily_orders(headers: DataFrame) -> DataFrame:
    """Current orders per store and day."""
    return (
        current_orders(headers).groupBy("store_id", F.col("order_timestamp").cast("date").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("orders")).dropna()
    )


def forecast_store_orders(headers: DataFrame, cutoff: str) -> DataFrame:
    """Expected orders per store for each of the four weeks' days from ``cutoff`` on.

    A store's daily mean over the last eight weeks, or since it opened, times the weekday's share over all
    stores.  Uses only rows that arrived before ``cutoff``.
    """
    known = _before(headers, cutoff)
    start = F.lit(cutoff).cast("timestamp_ntz").cast("date")
    days = daily_orders(known).where(F.col("order_date") < start)
    age = F.greatest(F.lit(1), F.least(F.lit(HISTORY_DAYS), F.datediff(start, F.min("order_date"))))
    recent = F.datediff(start, "order_date") <= HISTORY_DAYS
    means = days.groupBy("store_id").agg((F.sum(F.when(recent, F.col("orders")).otherwise(0)) / age).alias("daily"))
    weekdays = days.where(recent).groupBy(F.weekday("order_date").alias("weekday")).agg(F.sum("orders").alias("n"))
    total = weekdays.agg(F.sum("n").alias("all"))
    factors = weekdays.join(F.broadcast(total)).select("weekday", (7 * F.col("n") / F.col("all")).alias("factor"))
    ahead = F.explode(F.sequence(start, F.date_add(start, HORIZON_DAYS - 1))).alias("order_date")
    return (
        known.select("store_id").dropna().distinct().select("store_id", ahead)
        .join(means, "store_id", "left")
        .join(F.broadcast(factors), F.weekday("order_date") == F.col("weekday"), "left")  # seven rows at most
        .select("store_id", "order_date", F.coalesce(F.col("daily") * F.col("factor"), F.lit(0.0)).alias("expected_orders"))
    )


def forecast_error(headers: DataFrame, forecast: DataFrame, cutoff: str) -> DataFrame:
    """One row: squared errors of the forecast, and of repeating the last week before ``cutoff``."""
    start = F.lit(cutoff).cast("timestamp_ntz").cast("date")
    last = daily_orders(_before(headers, cutoff)).where(F.datediff(start, "order_date").between(1, 7)).select(
        "store_id", F.weekday("order_date").alias("weekday"), F.col("orders").alias("repeated")
    )
    compared = (
        forecast.join(daily_orders(headers), ["store_id", "order_date"], "left")
        .withColumn("weekday", F.weekday("order_date")).join(last, ["store_id", "weekday"], "left")
    )
    actual = F.coalesce("orders", F.lit(0))
    return compared.agg(
        F.sum(F.pow(F.col("expected_orders") - actual, 2)).alias("forecast_error"),
        F.sum(F.pow(F.coalesce("repeated", F.lit(0)) - actual, 2)).alias("repeat_error"),
    )
