"""Per-store and per-customer breakdowns of current orders.

Store ids are few and one store can hold a large share of orders, so every
job here aggregates (partial, map-side) before any window or join; windows
then run over already-aggregated rows with a partial top-k before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import rounded_mean
from tillroll.operators.cleaning import current_orders, distinct_line_keys
from tillroll.operators.reports import rank_within


def store_daily_sales(headers: DataFrame) -> DataFrame:
    """Orders and stored revenue per (store_id, calendar day); unknown stores included."""
    return daily_sales_of(current_orders(headers))


def daily_sales_of(orders: DataFrame) -> DataFrame:
    """store_daily_sales over an already-reduced current-orders table."""
    return (
        orders.where(F.col("store_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .groupBy("store_id", F.to_date("order_timestamp").alias("order_date"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue"))
    )


def busiest_hours_per_store(headers: DataFrame) -> DataFrame:
    """Orders per (store_id, hour of day) for staffing."""
    return (
        current_orders(headers)
        .where(F.col("store_id").isNotNull() & F.col("order_timestamp").isNotNull())
        .groupBy("store_id", F.hour("order_timestamp").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("number_of_orders"))
    )


def top_items_per_store(headers: DataFrame, lines: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling items by units at each store, ranked 1..k."""
    orders = current_orders(headers).where(F.col("store_id").isNotNull()).select("order_id", "store_id")
    units = (
        distinct_line_keys(lines, "item_id", "quantity")
        .join(orders, "order_id")
        .groupBy("store_id", "item_id")
        .agg(F.sum("quantity").alias("units"))
    )
    ranked = rank_within(units, "store_id", [F.desc_nulls_last("units"), F.asc("item_id")], k)
    return ranked.select("store_id", F.col("rank").cast("int"), "item_id", "units")


def top_customers_per_store(headers: DataFrame, customers: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-spending existing customers at each store, ranked 1..k."""
    spend = (
        current_orders(headers)
        .where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("store_id", "customer_id")
        .agg(F.sum("total_amount").alias("spend"))
        # After the partial aggregate a hot account is one row per store and task.
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    ranked = rank_within(spend, "store_id", [F.desc_nulls_last("spend"), F.asc("customer_id")], k)
    return ranked.select("store_id", F.col("rank").cast("int"), "customer_id", "spend")


def average_order_value_per_store(headers: DataFrame) -> DataFrame:
    """Order count and exact mean stored total per store, rounded once to cents."""
    return (
        current_orders(headers)
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            rounded_mean(F.sum("total_amount"), F.count("total_amount")).alias("average_order_value"),
        )
    )


def revenue_by_city(headers: DataFrame, stores: DataFrame) -> DataFrame:
    """Stored revenue per city as stored, with the number of stores that sold there."""
    per_store = (
        current_orders(headers)
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    return (
        per_store.join(stores.select("store_id", "city"), "store_id")
        .groupBy("city")
        .agg(F.countDistinct("store_id").alias("stores"), F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"))
    )


def customer_order_summary(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per existing customer: order count, spend, first and last order time."""
    return (
        current_orders(headers)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total_amount").alias("spend"),
            F.min("order_timestamp").alias("first_order_at"),
            F.max("order_timestamp").alias("last_order_at"),
        )
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )


def lines_per_order_distribution(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """How many current orders have 0, 1, 2, ... distinct lines."""
    per_order = distinct_line_keys(lines).groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    orders = current_orders(headers).select("order_id")
    return (
        orders.join(per_order, "order_id", "left")
        .groupBy(F.coalesce("n", F.lit(0)).cast("int").alias("lines_per_order"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


_CUR = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) rn
                 FROM order_headers) WHERE rn = 1)
"""

STORE_DAILY_SALES_SQL = _CUR + """
SELECT store_id, CAST(order_timestamp AS DATE) AS order_date, COUNT(*) AS orders,
       CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM cur WHERE store_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY 1, 2
"""

BUSIEST_HOURS_PER_STORE_SQL = _CUR + """
SELECT store_id, CAST(hour(order_timestamp) AS INTEGER) AS hour_of_day, COUNT(*) AS number_of_orders
FROM cur WHERE store_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY 1, 2
"""

TOP_ITEMS_PER_STORE_SQL = _CUR + """,
l AS (SELECT DISTINCT order_id, line_no, item_id, quantity FROM order_items),
u AS (SELECT c.store_id, l.item_id, CAST(SUM(l.quantity) AS BIGINT) AS units
      FROM l JOIN cur c ON l.order_id = c.order_id WHERE c.store_id IS NOT NULL GROUP BY 1, 2)
SELECT store_id, rank, item_id, units FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY units DESC NULLS LAST, item_id) AS INTEGER) AS rank
  FROM u) WHERE rank <= 3
"""

TOP_CUSTOMERS_PER_STORE_SQL = _CUR + """,
s AS (SELECT o.store_id, o.customer_id, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS spend
      FROM cur o JOIN customers c ON o.customer_id = c.customer_id
      WHERE o.store_id IS NOT NULL GROUP BY 1, 2)
SELECT store_id, rank, customer_id, spend FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY spend DESC NULLS LAST, customer_id) AS INTEGER) AS rank
  FROM s) WHERE rank <= 3
"""

AVERAGE_ORDER_VALUE_PER_STORE_SQL = _CUR + """,
s AS (SELECT store_id, COUNT(*) AS orders, CAST(SUM(total_amount * 100) AS HUGEINT) AS cents,
             COUNT(total_amount) AS n
      FROM cur WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT store_id, orders,
  CASE WHEN n = 0 THEN NULL ELSE
    CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 END
    ::DECIMAL(10,2) AS average_order_value
FROM s
"""

REVENUE_BY_CITY_SQL = _CUR + """
SELECT s.city, COUNT(DISTINCT s.store_id) AS stores, CAST(SUM(c.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM cur c JOIN stores s ON c.store_id = s.store_id GROUP BY s.city
"""

CUSTOMER_ORDER_SUMMARY_SQL = _CUR + """
SELECT o.customer_id, COUNT(*) AS orders, CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS spend,
       MIN(o.order_timestamp) AS first_order_at, MAX(o.order_timestamp) AS last_order_at
FROM cur o JOIN customers c ON o.customer_id = c.customer_id GROUP BY o.customer_id
"""

LINES_PER_ORDER_DISTRIBUTION_SQL = _CUR + """,
l AS (SELECT order_id, COUNT(*) AS n FROM (SELECT DISTINCT order_id, line_no FROM order_items) GROUP BY order_id)
SELECT CAST(COALESCE(l.n, 0) AS INTEGER) AS lines_per_order, COUNT(*) AS orders
FROM cur c LEFT JOIN l ON c.order_id = l.order_id GROUP BY 1
"""
