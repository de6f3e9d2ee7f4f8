"""The business reports: revenue, customers, items, order value and hours.

Money reports read the stored order total, not the lines.  Every report
aggregates first and joins the small dimension afterwards, so the shuffle
carries one partial row per key and map task rather than every order; the
dimension side is broadcast only when adaptive execution measures it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import rounded_mean
from tillroll.operators.cleaning import current_orders, distinct_line_keys


def revenue_per_store(headers: DataFrame, stores: DataFrame) -> DataFrame:
    """Total stored revenue per store, highest first, with the store's city and address."""
    per_store = (
        current_orders(headers)
        .where(F.col("store_id").isNotNull())
        .groupBy("store_id")
        .agg(F.sum("total_amount").alias("total_revenue"))
    )
    return (
        per_store.join(stores.select("store_id", "city", "address"), "store_id")
        .select("store_id", "city", "address", "total_revenue")
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("store_id"))
    )


def customer_spend(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime spend per existing customer over current orders (guests drop out)."""
    spend = (
        current_orders(headers)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("lifetime_spend"))
    )
    return spend.join(customers.select("customer_id", "first_name", "last_name"), "customer_id")


def top_customers(headers: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest lifetime spend; the limit follows the join."""
    return (
        customer_spend(headers, customers)
        .select("customer_id", "first_name", "last_name", "lifetime_spend")
        .orderBy(F.desc_nulls_last("lifetime_spend"), F.asc("customer_id"))
        .limit(k)
    )


def top_customer_orders(headers: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """Every current order of the top n customers, all columns unchanged.

    The top-n key list has at most n rows, so broadcasting it is bounded by
    the parameter, not by the data.
    """
    top = top_customers(headers, customers, n).select("customer_id")
    orders = current_orders(headers)
    return orders.join(F.broadcast(top), "customer_id", "left_semi").select(*orders.columns)


def most_popular_item(lines: DataFrame, menu_items: DataFrame, k: int = 1) -> DataFrame:
    """The k items with the most units sold, ties by item id; exactly k rows on a tie."""
    units = (
        distinct_line_keys(lines, "item_id", "quantity")
        .groupBy("item_id")
        .agg(F.sum("quantity").alias("total_quantity_sold"))
    )
    return (
        units.join(menu_items.select("item_id", "name"), "item_id")
        .select("item_id", "name", "total_quantity_sold")
        .orderBy(F.desc_nulls_last("total_quantity_sold"), F.asc("item_id"))
        .limit(k)
    )


def average_order_value(headers: DataFrame) -> DataFrame:
    """Exact mean of non-null stored totals of current orders, rounded once to cents."""
    return current_orders(headers).agg(
        rounded_mean(F.sum("total_amount"), F.count("total_amount")).alias("average_order_value")
    )


def busiest_hours(headers: DataFrame) -> DataFrame:
    """Orders per wall-clock hour of day, busiest first; null timestamps form one row."""
    return (
        current_orders(headers)
        .groupBy(F.hour("order_timestamp").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("number_of_orders"))
        .orderBy(F.desc("number_of_orders"), F.asc_nulls_last("hour_of_day"))
    )


def table_row_counts(tables: dict[str, DataFrame], names: list[str]) -> DataFrame:
    """One exact count per table, every stored row included; empty tables give 0."""
    counts = None
    for name in names:
        one = tables[name].agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(name).alias("table_name"), "count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts


def rank_within(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """Rows ranked 1..k inside each group, using row_number over an ordered window.

    Filtering on the rank lets Spark insert a partial window-group limit
    before the shuffle, so at most k rows per group and map task move,
    even when one group holds a third of all rows.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


REVENUE_PER_STORE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) rn
                 FROM order_headers) WHERE rn = 1)
SELECT s.store_id, s.city, s.address, CAST(SUM(c.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM cur c JOIN stores s ON c.store_id = s.store_id
GROUP BY s.store_id, s.city, s.address
"""

TOP_CUSTOMERS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) rn
                 FROM order_headers) WHERE rn = 1)
SELECT c.customer_id, c.first_name, c.last_name,
       CAST(SUM(o.total_amount) AS DECIMAL(20,2)) AS lifetime_spend
FROM cur o JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY lifetime_spend DESC NULLS LAST, c.customer_id
LIMIT 10
"""

TOP_CUSTOMER_ORDERS_SQL = """
WITH cur AS (
  SELECT order_id, customer_id, store_id, order_timestamp, total_amount, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) rn
        FROM order_headers) WHERE rn = 1),
top AS (
  SELECT c.customer_id FROM cur o JOIN customers c ON o.customer_id = c.customer_id
  GROUP BY c.customer_id ORDER BY SUM(o.total_amount) DESC NULLS LAST, c.customer_id LIMIT 10)
SELECT * FROM cur WHERE customer_id IN (SELECT customer_id FROM top)
"""

MOST_POPULAR_ITEM_SQL = """
WITH l AS (SELECT DISTINCT order_id, line_no, item_id, quantity FROM order_items)
SELECT m.item_id, m.name, CAST(SUM(l.quantity) AS BIGINT) AS total_quantity_sold
FROM l JOIN menu_items m ON l.item_id = m.item_id
GROUP BY m.item_id, m.name
ORDER BY total_quantity_sold DESC NULLS LAST, m.item_id
LIMIT 1
"""

# The mean is taken in whole cents and rounded half away from zero with
# integer arithmetic, so the SQL result has no floating-point step.
AVERAGE_ORDER_VALUE_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) rn
                 FROM order_headers) WHERE rn = 1),
s AS (SELECT CAST(SUM(total_amount * 100) AS HUGEINT) AS cents, COUNT(total_amount) AS n FROM cur)
SELECT CASE WHEN n = 0 THEN NULL ELSE
  CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 END
  ::DECIMAL(10,2) AS average_order_value
FROM s
"""

BUSIEST_HOURS_SQL = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) rn
                 FROM order_headers) WHERE rn = 1)
SELECT CAST(hour(order_timestamp) AS INTEGER) AS hour_of_day, COUNT(*) AS number_of_orders
FROM cur GROUP BY 1
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'stores' AS table_name, COUNT(*) AS count FROM stores
UNION ALL SELECT 'customers', COUNT(*) FROM customers
UNION ALL SELECT 'ingredients', COUNT(*) FROM ingredients
UNION ALL SELECT 'menu_items', COUNT(*) FROM menu_items
UNION ALL SELECT 'menu_item_ingredients', COUNT(*) FROM menu_item_ingredients
UNION ALL SELECT 'order_headers', COUNT(*) FROM order_headers
UNION ALL SELECT 'order_items', COUNT(*) FROM order_items
"""
