"""Audits that compare tables with each other: totals, prices and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import current_orders, distinct_line_keys
from tillroll.operators.pricing import order_totals, price_in_force


def order_total_audit(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Current orders with lines whose stored total differs from the total of their lines."""
    computed = order_totals(lines).withColumnRenamed("total_amount", "line_total")
    stored = current_orders(headers).select("order_id", F.col("total_amount").alias("stored_total"))
    joined = stored.join(computed, "order_id")
    return joined.where(~F.col("stored_total").eqNullSafe(F.col("line_total")) | F.col("stored_total").isNull()).select(
        "order_id",
        "stored_total",
        "line_total",
        (F.col("stored_total") - F.col("line_total")).cast("decimal(11,2)").alias("difference"),
    )


def orders_without_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Current orders whose id is on no stored line."""
    with_lines = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return (
        current_orders(headers)
        .join(with_lines, "order_id", "left_anti")
        .select("order_id", "store_id", "order_timestamp", "total_amount")
    )


def customers_without_orders(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Accounts that are the customer of no current order."""
    buyers = current_orders(headers).select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "first_name", "last_name", "email"
    )


def price_snapshot_audit(lines: DataFrame, headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Lines whose snapshotted price differs from the menu price in force at order time."""
    priced = distinct_line_keys(lines, "item_id", "unit_price").where(F.col("unit_price").isNotNull())
    times = (
        current_orders(headers)
        .where(F.col("order_timestamp").isNotNull())
        .select("order_id", "order_timestamp")
    )
    located = priced.join(times, "order_id")
    with_price = price_in_force(located, changes, "order_timestamp")
    return with_price.where(
        F.col("price_in_force").isNull() | (F.col("unit_price") != F.col("price_in_force"))
    ).select("order_id", "line_no", "item_id", "order_timestamp", "unit_price", "price_in_force")


_CUR = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) rn
                 FROM order_headers) WHERE rn = 1)
"""

ORDER_TOTAL_AUDIT_SQL = _CUR + """,
t AS (SELECT order_id, CAST(SUM(unit_price * quantity) AS DECIMAL(10,2)) AS line_total
      FROM (SELECT DISTINCT order_id, line_no, quantity, unit_price FROM order_items) GROUP BY order_id)
SELECT c.order_id, c.total_amount AS stored_total, t.line_total,
       CAST(c.total_amount - t.line_total AS DECIMAL(11,2)) AS difference
FROM cur c JOIN t ON c.order_id = t.order_id
WHERE c.total_amount IS NULL OR t.line_total IS NULL OR c.total_amount <> t.line_total
"""

ORDERS_WITHOUT_LINES_SQL = _CUR + """
SELECT order_id, store_id, order_timestamp, total_amount FROM cur
WHERE order_id NOT IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = _CUR + """
SELECT customer_id, first_name, last_name, email FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM cur WHERE customer_id IS NOT NULL)
"""

PRICE_SNAPSHOT_AUDIT_SQL = _CUR + """,
l AS (SELECT DISTINCT order_id, line_no, item_id, unit_price FROM order_items WHERE unit_price IS NOT NULL),
ch AS (SELECT DISTINCT change_id, item_id, new_price, effective_at, recorded_at
       FROM menu_price_changes WHERE new_price IS NOT NULL),
x AS (SELECT l.order_id, l.line_no, l.item_id, c.order_timestamp, l.unit_price, ch.new_price,
             row_number() OVER (PARTITION BY l.order_id, l.line_no
                                ORDER BY ch.effective_at DESC NULLS LAST, ch.recorded_at DESC NULLS LAST,
                                         ch.change_id DESC NULLS LAST) AS rn
      FROM l JOIN cur c ON l.order_id = c.order_id AND c.order_timestamp IS NOT NULL
      LEFT JOIN ch ON ch.item_id = l.item_id AND ch.effective_at <= c.order_timestamp)
SELECT order_id, line_no, item_id, order_timestamp, unit_price, new_price AS price_in_force
FROM x WHERE rn = 1 AND (new_price IS NULL OR new_price <> unit_price)
"""
