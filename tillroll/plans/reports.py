"""Runnable report jobs: each reads the tables it needs from a data folder.

Every function takes ``(spark, data_dir)`` plus optional parameters and
returns a DataFrame; nothing is collected, so the caller decides whether to
show, write or count the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audits, cleaning, price_effects, pricing, reports, rhythm, sales, stock, store_reports
from tillroll.sources.tables import SEVEN, read_table, read_tables, table_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def current_orders(spark, data_dir):
    """One row per order_id: the version with the greatest ingested_at."""
    return cleaning.current_orders(_t(spark, data_dir, "order_headers"))


def dedupe_order_lines(spark, data_dir):
    """One row per (order_id, line_no); rows equal in that pair are copies."""
    return cleaning.dedupe_order_lines(_t(spark, data_dir, "order_items"))


def revenue_per_store(spark, data_dir):
    """Total stored revenue per store, highest first, with the store's city and address."""
    return reports.revenue_per_store(_t(spark, data_dir, "order_headers"), _t(spark, data_dir, "stores"))


def top_customers(spark, data_dir, k: int = 10):
    """The k customers with the highest lifetime spend; the limit follows the join."""
    return reports.top_customers(_t(spark, data_dir, "order_headers"), _t(spark, data_dir, "customers"), k)


def top_customer_orders(spark, data_dir, n: int = 10):
    """Every current order of the top n customers, all columns unchanged."""
    return reports.top_customer_orders(_t(spark, data_dir, "order_headers"), _t(spark, data_dir, "customers"), n)


def most_popular_item(spark, data_dir, k: int = 1):
    """The k items with the most units sold, ties by item id; exactly k rows on a tie."""
    return reports.most_popular_item(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "menu_items"), k)


def average_order_value(spark, data_dir):
    """Exact mean of non-null stored totals of current orders, rounded once to cents."""
    return reports.average_order_value(_t(spark, data_dir, "order_headers"))


def busiest_hours(spark, data_dir):
    """Orders per wall-clock hour of day, busiest first; null timestamps form one row."""
    return reports.busiest_hours(_t(spark, data_dir, "order_headers"))


def table_row_counts(spark, data_dir):
    """One exact count per table, every stored row included; empty tables give 0."""
    return reports.table_row_counts(read_tables(spark, data_dir), list(SEVEN))


def store_daily_sales(spark, data_dir):
    """Orders and stored revenue per (store_id, calendar day); unknown stores included."""
    return store_reports.store_daily_sales(_t(spark, data_dir, "order_headers"))


def busiest_hours_per_store(spark, data_dir):
    """Orders per (store_id, hour of day) for staffing."""
    return store_reports.busiest_hours_per_store(_t(spark, data_dir, "order_headers"))


def top_items_per_store(spark, data_dir, k: int = 3):
    """The k best-selling items by units at each store, ranked 1..k."""
    return store_reports.top_items_per_store(
        _t(spark, data_dir, "order_headers"), _t(spark, data_dir, "order_items"), k
    )


def top_customers_per_store(spark, data_dir, k: int = 3):
    """The k highest-spending existing customers at each store, ranked 1..k."""
    return store_reports.top_customers_per_store(
        _t(spark, data_dir, "order_headers"), _t(spark, data_dir, "customers"), k
    )


def average_order_value_per_store(spark, data_dir):
    """Order count and exact mean stored total per store, rounded once to cents."""
    return store_reports.average_order_value_per_store(_t(spark, data_dir, "order_headers"))


def revenue_by_city(spark, data_dir):
    """Stored revenue per city as stored, with the number of stores that sold there."""
    return store_reports.revenue_by_city(_t(spark, data_dir, "order_headers"), _t(spark, data_dir, "stores"))


def customer_order_summary(spark, data_dir):
    """Per existing customer: order count, spend, first and last order time."""
    return store_reports.customer_order_summary(
        _t(spark, data_dir, "order_headers"), _t(spark, data_dir, "customers")
    )


def lines_per_order_distribution(spark, data_dir):
    """How many current orders have 0, 1, 2, ... distinct lines."""
    return store_reports.lines_per_order_distribution(
        _t(spark, data_dir, "order_headers"), _t(spark, data_dir, "order_items")
    )


def menu_item_sales(spark, data_dir):
    """Lines, units and line revenue per menu item that has sold."""
    return sales.menu_item_sales(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "menu_items"))


def category_sales(spark, data_dir):
    """Units and line revenue per category value exactly as stored."""
    return sales.category_sales(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "menu_items"))


def store_rhythm_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods between the days on which a store's weekly rhythm of orders changed for good."""
    return rhythm.store_rhythm_changes(read_table(spark, data_dir, "order_headers"))


def ingredient_stock_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ingredient's stock day by day, when it ran out and how much was lacking."""
    read = lambda name: read_table(spark, data_dir, name)
    deliveries = spark.read.parquet(table_path(data_dir, "ingredient_deliveries"))
    return stock.ingredient_stock_ledger(
        read("ingredients"), deliveries, read("menu_item_ingredients"), read("order_items"), read("order_headers"))


def ingredient_consumption(spark, data_dir):
    """Quantity of each ingredient used by all sold units: recipe x units sold."""
    return sales.ingredient_consumption(
        _t(spark, data_dir, "order_items"),
        _t(spark, data_dir, "menu_item_ingredients"),
        _t(spark, data_dir, "ingredients"),
    )


def items_never_sold(spark, data_dir):
    """Menu items whose id is on no stored line: the ones a restrict rule lets go."""
    return sales.items_never_sold(_t(spark, data_dir, "menu_items"), _t(spark, data_dir, "order_items"))


def order_total_audit(spark, data_dir):
    """Current orders with lines whose stored total differs from the total of their lines."""
    return audits.order_total_audit(_t(spark, data_dir, "order_headers"), _t(spark, data_dir, "order_items"))


def orders_without_lines(spark, data_dir):
    """Current orders whose id is on no stored line."""
    return audits.orders_without_lines(_t(spark, data_dir, "order_headers"), _t(spark, data_dir, "order_items"))


def customers_without_orders(spark, data_dir):
    """Accounts that are the customer of no current order."""
    return audits.customers_without_orders(_t(spark, data_dir, "customers"), _t(spark, data_dir, "order_headers"))


def price_snapshot_audit(spark, data_dir):
    """Lines whose snapshotted price differs from the menu price in force at order time."""
    return audits.price_snapshot_audit(
        _t(spark, data_dir, "order_items"),
        _t(spark, data_dir, "order_headers"),
        _t(spark, data_dir, "menu_price_changes"),
    )


def price_change_effect(spark, data_dir, days: int = 28):
    """Units sold in the weeks before and after each menu price change, of the item and of all items."""
    return price_effects.price_change_effect(
        _t(spark, data_dir, "menu_price_changes"), _t(spark, data_dir, "order_items"), _t(spark, data_dir, "order_headers"), days)


def order_totals(spark, data_dir):
    """Per order with at least one distinct line: sum of unit_price x quantity, exact."""
    return pricing.order_totals(_t(spark, data_dir, "order_items"))


def snapshot_prices(spark, data_dir):
    """New lines (no key yet) without a price take their item's menu price."""
    return pricing.snapshot_prices(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "menu_items"))


def backfill_order_totals(spark, data_dir):
    """Current orders with total_amount replaced by the computed total where there is one."""
    return pricing.backfill_order_totals(_t(spark, data_dir, "order_headers"), _t(spark, data_dir, "order_items"))
