"""Runnable jobs on customer accounts, baskets, forecasts and the dashboard extract."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.functions.sizing import work_dir
from tillroll.operators import baskets, copies, customers, forecast, linking, signups, visitors
from tillroll.plans.load import Attempts
from tillroll.sources.files import write_table
from tillroll.sources.tables import read_table, table_path
from tillroll.sources.versioned import VersionedTable


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who order again, per month of first order and months since."""
    return customers.customer_retention(read_table(spark, data_dir, "order_headers"))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of items on the same orders, with their lift."""
    return baskets.items_bought_together(read_table(spark, data_dir, "order_items"))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more items that are often ordered together."""
    return baskets.frequent_item_sets(read_table(spark, data_dir, "order_items"))


def match_signup_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existing accounts that hand-written sign-up forms belong to."""
    forms = spark.read.parquet(table_path(data_dir, "signup_forms"))
    return signups.match_signup_forms(forms, read_table(spark, data_dir, "customers"))


def sync_customers_copy(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Differences between the customers and their older copy; also writes the copy anew, equal to the customers.

    The new copy is a further version of the table in ``output_dir``, so a failed run leaves the one before in force.
    """
    held = VersionedTable(spark, output_dir or work_dir(spark, "customers-copy"))
    customers_ = read_table(spark, data_dir, "customers")
    copy = held.read(customers_.schema)
    if copy is None:
        copy = spark.read.schema(customers_.schema).parquet(table_path(data_dir, "customers_copy"))
    found = stored(copies.copy_differences(customers_, copy, "customer_id"), "copy-differences")
    held.write(customers_)
    return found


def distinct_customers_by_period(
    spark: SparkSession, data_dir: str, first_month: str = "2024-01-01", last_month: str = "2025-12-01", output_dir: str | None = None
) -> DataFrame:
    """Write a sketch of each store's customers a day, and answer every period of whole months from these alone."""
    held = VersionedTable(spark, output_dir or work_dir(spark, "customer-sketches"))
    sketches = held.write(visitors.daily_sketches(read_table(spark, data_dir, "order_headers")))
    return visitors.customers_by_period(sketches, first_month, last_month)


def dashboard_extract(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one wide table of order lines."""
    names = ("order_items", "order_headers", "stores", "customers", "menu_items")
    wide = baskets.dashboard_extract(*(read_table(spark, data_dir, n) for n in names))
    return write_table(wide, output_dir or work_dir(spark, "dashboard_extract"))


def merge_customer_accounts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the accounts of one person; writes customers, orders and ``account_merges``, then a marker."""
    out = output_dir or work_dir(spark, "merge_customer_accounts")
    accounts = read_table(spark, data_dir, "customers")
    groups = linking.duplicate_customer_accounts(accounts).where(F.col("customer_id") != F.col("group_id"))
    merges = write_table(
        groups.select("customer_id", F.col("group_id").alias("survivor_id")), os.path.join(out, "account_merges")
    )
    kept, moved = customers.merge_accounts(accounts, read_table(spark, data_dir, "order_headers"), merges)
    write_table(kept, os.path.join(out, "customers"))
    orders = write_table(moved, os.path.join(out, "order_headers"))
    Attempts(spark, out).commit(out)
    return orders


def mask_customer_data(spark: SparkSession, data_dir: str, secret: str, output_dir: str | None = None) -> DataFrame:
    """Write customers with personal data replaced; keep ``secret`` to get the same masks again."""
    masked = customers.mask_customers(read_table(spark, data_dir, "customers"), secret)
    return write_table(masked, output_dir or work_dir(spark, "masked_customers"))


def forecast_store_orders(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-12-01 00:00:00", output_dir: str | None = None
) -> DataFrame:
    """Orders per store and day for four weeks; also writes ``error``, the comparison with a plain repeat."""
    out = output_dir or work_dir(spark, "forecast")
    headers = read_table(spark, data_dir, "order_headers")
    expected = write_table(forecast.forecast_store_orders(headers, cutoff), os.path.join(out, "forecast"))
    write_table(forecast.forecast_error(headers, expected, cutoff), os.path.join(out, "error"))
    return expected
