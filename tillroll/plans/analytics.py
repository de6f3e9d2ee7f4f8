"""Runnable approximate and account-linking jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, linking
from tillroll.sources.tables import read_table


def approx_distinct_customers_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_per_store(read_table(spark, data_dir, "order_headers"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_order_value_quantiles(read_table(spark, data_dir, "order_headers"))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_items(read_table(spark, data_dir, "order_items"))


def duplicate_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return linking.duplicate_customer_accounts(read_table(spark, data_dir, "customers"))
