"""Runnable order-pipeline jobs: keys, prices, totals and incremental state.

Jobs that change a table write the new table and return it read back from
storage.  Output folders are arguments; without one, a fresh folder under
the cluster's checkpoint folder is used.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sizing import work_dir
from tillroll.operators import keys, merge, pricing
from tillroll.operators.cleaning import current_orders
from tillroll.schema import MENU_PRICE_CHANGES
from tillroll.sources.files import write_table
from tillroll.sources.order_blocks import OrderBlocks
from tillroll.sources.order_state import OrderState
from tillroll.sources.tables import read_table

DEFAULT_MENU_AS_OF = "2026-01-01 00:00:00"


def assign_keys(spark: SparkSession, data_dir: str, start: int | None = None) -> DataFrame:
    return keys.assign_keys(read_table(spark, data_dir, "order_items"), start=start)


def merge_menu_price_changes(
    spark: SparkSession, data_dir: str, as_of: str = DEFAULT_MENU_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Write the menu with the prices in force at ``as_of``; order lines stay as they are."""
    menu = pricing.merge_menu_price_changes(
        read_table(spark, data_dir, "menu_items"),
        spark.read.schema(MENU_PRICE_CHANGES).parquet(os.path.join(data_dir, "menu_price_changes.parquet")),
        as_of,
    )
    out = output_dir or work_dir(spark, "menu_items")
    return write_table(menu, os.path.join(out, "menu_items"))


def backfill_order_totals(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write current orders with totals computed from their lines."""
    orders = pricing.backfill_order_totals(
        read_table(spark, data_dir, "order_headers"), read_table(spark, data_dir, "order_items")
    )
    out = output_dir or work_dir(spark, "order_headers")
    return write_table(orders, os.path.join(out, "order_headers"))


def layout_orders_for_filters(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write current orders in blocks, so that looking them up by store, day or customer reads few of these."""
    blocks = OrderBlocks(spark, output_dir or work_dir(spark, "order-blocks"))
    return blocks.write(current_orders(read_table(spark, data_dir, "order_headers")))


def upsert_orders(spark: SparkSession, target_root: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the current orders at ``target_root``; returns them all.

    Only ranges of ids that the batch touches are read and written, and merging the same batch again changes nothing.
    """
    target = OrderState(spark, target_root)
    target.apply(batch)
    return target.current()


class DailySalesState(OrderState):
    """Current orders and the daily store sales kept in step, under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, merge.daily_keys(), "store_id bigint, order_date date", merge.has_day_and_store())

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge a batch of arriving order rows and return the updated daily sales."""
        self.apply(batch)
        return merge.group_view(self.group_totals(), list(self.keys))
