"""Runnable delete jobs.  Each writes the tables it changes, or none when refused.

Without explicit keys, each job uses the everyday purge it exists for:
orders placed before a retention date, menu items that never sold, stores
opened since a date (closing new locations), and the extra accounts of
customers who opened more than one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.sizing import work_dir
from tillroll.operators import deletes, linking, sales
from tillroll.plans.load import Attempts
from tillroll.sources.files import write_table
from tillroll.sources.tables import SEVEN, read_tables

RETENTION_BEFORE = "2024-02-01 00:00:00"
CLOSING_SINCE = "2025-06-01 00:00:00"


def _write_changed(before: dict, after: dict, out: str) -> dict[str, DataFrame]:
    """Write every changed table under ``out``, and then a marker: without it, the old tables hold."""
    written = dict(after)
    for name in SEVEN:
        if after[name] is not before[name]:
            written[name] = write_table(after[name], os.path.join(out, name))
    Attempts(after[SEVEN[0]].sparkSession, out).commit(out)
    return written


def orders_before(tables: dict[str, DataFrame], instant: str) -> DataFrame:
    headers = tables["order_headers"]
    return headers.where(F.col("order_timestamp") < F.lit(instant).cast("timestamp_ntz")).select("order_id")


def delete_cascade(spark: SparkSession, data_dir: str, parent: str = "order_headers", keys=None,
                   output_dir: str | None = None) -> DataFrame:
    tables = read_tables(spark, data_dir)
    if keys is None:
        keys = (
            orders_before(tables, RETENTION_BEFORE)
            if parent == "order_headers"
            else sales.items_never_sold(tables["menu_items"], tables["order_items"]).select("item_id")
        )
    after, counts = deletes.delete_cascade(tables, parent, keys)
    _write_changed(tables, after, output_dir or work_dir(spark, "delete_cascade"))
    return counts


def delete_set_null(spark: SparkSession, data_dir: str, keys=None, output_dir: str | None = None) -> DataFrame:
    tables = read_tables(spark, data_dir)
    if keys is None:
        groups = linking.duplicate_customer_accounts(tables["customers"])
        keys = groups.where(F.col("customer_id") != F.col("group_id")).select("customer_id")
    after = deletes.delete_set_null(tables, keys)
    written = _write_changed(tables, after, output_dir or work_dir(spark, "delete_set_null"))
    return written["order_headers"]


def delete_restrict(spark: SparkSession, data_dir: str, parent: str = "stores", keys=None,
                    output_dir: str | None = None) -> DataFrame:
    tables = read_tables(spark, data_dir)
    if keys is None:
        stores = tables["stores"]
        keys = stores.where(F.col("opened_at") >= F.lit(CLOSING_SINCE).cast("timestamp_ntz")).select("store_id")
    after, refused = deletes.delete_rows(tables, parent, keys)
    blocked = deletes.delete_restrict(tables, parent, keys)
    if not refused:
        _write_changed(tables, after, output_dir or work_dir(spark, "delete_restrict"))
    return blocked


def delete_rows(spark: SparkSession, data_dir: str, name: str = "menu_items", keys=None,
                output_dir: str | None = None) -> DataFrame:
    tables = read_tables(spark, data_dir)
    if keys is None:
        keys = sales.items_never_sold(tables["menu_items"], tables["order_items"]).select("item_id")
    after, refused = deletes.delete_rows(tables, name, keys)
    if not refused:
        after = _write_changed(tables, after, output_dir or work_dir(spark, "delete_rows"))
    return deletes.rows_after(after, refused)


def delete_recipe_rows(spark: SparkSession, data_dir: str, pairs: DataFrame | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Delete recipe rows by item and ingredient; by default those that name an unknown item or ingredient."""
    tables = read_tables(spark, data_dir)
    recipes = tables["menu_item_ingredients"]
    if pairs is None:
        pairs = recipes.join(tables["menu_items"], "item_id", "left_anti").select("item_id", "ingredient_id").unionByName(
            recipes.join(tables["ingredients"], "ingredient_id", "left_anti").select("item_id", "ingredient_id")
        )
    left = recipes.join(pairs, ["item_id", "ingredient_id"], "left_anti").select(*recipes.columns)
    after = tables | {"menu_item_ingredients": left}
    return _write_changed(tables, after, output_dir or work_dir(spark, "delete_recipe_rows"))["menu_item_ingredients"]


DELETE_RECIPE_ROWS_SQL = """
SELECT * FROM menu_item_ingredients
WHERE item_id IN (SELECT item_id FROM menu_items) AND ingredient_id IN (SELECT ingredient_id FROM ingredients)
"""

DELETE_CASCADE_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM order_headers
             WHERE order_timestamp < TIMESTAMP '2024-02-01 00:00:00')
SELECT 'order_headers' AS table_name, COUNT(*) AS rows_deleted FROM order_headers WHERE order_id IN (SELECT order_id FROM ids)
UNION ALL
SELECT 'order_items', COUNT(*) FROM order_items WHERE order_id IN (SELECT order_id FROM ids)
"""

DELETE_RESTRICT_SQL = """
SELECT 'stores' AS table_name, o.store_id AS key_value, 'order_headers' AS child_table, COUNT(*) AS child_rows
FROM order_headers o
WHERE o.store_id IN (SELECT store_id FROM stores WHERE opened_at >= TIMESTAMP '2025-06-01 00:00:00')
GROUP BY o.store_id
"""
