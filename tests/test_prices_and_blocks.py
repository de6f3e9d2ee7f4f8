"""Sales around price changes, and orders stored in blocks for look-ups."""

import datetime as dt
import os

import pytest

from tests.oracle import assert_same, rows_of
from tillroll.operators.cleaning import CURRENT_ORDERS_SQL, HEADER_COLUMNS, current_orders
from tillroll.operators.price_effects import PRICE_CHANGE_EFFECT_SQL
from tillroll.plans import pipeline, reports
from tillroll.sources.order_blocks import OrderBlocks
from tillroll.sources.tables import read_table


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_sales_around_price_changes_equal_sql(spark, data_root, size):
    source = os.path.join(data_root, size)
    assert_same(reports.price_change_effect(spark, source), source, PRICE_CHANGE_EFFECT_SQL)


def test_blocks_hold_all_orders_and_each_value_touches_few(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.01")
    laid = pipeline.layout_orders_for_filters(spark, source, f"{scratch_dir}/blocks")
    assert_same(laid.drop("block"), source, CURRENT_ORDERS_SQL)
    rows = laid.toPandas()
    sizes = rows.groupby("block").size()
    assert len(sizes) >= 64 and sizes.max() <= 2 * sizes.mean()
    rows["day"] = rows.order_timestamp.dt.normalize()
    for name in ("store_id", "day", "customer_id"):
        ends = rows.groupby("block")[name].agg(["min", "max"])
        touched = [((ends["min"] <= v) & (v <= ends["max"])).mean() for v in rows[name].dropna().unique()]
        assert sum(touched) / len(touched) <= 0.4, name


def test_look_ups_find_all_orders_and_read_few_files(spark, data_root, scratch_dir):
    orders = current_orders(read_table(spark, os.path.join(data_root, "sf0.01"), "order_headers")).persist()
    blocks = OrderBlocks(spark, scratch_dir)
    blocks.write(orders)
    day = dt.date(2025, 3, 7)
    for wanted, same in [
        ({"store_id": 5}, "store_id = 5"), ({"customer_id": 1}, "customer_id = 1"),
        ({"day": day}, "CAST(order_timestamp AS DATE) = DATE '2025-03-07'"),
        ({"store_id": 5, "day": day}, "store_id = 5 AND CAST(order_timestamp AS DATE) = DATE '2025-03-07'"),
    ]:
        found = blocks.find(**wanted)
        assert rows_of(found.select(*HEADER_COLUMNS)) == rows_of(orders.where(same))
        assert "dynamicpruning" in found._jdf.queryExecution().toString()


def test_orders_that_share_one_value_or_are_missing(spark, scratch_dir):
    made = spark.range(4000).selectExpr(
        "id AS order_id", "CAST(NULL AS BIGINT) AS customer_id", "7L AS store_id", "TIMESTAMP_NTZ '2025-01-01 12:00:00' AS order_timestamp",
        "CAST(1 AS DECIMAL(10,2)) AS total_amount", "TIMESTAMP_NTZ '2025-01-01 12:00:00' AS ingested_at")
    sizes = [r["count"] for r in OrderBlocks(spark, f"{scratch_dir}/same").write(made).groupBy("block").count().collect()]
    assert len(sizes) == 125 and max(sizes) <= 64
    assert OrderBlocks(spark, f"{scratch_dir}/none").write(made.limit(0)).count() == 0
