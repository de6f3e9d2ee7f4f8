"""Keys, defaults, menu prices and totals against DuckDB SQL and by law."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tests.oracle import assert_same, rows_of
from tillroll.operators.cleaning import CURRENT_ORDERS_SQL, current_orders
from tillroll.operators.store_reports import STORE_DAILY_SALES_SQL
from tillroll.plans import pipeline
from tillroll.schema import table
from tillroll.sources.order_state import OrderState
from tillroll.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upsert_and_incremental_daily_sales(spark, data_root, folder, scratch_dir):
    from pyspark.sql import functions as F

    d = os.path.join(data_root, folder)
    headers = read_table(spark, d, "order_headers")
    cut = F.lit("2025-10-01 00:00:00").cast("timestamp_ntz")
    before, batch = headers.where(F.col("ingested_at") < cut), headers.where(F.col("ingested_at") >= cut)
    root = os.path.join(scratch_dir, "current")
    pipeline.upsert_orders(spark, root, current_orders(before))
    merged = pipeline.upsert_orders(spark, root, batch)
    assert_same(merged, d, CURRENT_ORDERS_SQL)
    again = pipeline.upsert_orders(spark, root, batch)
    assert_same(again, d, CURRENT_ORDERS_SQL)

    state = pipeline.DailySalesState(spark, os.path.join(scratch_dir, "daily"))
    state.merge(before)
    assert_same(state.merge(batch), d, STORE_DAILY_SALES_SQL)
    assert_same(state.merge(batch), d, STORE_DAILY_SALES_SQL)


def test_daily_delta_moves_a_corrected_order(spark, scratch_dir):
    schema = table("order_headers").loose_schema
    t0, t1 = dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 1, 13)
    first = spark.createDataFrame([(1, 5, 1, t0, Decimal("10.00"), t0), (2, 5, 1, t0, None, t0)], schema)
    fix = spark.createDataFrame([(1, 5, 2, t0, Decimal("12.00"), t1)], schema)
    state = pipeline.DailySalesState(spark, scratch_dir)
    state.merge(first)
    view = {(r.store_id, r.orders, r.revenue) for r in state.merge(fix).collect()}
    assert view == {(1, 1, None), (2, 1, Decimal("12.00"))}


def test_a_batch_rewrites_only_the_ranges_that_it_touches(spark, data_root, scratch_dir):
    headers = read_table(spark, os.path.join(data_root, "sf0.01"), "order_headers")
    state = OrderState(spark, scratch_dir, width=1000)
    state.apply(headers)
    files = set(state.current().inputFiles())
    t = dt.datetime(2026, 1, 1)
    late = [(1500, 5, 2, t, Decimal("12.00"), t), (900_000, 5, 2, t, Decimal("3.00"), t)]
    batch = spark.createDataFrame(late, table("order_headers").loose_schema)
    state.apply(batch)
    now = set(state.current().inputFiles())
    assert len(files) >= 15 and len(files - now) == 1 and len(now - files) == 2
    want = current_orders(headers.unionByName(batch))
    assert rows_of(state.current()) == rows_of(want)
    # Applied again under its number, as after a stop, the batch changes nothing.
    state.apply(batch, version=2)
    assert rows_of(state.current()) == rows_of(want)
