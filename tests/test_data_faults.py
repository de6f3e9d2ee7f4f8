"""Rows that a load, an insert or a schema check must not lose or falsify."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from tillroll.plans import load
from tillroll.plans.load import Attempts, insert_rows, prepare
from tillroll.schema import table
from tillroll.sources.tables import SchemaMismatch, read_table

AT = dt.datetime(2025, 1, 2, 12)


@pytest.fixture()
def small(spark):
    """Two orders made up for these tests; the lines of the second still lack keys and prices."""
    lines = [(1, 1, 1, 10, 2, Decimal("3.00")), (None, 2, 1, 10, 3, None), (None, 2, 2, 11, 1, None)]
    headers = [(1, 5, 1, AT, Decimal("6.00"), AT), (2, 5, 1, AT, Decimal("0.00"), AT)]
    return {
        "order_items": spark.createDataFrame(
            lines, "order_item_id long, order_id long, line_no int, item_id long, quantity int, unit_price decimal(10,2)"),
        "order_headers": spark.createDataFrame(
            headers, "order_id long, customer_id long, store_id long, order_timestamp timestamp_ntz, "
                     "total_amount decimal(10,2), ingested_at timestamp_ntz"),
        "menu_items": spark.createDataFrame([(10, Decimal("4.50")), (11, Decimal("2.00"))], "item_id long, price decimal(10,2)"),
    }


def test_new_lines_are_priced_and_totalled(small):
    done = prepare(small)
    prices = {(r.order_id, r.line_no): (r.order_item_id, r.unit_price) for r in done["order_items"].collect()}
    assert prices == {(1, 1): (1, Decimal("3.00")), (2, 1): (2, Decimal("4.50")), (2, 2): (3, Decimal("2.00"))}
    assert {r.order_id: r.total_amount for r in done["order_headers"].collect()} == {1: Decimal("6.00"), 2: Decimal("15.50")}


def test_batch_with_a_null_order_is_refused(spark, small):
    batch = spark.createDataFrame([(None, None, 1, 10, 1, Decimal("1.00")), (None, 1, 5, 10, 1, Decimal("1.00"))],
                                  small["order_items"].schema)
    result, accepted = insert_rows(small["order_items"], batch, small["order_headers"], small["menu_items"])
    assert not accepted and result.count() == 2


def test_file_without_any_declared_column_is_refused(spark, scratch_dir):
    path = os.path.join(scratch_dir, "stores.parquet")
    spark.createDataFrame([], table("stores").schema).coalesce(1).write.parquet(path)
    spark.range(3).withColumnRenamed("id", "other").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "stores", enforce=True)


def test_refused_load_can_run_again(spark, data_root, scratch_dir):
    for _ in range(2):
        rows = load.load_dataset(spark, os.path.join(data_root, "sf0.001"), scratch_dir).collect()
        assert sum(r.violations for r in rows) > 0 and all(r.rows_written == 0 for r in rows)
    assert Attempts(spark, scratch_dir).committed() is None and len(Attempts(spark, scratch_dir).stopped()) == 2
