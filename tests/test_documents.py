"""Migrating nested order documents; all documents here are made up for the test."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from tillroll.plans.migration import migrate_order_documents

OAK = {"address": "1 Oak St", "city": "Leeds", "phone_number": "1"}
ELM = {"address": "2 Elm St", "city": "Leeds", "phone_number": None}
ANN = {"first_name": " Ann", "last_name": "Lee", "email": "ann@example.com", "phone_number": "5"}
COLA = {"name": "Cola", "category": "Drink", "size": None}


def _order(order_id, store, customer, lines):
    return json.dumps({
        "order_id": order_id, "order_timestamp": "2024-03-01T12:05:00.000001", "total_amount": 15.1,
        "store": store, "customer": customer, "lines": lines,
    })


def _line(line_no, item):
    return {"line_no": line_no, "quantity": 2, "unit_price": 2.25, "item": item}


def test_equal_parents_share_an_id_and_missing_ones_stay_null(spark, scratch_dir):
    texts = [
        _order(1, ELM, ANN, [_line(1, COLA), _line(2, None)]),
        _order(2, OAK, ANN | {"first_name": "Anna"}, [_line(1, COLA | {"size": "1L"}), _line(2, COLA)]),
        _order(3, None, None, [_line(1, COLA | {"name": "Çay "})]),
        _order(4, OAK, ANN | {"email": None}, None),
    ]
    rows = migrate_order_documents(spark.createDataFrame([(t,) for t in texts], "document string"), scratch_dir + "/out")
    at, price = dt.datetime(2024, 3, 1, 12, 5, 0, 1), Decimal("2.25")
    # The customer without an email comes first, then the one with it.
    assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == [
        (1, 1, at, 2, 2, 1, 2, price), (1, 2, at, 2, 2, None, 2, price),
        (2, 1, at, 1, 2, 2, 2, price), (2, 2, at, 1, 2, 1, 2, price),
        (3, 1, at, None, None, 3, 2, price),
    ]
    headers = spark.read.parquet(f"{scratch_dir}/out/order_headers.parquet")
    assert {(r.order_id, r.customer_id, r.total_amount) for r in headers.collect()} == {
        (1, 2, Decimal("15.10")), (2, 2, Decimal("15.10")), (3, None, Decimal("15.10")), (4, 1, Decimal("15.10")),
    }
    names = spark.read.parquet(f"{scratch_dir}/out/menu_items.parquet").orderBy("item_id").collect()
    assert [(r.name, r.size) for r in names] == [("Cola", None), ("Cola", "1L"), ("Çay ", None)]


def test_no_documents_give_empty_tables_and_broken_ones_fail(spark):
    assert migrate_order_documents(spark.createDataFrame([], "document string")).count() == 0
    with pytest.raises(Exception, match="MALFORMED|[Mm]alformed"):
        migrate_order_documents(spark.createDataFrame([('{"order_id": ',)], "document string"))
