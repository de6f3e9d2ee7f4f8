"""Reports, totals and deletes on five orders small enough to work out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.operators import deletes, reports
from tillroll.schema import LOAD_ORDER, table

AT = dt.datetime(2024, 1, 1)
ORDERS = [  # customer, store, time, total
    (1, 1, 1, dt.datetime(2024, 3, 1, 12, 5), "15.50"),
    (2, 2, 1, dt.datetime(2024, 3, 2, 12, 59, 59), "15.50"),
    (3, None, 2, dt.datetime(2024, 3, 2), "25.00"),
    (4, 3, 2, dt.datetime(2024, 3, 3, 23, 59, 59), "12.00"),
    (5, 3, 2, dt.datetime(2024, 3, 10, 2, 30), "0.00"),
]
LINES = [  # order, line, item, quantity, price
    (1, 1, 1, 1, "11.00"), (1, 2, 2, 2, "2.25"), (2, 1, 2, 1, "2.25"), (2, 2, 2, 1, "2.25"),
    (2, 3, 1, 1, "11.00"), (3, 1, 1, 2, "12.50"), (4, 1, 3, 3, "4.00"),
]


def _rows():
    people = [("Ann", "Lee"), ("Ann", "Lee"), ("Bo", "Kim"), ("Cy", "Diaz")]
    menu = [("Large Margherita", "12.50"), ("500ml Cola", "2.25"), ("Garlic Bread", "4.00"), ("Tiramisu", "5.00")]
    recipes = [(1, 1, "0.30"), (1, 2, "0.20"), (2, 3, "0.05"), (3, 1, "0.15"), (4, 2, "0.10")]
    return {
        "stores": [dict(store_id=i, address=f"{i} {s} St", city=c, phone_number=f"555-{i}", opened_at=AT)
                   for i, (c, s) in enumerate([("Leeds", "Oak"), ("Leeds", "Elm"), ("York", "Ash")], 1)],
        "customers": [dict(customer_id=i, first_name=a, last_name=b, email=f"c{i}@example.com",
                           phone_number=f"556-{i}", created_at=AT) for i, (a, b) in enumerate(people, 1)],
        "ingredients": [dict(ingredient_id=i, name=n, stock_quantity=D("5.00"), unit="kg")
                        for i, n in enumerate(["Dough", "Cheese", "Syrup", "Basil"], 1)],
        "menu_items": [dict(item_id=i, name=n, category="Side", size="N/A", price=D(p)) for i, (n, p) in enumerate(menu, 1)],
        "menu_item_ingredients": [dict(item_id=i, ingredient_id=g, quantity_required=D(q)) for i, g, q in recipes],
        "order_headers": [dict(order_id=i, customer_id=c, store_id=s, order_timestamp=t, total_amount=D(m), ingested_at=t)
                          for i, c, s, t, m in ORDERS],
        "order_items": [dict(order_item_id=k, order_id=o, line_no=n, item_id=i, quantity=q, unit_price=D(p))
                        for k, (o, n, i, q, p) in enumerate(LINES, 1)],
    }


def _tables(spark, rows):
    # Files may hold nulls where the tables forbid them, so every column can take one here.
    schemas = {n: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table(n).schema) for n in LOAD_ORDER}
    return {n: spark.createDataFrame([[r[f.name] for f in table(n).schema] for r in rows[n]], schemas[n])
            for n in LOAD_ORDER}


@pytest.fixture(scope="module")
def tables(spark):
    return _tables(spark, _rows())


def _values(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.collect()]


def test_reports_in_order(tables):
    headers, customers, lines = tables["order_headers"], tables["customers"], tables["order_items"]
    assert _values(reports.revenue_per_store(headers, tables["stores"]), "store_id", "total_revenue") == [
        (2, D("37.00")), (1, D("31.00"))]
    assert _values(reports.top_customers(headers, customers), "customer_id", "lifetime_spend") == [
        (1, D("15.50")), (2, D("15.50")), (3, D("12.00"))]
    assert _values(reports.top_customers(headers, customers, 1), "customer_id") == [(1,)]
    assert _values(reports.most_popular_item(lines, tables["menu_items"]), "item_id", "total_quantity_sold") == [(1, 4)]
    assert _values(reports.average_order_value(headers), "average_order_value") == [(D("13.60"),)]
    assert _values(reports.busiest_hours(headers), "hour_of_day", "number_of_orders") == [(12, 2), (0, 1), (2, 1), (23, 1)]
    assert sorted(_values(reports.top_customer_orders(headers, customers, 2), "order_id")) == [(1,), (2,)]
    assert dict(_values(reports.table_row_counts(tables, LOAD_ORDER), "table_name", "count")) == {
        "stores": 3, "customers": 4, "ingredients": 4, "menu_items": 4, "menu_item_ingredients": 5,
        "order_headers": 5, "order_items": 7}


def test_deletes(tables):
    after, _ = deletes.delete_cascade(tables, "order_headers", [2])
    assert (after["order_headers"].count(), after["order_items"].count()) == (4, 4)
    after, _ = deletes.delete_cascade(tables, "menu_items", [4])
    assert (after["menu_items"].count(), after["menu_item_ingredients"].count()) == (3, 4)
    orders = deletes.delete_set_null(tables, [3])["order_headers"]
    assert sorted(_values(orders.where("customer_id is null"), "order_id")) == [(3,), (4,), (5,)]
    for name, keys, refused in [("stores", [1, 3], True), ("menu_items", [1], True), ("ingredients", [1], True),
                                ("stores", [3], False), ("ingredients", [4], False)]:
        assert (deletes.delete_restrict(tables, name, keys).count() > 0) == refused, (name, keys)


FAULTS = [  # table, row to change or None to add a copy of the first, changes, rule and column reported (None: accepted)
    ("order_items", 0, {"quantity": None}, ("not_null", "quantity")),
    ("order_headers", 0, {"store_id": None}, ("not_null", "store_id")),
    ("menu_items", 0, {"size": None}, None),
    ("stores", 0, {"phone_number": "5" * 21}, ("length", "phone_number")),
    ("stores", 0, {"phone_number": "5" * 20}, None),
    ("order_headers", None, {}, ("primary_key", "order_id")),
    ("menu_item_ingredients", None, {}, ("primary_key", "item_id,ingredient_id")),
    ("menu_item_ingredients", None, {"item_id": 2}, None),
    ("customers", 1, {"email": "c1@example.com"}, ("unique", "email")),
    ("customers", 1, {"email": "C1@example.com"}, None),
    ("order_headers", 0, {"store_id": 99}, ("foreign_key", "store_id")),
    ("order_items", 0, {"item_id": 99}, ("foreign_key", "item_id")),
]
