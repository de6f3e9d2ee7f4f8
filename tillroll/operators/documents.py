"""Orders kept as nested JSON documents, turned into normalised tables with fresh keys.

A document holds one order with its store, its customer and its lines, and no ids but
the order's own.  Equal stores, customers and items are found by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.functions.sizing import broadcast_if_small
from tillroll.operators.keys import dense_number

DOCUMENT = (
    "order_id bigint, order_timestamp timestamp_ntz, total_amount decimal(10,2), "
    "store struct<address: string, city: string, phone_number: string>, "
    "customer struct<first_name: string, last_name: string, email: string, phone_number: string>, "
    "lines array<struct<line_no: int, quantity: int, unit_price: decimal(10,2), "
    "item: struct<name: string, category: string, size: string>>>"
)
TIME_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

STORE, CUSTOMER, ITEM = ["city", "address"], ["email"], ["name", "category", "size"]


def _parents(rows: DataFrame, id_column: str, key: list[str], others: list[str]) -> DataFrame:
    """One row per distinct ``key``, numbered from 1 in ascending order; the smallest of several other values stay."""
    smallest = F.min(F.struct(*others, F.lit(0).alias("_"))).alias("rest")
    once = rows.groupBy(*key).agg(smallest).select(*key, *[f"rest.{c}" for c in others])
    return stored(dense_number(once, key, 1, id_column).select(id_column, *key, *others), id_column)


def _with_id(rows: DataFrame, parent: str, parents: DataFrame, id_column: str, key: list[str]) -> DataFrame:
    """``rows`` with the id of their ``parent``; those without a parent take no part in the join."""
    named = broadcast_if_small(parents.select(id_column, *[F.col(k).alias(f"_{k}") for k in key]))
    same = [F.col(f"{parent}.{k}").eqNullSafe(F.col(f"_{k}")) for k in key]
    found = rows.where(F.col(parent).isNotNull()).join(named, same).select(*rows.columns, id_column)
    return found.unionByName(rows.where(F.col(parent).isNull()).withColumn(id_column, F.lit(None).cast("bigint")))


def normalise_orders(documents: DataFrame) -> dict[str, DataFrame]:
    """Five tables from the JSON texts in column ``document``.

    Values are compared exactly as stored, and nulls are equal.  An order without
    lines stays in ``order_headers``.  A text that is not valid JSON fails the job.
    """
    parsed = F.from_json("document", DOCUMENT, TIME_FORMAT | {"mode": "FAILFAST"})
    orders = stored(documents.where("document is not null").select(parsed.alias("d")).select("d.*"), "documents")
    lines = orders.select("order_id", F.explode("lines").alias("line")).select("order_id", "line.*")
    stores = _parents(orders.where("store is not null").select("store.*"), "store_id", STORE, ["phone_number"])
    customers = _parents(
        orders.where("customer is not null").select("customer.*"),
        "customer_id", CUSTOMER, ["first_name", "last_name", "phone_number"],
    )
    items = _parents(lines.where("item is not null").select("item.*"), "item_id", ITEM, [])
    headers = orders.drop("lines")
    headers = _with_id(headers, "store", stores, "store_id", STORE)
    headers = _with_id(headers, "customer", customers, "customer_id", CUSTOMER)
    return {
        "stores": stores,
        "customers": customers,
        "menu_items": items,
        "order_headers": headers.select("order_id", "customer_id", "store_id", "order_timestamp", "total_amount"),
        "order_items": _with_id(lines, "item", items, "item_id", ITEM).select(
            "order_id", "line_no", "item_id", "quantity", "unit_price"
        ),
    }
