"""Compare a Spark result with DuckDB running DuckDB SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "stores", "customers", "ingredients", "menu_items", "menu_item_ingredients",
    "menu_price_changes", "order_headers", "order_items", "ingredient_deliveries", "customers_copy",
    "pricing_notices",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(spark_df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in spark_df.collect())


def sql_rows(data_dir: str, sql: str) -> Counter:
    con = duck(data_dir)
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(spark_df, data_dir: str, sql: str) -> None:
    got = rows_of(spark_df)
    want = sql_rows(data_dir, sql)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
