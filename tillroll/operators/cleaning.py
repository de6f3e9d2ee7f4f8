"""Reducing the raw feeds to current orders and distinct lines.

order_headers holds one row per order *version*: re-sent copies and later
corrections.  order_items holds re-sent copies of lines.  Every report starts
from these two reductions, written as hash aggregations so they combine
map-side and never sort the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sizing import dealt_out

HEADER_COLUMNS = ["order_id", "customer_id", "store_id", "order_timestamp", "total_amount", "ingested_at"]
LINE_COLUMNS = ["order_item_id", "order_id", "line_no", "item_id", "quantity", "unit_price"]


def current_orders(headers: DataFrame) -> DataFrame:
    """One row per order_id: the version with the greatest ingested_at.

    Rows equal in (order_id, ingested_at) are identical copies, so the
    choice is unique.  ``max_by`` keeps nulls of the winning version and its
    buffers are fixed width, so Spark plans a partial hash aggregate: at most
    one row per order leaves each map task, whatever the skew of other keys.
    """
    others = [c for c in HEADER_COLUMNS if c not in ("order_id", "ingested_at")]
    return headers.groupBy("order_id").agg(
        *[F.max_by(c, "ingested_at").alias(c) for c in others],
        F.max("ingested_at").alias("ingested_at"),
    ).select(*HEADER_COLUMNS)


def dedupe_order_lines(lines: DataFrame) -> DataFrame:
    """One row per (order_id, line_no); rows equal in that pair are copies."""
    return lines.dropDuplicates(["order_id", "line_no"]).select(*LINE_COLUMNS)


def distinct_line_keys(lines: DataFrame, *columns: str) -> DataFrame:
    """Distinct lines projected to the columns a job needs (pruned before the shuffle).

    Lines are dealt out by order alone, so a job that goes on to group or join
    them by order doesn't shuffle them again.
    """
    keep = list(dict.fromkeys(["order_id", "line_no", *columns]))
    return dealt_out(lines.select(*keep), "order_id").dropDuplicates(["order_id", "line_no"])


CURRENT_ORDERS_SQL = """
SELECT order_id, customer_id, store_id, order_timestamp, total_amount, ingested_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
      FROM order_headers) WHERE rn = 1
"""

DEDUPE_ORDER_LINES_SQL = """
SELECT DISTINCT order_item_id, order_id, line_no, item_id, quantity, unit_price FROM order_items
"""
