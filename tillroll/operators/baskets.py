"""What is ordered together, and order lines with everything a dashboard shows."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.functions.sizing import broadcast_if_small
from tillroll.operators.cleaning import current_orders, dedupe_order_lines


def items_bought_together(lines: DataFrame) -> DataFrame:
    """Every pair of items that share an order, with their lift over chance.

    A basket is one order's set of items, so its size is bounded by the menu.  One pass counts pairs, single
    items (as a pair with themselves) and all baskets (as a pair of nulls).
    """
    baskets = lines.groupBy("order_id").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    pairs = F.flatten(F.transform("items", lambda a: F.transform(
        F.filter("items", lambda b: b >= a), lambda b: F.struct(a.alias("item_a"), b.alias("item_b"))
    )))
    nothing = F.lit(None).cast("bigint")
    every = F.array_append(pairs, F.struct(nothing.alias("item_a"), nothing.alias("item_b")))
    counts = stored(
        baskets.select(F.explode(every).alias("pair")).groupBy("pair.item_a", "pair.item_b").agg(F.count(F.lit(1)).alias("n")),
        "basket-counts",
    )
    single = counts.where("item_a = item_b")
    total = counts.where("item_a IS NULL").select(F.col("n").alias("baskets"))
    together = F.col("n").cast("double")
    return (
        counts.where("item_a < item_b")
        .join(single.select("item_a", F.col("n").alias("with_a")), "item_a")
        .join(single.select("item_b", F.col("n").alias("with_b")), "item_b")
        .join(F.broadcast(total))  # one row
        .select(
            "item_a", "item_b", F.col("n").alias("orders_together"),
            (together * F.col("baskets") / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"),
        )
    )


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, item_id FROM order_items),
s AS (SELECT item_id, COUNT(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.item_id AS item_a, y.item_id AS item_b, COUNT(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.item_id < y.item_id GROUP BY 1, 2)
SELECT item_a, item_b, orders_together,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM b) / (s1.n::DOUBLE * s2.n) AS lift
FROM p JOIN s s1 ON s1.item_id = item_a JOIN s s2 ON s2.item_id = item_b
"""


def frequent_item_sets(lines: DataFrame, *, one_in: int = 5_000, min_items: int = 3) -> DataFrame:
    """Every set of ``min_items`` items or more that at least two baskets and one in ``one_in`` of them hold.

    Baskets are folded into prefix trees, one for each group of items, which are mined independently.
    """
    baskets = stored(lines.groupBy("order_id").agg(F.collect_set("item_id").alias("basket")).select("basket"), "baskets")
    total = baskets.count()
    if not total:
        return lines.sparkSession.createDataFrame([], "items string, size int, baskets bigint")
    least = max(2, -(-total // one_in))
    found = FPGrowth(itemsCol="basket", minSupport=min(1.0, (least - 0.5) / total)).fit(baskets).freqItemsets
    return found.where((F.size("items") >= min_items) & (F.col("freq") >= least)).select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias("items"), F.size("items").alias("size"),
        F.col("freq").alias("baskets"),
    )


def dashboard_extract(
    lines: DataFrame, headers: DataFrame, stores: DataFrame, customers: DataFrame, menu: DataFrame
) -> DataFrame:
    """Every distinct order line with its order, store, customer and item; what is unknown is null.

    Stores and customers join the orders, of which there are fewer than lines.
    """
    orders = (
        current_orders(headers).select("order_id", "order_timestamp", "store_id", "customer_id")
        .join(broadcast_if_small(stores.select("store_id", "city")), "store_id", "left")
        .join(customers.select("customer_id", "first_name", "last_name"), "customer_id", "left")
    )
    items = broadcast_if_small(menu.select("item_id", F.col("name").alias("item_name"), "category"))
    return (
        dedupe_order_lines(lines).join(orders, "order_id", "left").join(items, "item_id", "left")
        .select(
            "order_id", "line_no", "order_timestamp", "store_id", "city", "customer_id", "first_name", "last_name",
            "item_id", "item_name", "category", "quantity", "unit_price",
            (F.col("unit_price") * F.col("quantity")).cast("decimal(20,2)").alias("line_total"),
        )
    )


DASHBOARD_EXTRACT_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
                          FROM order_headers) WHERE rn = 1),
l AS (SELECT DISTINCT order_id, line_no, item_id, quantity, unit_price FROM order_items)
SELECT l.order_id, line_no, order_timestamp, o.store_id, city, o.customer_id, first_name, last_name, l.item_id,
       m.name AS item_name, category, quantity, unit_price, (unit_price * quantity)::DECIMAL(20,2) AS line_total
FROM l LEFT JOIN o ON o.order_id = l.order_id LEFT JOIN stores s ON s.store_id = o.store_id
LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN menu_items m ON m.item_id = l.item_id
"""
