"""What a menu price change did to sales: units sold before and after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.sizing import broadcast_if_small
from tillroll.operators.cleaning import current_orders, distinct_line_keys
from tillroll.operators.pricing import effective_changes


def price_change_effect(changes: DataFrame, lines: DataFrame, headers: DataFrame, days: int = 28) -> DataFrame:
    """Units of the item, and of all items, in the ``days`` before and from each price change on.

    The first price of an item isn't a change.  Orders at the very instant of a
    change count as after it.  Periods without sales have 0 units.

    The time around the changes is cut into pieces, at midnights and wherever a
    period begins or ends, so that each piece lies in a period whole or not at
    all.  Orders find their piece by day, and lines are summed once per item and piece.
    From there on all tables grow with the menu and its changes only.
    """
    in_order = Window.partitionBy("item_id").orderBy("effective_at")
    changed = (
        effective_changes(changes).withColumn("old_price", F.lag("new_price").over(in_order))
        .where(F.col("old_price").isNotNull())
    )
    span = F.make_dt_interval(F.lit(days))
    periods = changed.select("effective_at").distinct().select(
        "effective_at", (F.col("effective_at") - span).alias("begins"), (F.col("effective_at") + span).alias("ends"))
    period_days = periods.withColumn(
        "day", F.explode(F.sequence(F.col("begins").cast("date"), F.col("ends").cast("date"), F.expr("INTERVAL 1 DAY"))))
    midnight = F.col("day").cast("timestamp_ntz")
    cuts = period_days.select("day", F.explode(F.array(midnight, "begins", "effective_at", "ends")).alias("start"))
    pieces = (
        cuts.where(F.col("start").cast("date") == F.col("day")).distinct()
        .withColumn("end", F.lead("start").over(Window.partitionBy("day").orderBy("start")))
        .withColumn("end", F.coalesce("end", F.date_add("day", 1).cast("timestamp_ntz")))
    )
    orders = current_orders(headers).select("order_id", "order_timestamp", F.col("order_timestamp").cast("date").alias("day"))
    placed = orders.join(broadcast_if_small(pieces), "day").where(
        (F.col("order_timestamp") >= F.col("start")) & (F.col("order_timestamp") < F.col("end")))
    sold = (
        distinct_line_keys(lines, "item_id", "quantity").join(placed.select("order_id", "day", "start"), "order_id")
        .groupBy("item_id", "day", "start").agg(F.sum("quantity").alias("units"))
    )
    after = F.col("start") >= F.col("effective_at")
    by_period = (
        sold.join(period_days, "day").where((F.col("start") >= F.col("begins")) & (F.col("start") < F.col("ends")))
        .groupBy("effective_at", F.col("item_id").alias("sold_item"))
        .agg(F.sum(F.when(~after, F.col("units"))).alias("before"), F.sum(F.when(after, F.col("units"))).alias("after"))
    )
    own = F.col("sold_item") == F.col("item_id")
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    return changed.join(by_period, "effective_at", "left").groupBy("item_id", "effective_at", "old_price", "new_price").agg(
        total(F.when(own, F.col("before")), "units_before"), total(F.when(own, F.col("after")), "units_after"),
        total(F.col("before"), "all_units_before"), total(F.col("after"), "all_units_after"),
    )


PRICE_CHANGE_EFFECT_SQL = """
WITH ch AS (
  SELECT item_id, effective_at, new_price FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id, effective_at ORDER BY recorded_at DESC, change_id DESC) AS rn
    FROM menu_price_changes WHERE new_price IS NOT NULL) WHERE rn = 1),
c AS (SELECT *, lag(new_price) OVER (PARTITION BY item_id ORDER BY effective_at) AS old_price FROM ch),
o AS (SELECT order_id, order_timestamp FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn FROM order_headers) WHERE rn = 1),
l AS (SELECT l.item_id, l.quantity, o.order_timestamp AS t
      FROM (SELECT DISTINCT order_id, line_no, item_id, quantity FROM order_items) l JOIN o USING (order_id)),
e AS (SELECT effective_at, l.item_id,
             SUM(quantity) FILTER (WHERE t < effective_at) AS b, SUM(quantity) FILTER (WHERE t >= effective_at) AS a
      FROM (SELECT DISTINCT effective_at FROM c) JOIN l
        ON t >= effective_at - INTERVAL 28 DAY AND t < effective_at + INTERVAL 28 DAY
      GROUP BY ALL)
SELECT c.item_id, c.effective_at, c.old_price, c.new_price,
       COALESCE(SUM(b) FILTER (WHERE e.item_id = c.item_id), 0) AS units_before,
       COALESCE(SUM(a) FILTER (WHERE e.item_id = c.item_id), 0) AS units_after,
       COALESCE(SUM(b), 0) AS all_units_before, COALESCE(SUM(a), 0) AS all_units_after
FROM c LEFT JOIN e ON c.effective_at = e.effective_at
WHERE old_price IS NOT NULL
GROUP BY ALL
"""
