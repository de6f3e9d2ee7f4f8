"""Each ingredient's stock over time, when it ran out and how much was lacking.

Stock never falls below zero, so it isn't a plain running sum.  But the shortfall so far is how
deep the plain sum has ever been below zero, and so the stock is the plain sum plus that shortfall.  Sums
and minima can be worked out for each day on its own and then carried over a short list
of days; so the movements of a busy ingredient are spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.functions.sizing import broadcast_if_small
from tillroll.operators.cleaning import current_orders, distinct_line_keys


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


def _money(cents: Column) -> Column:
    return (cents.cast("decimal(20,0)") / F.lit(100).cast("decimal(3,0)")).cast("decimal(20,2)")


def stock_movements(ingredients: DataFrame, deliveries: DataFrame, recipes: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """``ingredient_id``, ``at`` and ``change`` in hundredths, one row for each instant with a movement.

    Lines are summed up by item before they meet the recipes.  Movements that are null or zero, have no time or
    name an unknown ingredient are left out.
    """
    times = current_orders(headers).select("order_id", F.col("order_timestamp").alias("at")).dropna()
    sold = (
        distinct_line_keys(lines, "item_id", "quantity").where("quantity != 0").join(times, "order_id")
        .groupBy("item_id", "at").agg(F.sum("quantity").alias("units"))
    )
    needs = recipes.where("quantity_required != 0").groupBy("item_id", "ingredient_id").agg(F.sum("quantity_required").alias("needs"))
    used = sold.join(broadcast_if_small(needs), "item_id").select("ingredient_id", "at", (-F.col("units") * _cents(F.col("needs"))).alias("change"))
    came = deliveries.where("quantity != 0 AND delivered_at IS NOT NULL").select(
        "ingredient_id", F.col("delivered_at").alias("at"), _cents(F.col("quantity")).alias("change"))
    known = broadcast_if_small(ingredients.select("ingredient_id").distinct())
    return used.unionByName(came).join(known, "ingredient_id", "left_semi").groupBy("ingredient_id", "at").agg(F.sum("change").alias("change"))


def ingredient_stock_ledger(ingredients: DataFrame, deliveries: DataFrame, recipes: DataFrame, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Closing stock, unmet need and first time at zero for each ingredient and day with a movement.

    Stock starts at ``stock_quantity``, or at 0 if that is null or negative.  At one instant, what comes in
    is counted before what goes out.
    """
    day = F.to_date("at").alias("stock_date")
    moves = stored(stock_movements(ingredients, deliveries, recipes, lines, headers).select("ingredient_id", day, "at", "change"), "stock-movements")
    within = Window.partitionBy("ingredient_id", "stock_date").orderBy("at")
    so_far = moves.withColumn("sum", F.sum("change").over(within)).withColumn("least", F.min("sum").over(within))
    days = so_far.groupBy("ingredient_id", "stock_date").agg(F.sum("change").alias("total"), F.min("least").alias("least"))
    start = ingredients.groupBy("ingredient_id").agg(F.greatest(F.lit(0), F.coalesce(_cents(F.max("stock_quantity")), F.lit(0))).alias("start"))
    earlier = Window.partitionBy("ingredient_id").orderBy("stock_date").rowsBetween(Window.unboundedPreceding, -1)
    opening = (
        days.join(broadcast_if_small(start), "ingredient_id")
        .withColumn("opening", F.col("start") + F.coalesce(F.sum("total").over(earlier), F.lit(0)))
        .withColumn("lacked", F.greatest(F.lit(0), -F.min(F.col("opening") + F.col("least")).over(earlier)))
        .select("ingredient_id", "stock_date", "opening", "lacked")
    )
    lacking = F.greatest("lacked", -(F.col("opening") + F.col("least")))
    stock = F.col("opening") + F.col("sum") + lacking
    return (
        so_far.join(stored(opening, "opening-stock"), ["ingredient_id", "stock_date"])
        .select("ingredient_id", "stock_date", "at", stock.alias("stock"), lacking.alias("lacking"), "lacked")
        .groupBy("ingredient_id", "stock_date")
        .agg(
            _money(F.max_by("stock", "at")).alias("closing_stock"), _money(F.max("lacking") - F.max("lacked")).alias("unmet"),
            F.min(F.when(F.col("stock") == 0, F.col("at"))).alias("ran_out_at"),
        )
    )


INGREDIENT_STOCK_LEDGER_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC) AS rn
                          FROM order_headers) WHERE rn = 1),
l AS (SELECT DISTINCT order_id, line_no, item_id, quantity FROM order_items),
m AS (SELECT r.ingredient_id, o.order_timestamp AS moved_at, -(l.quantity * r.quantity_required)::DECIMAL(20,2) AS change
      FROM l JOIN o USING (order_id) JOIN menu_item_ingredients r ON r.item_id = l.item_id
      UNION ALL SELECT ingredient_id, delivered_at, quantity FROM ingredient_deliveries),
i AS (SELECT ingredient_id, greatest(COALESCE(stock_quantity, 0), 0) AS start FROM ingredients),
t AS (SELECT m.ingredient_id, moved_at, any_value(start) AS start, SUM(change) AS change FROM m JOIN i USING (ingredient_id)
      WHERE change != 0 AND moved_at IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, start + SUM(change) OVER (PARTITION BY ingredient_id ORDER BY moved_at) AS plain FROM t),
u AS (SELECT *, greatest(0, -MIN(plain) OVER (PARTITION BY ingredient_id ORDER BY moved_at)) AS lacking FROM p),
s AS (SELECT *, plain + lacking AS stock, lacking - COALESCE(LAG(lacking) OVER (PARTITION BY ingredient_id ORDER BY moved_at), 0) AS unmet FROM u)
SELECT ingredient_id, moved_at::DATE AS stock_date, arg_max(stock, moved_at)::DECIMAL(20,2) AS closing_stock,
       SUM(unmet)::DECIMAL(20,2) AS unmet, MIN(moved_at) FILTER (stock = 0) AS ran_out_at
FROM s GROUP BY 1, 2
"""
