"""Line-level sales: per item, per category, ingredient use and unsold items.

Lines are the largest table.  Each job projects the few columns it needs,
drops re-sent copies, and aggregates by item before touching the menu or the
recipes, which are catalog-sized and joined after the reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_amount
from tillroll.operators.cleaning import distinct_line_keys


def _item_totals(lines: DataFrame) -> DataFrame:
    return (
        distinct_line_keys(lines, "item_id", "quantity", "unit_price")
        .groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("revenue"),
        )
    )


def menu_item_sales(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Lines, units and line revenue per menu item that has sold."""
    return (
        _item_totals(lines)
        .join(menu_items.select("item_id", "name", "category"), "item_id")
        .select("item_id", "name", "category", "lines", "units", F.col("revenue").cast("decimal(20,2)"))
    )


def category_sales(lines: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Units and line revenue per category value exactly as stored."""
    return (
        _item_totals(lines)
        .join(menu_items.select("item_id", "category"), "item_id")
        .groupBy("category")
        .agg(F.sum("units").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    )


def ingredient_consumption(
    lines: DataFrame, recipes: DataFrame, ingredients: DataFrame
) -> DataFrame:
    """Quantity of each ingredient used by all sold units: recipe x units sold.

    Units are summed per item first (one row per item), so the recipe join
    multiplies item totals rather than every line; the sum of quantity x
    quantity_required over lines equals units x quantity_required per item.
    """
    units = (
        distinct_line_keys(lines, "item_id", "quantity")
        .where(F.col("quantity").isNotNull())
        .groupBy("item_id")
        .agg(F.sum("quantity").alias("units"))
    )
    used = (
        units.join(recipes.select("item_id", "ingredient_id", "quantity_required"), "item_id")
        .groupBy("ingredient_id")
        .agg(F.sum(F.col("units").cast("decimal(20,0)") * F.col("quantity_required")).alias("consumed"))
    )
    return used.join(ingredients.select("ingredient_id", "name", "unit"), "ingredient_id").select(
        "ingredient_id", "name", "unit", F.col("consumed").cast("decimal(20,2)")
    )


def items_never_sold(menu_items: DataFrame, lines: DataFrame) -> DataFrame:
    """Menu items whose id is on no stored line: the ones a restrict rule lets go."""
    sold = lines.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    return menu_items.join(sold, "item_id", "left_anti").select("item_id", "name", "category")


_LINES = "WITH l AS (SELECT DISTINCT order_id, line_no, item_id, quantity, unit_price FROM order_items)\n"

MENU_ITEM_SALES_SQL = _LINES + """
SELECT m.item_id, m.name, m.category, COUNT(*) AS lines, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue
FROM l JOIN menu_items m ON l.item_id = m.item_id GROUP BY m.item_id, m.name, m.category
"""

CATEGORY_SALES_SQL = _LINES + """
SELECT m.category, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(20,2)) AS revenue
FROM l JOIN menu_items m ON l.item_id = m.item_id GROUP BY m.category
"""

INGREDIENT_CONSUMPTION_SQL = _LINES + """
SELECT i.ingredient_id, i.name, i.unit, CAST(SUM(l.quantity * r.quantity_required) AS DECIMAL(20,2)) AS consumed
FROM l JOIN menu_item_ingredients r ON l.item_id = r.item_id
JOIN ingredients i ON r.ingredient_id = i.ingredient_id
WHERE l.quantity IS NOT NULL
GROUP BY i.ingredient_id, i.name, i.unit
"""

ITEMS_NEVER_SOLD_SQL = """
SELECT item_id, name, category FROM menu_items m
WHERE NOT EXISTS (SELECT 1 FROM order_items l WHERE l.item_id = m.item_id)
"""
