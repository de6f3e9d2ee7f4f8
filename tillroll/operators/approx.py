"""Approximate aggregates: sketch-based answers whose cost does not grow with precision.

Distinct counts use HyperLogLog++ and quantiles Greenwald-Khanna summaries,
both merged map-side, so each store or quantile costs a fixed-size buffer
instead of a shuffle of every value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import current_orders, distinct_line_keys

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate within a few percent with a 2^14-register buffer per group.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1 / 10,000 of the values.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_per_store(headers: DataFrame) -> DataFrame:
    return (
        current_orders(headers)
        .where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("store_id")
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("customers_estimate"))
    )


def approx_order_value_quantiles(headers: DataFrame, quantiles=QUANTILES) -> DataFrame:
    values = current_orders(headers).select("total_amount")
    sketch = values.agg(
        F.percentile_approx("total_amount", list(quantiles), QUANTILE_ACCURACY).alias("values")
    )
    return sketch.select(
        F.posexplode(F.coalesce("values", F.array_repeat(F.lit(None).cast("decimal(10,2)"), len(quantiles)))).alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), (F.col("i") + 1).cast("int")).alias("quantile"),
        F.col("value").cast("decimal(10,2)"),
    )


def approx_top_items(lines: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Items on at least ``min_share`` of distinct lines, with their line counts.

    Counting is per item after dropping re-sent copies; the per-item table is
    as small as the menu, and the total comes from it rather than a second
    scan of the lines.
    """
    per_item = (
        distinct_line_keys(lines, "item_id")
        .groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("lines_estimate"))
        .checkpoint()
    )
    total = per_item.agg(F.sum("lines_estimate")).first()[0] or 0
    return per_item.where(F.col("lines_estimate") >= F.lit(min_share * total))
