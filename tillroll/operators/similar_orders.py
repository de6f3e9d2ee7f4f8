"""Inventing orders that follow the patterns of given ones.

Shares are learned as small tables: stores; hours and days for each store; lines per order; items; quantities for each item.
Each table becomes an alias table, in which every slot holds one value and one
substitute, so that a draw is a single lookup.  No row of a given order or customer is copied.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import random
from tillroll.functions.graph import stored
from tillroll.functions.sizing import broadcast_if_small
from tillroll.operators.cleaning import current_orders, dedupe_order_lines


def alias_slots(frame: pd.DataFrame, slots: int) -> pd.DataFrame:
    """One alias table with ``slots`` slots: ``value`` is drawn with chance ``keep``, else ``other``."""
    frame = frame.sort_values("value")
    values = frame["value"].tolist() + [frame["value"].iat[0]] * (slots - len(frame))
    weight = (frame["n"] / frame["n"].sum() * slots).tolist() + [0.0] * (slots - len(frame))
    keep, other = [1.0] * slots, values.copy()
    small = [k for k, w in enumerate(weight) if w < 1]
    large = [k for k, w in enumerate(weight) if w >= 1]
    while small and large:
        low, high = small.pop(), large[-1]
        keep[low], other[low] = weight[low], values[high]
        weight[high] -= 1 - weight[low]
        if weight[high] < 1:
            small.append(large.pop())
    return pd.DataFrame({"of": frame["of"].iat[0], "slot": range(slots), "keep": keep, "value": values, "other": other})


def draw(rows: DataFrame, given: DataFrame, value: str, seed: int, *ids: Column, of: str | None = None) -> DataFrame:
    """``rows`` with a new column ``value``, drawn as often as ``given`` has it, among rows with the same ``of``."""
    group = F.col(of).cast("long") if of else F.lit(0).cast("long")
    counts = given.select(group.alias("of"), F.col(value).cast("long").alias("value")).dropna().groupBy("of", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "shares")
    slots = counts.groupBy("of").count().agg(F.max("count")).first()[0] or 1
    tables = stored(
        counts.groupBy("of").applyInPandas(lambda frame: alias_slots(frame, slots), "of long, slot long, keep double, value long, other long"), "aliases"
    ).select(F.col("of").alias("_of"), "slot", "keep", F.col("value").alias("_value"), F.col("other").alias("_other"))
    hit = (group == F.col("_of")) & (random.index(seed, f"{value}-slot", slots, *ids) == F.col("slot"))
    drawn = F.when(random.unit(seed, value, *ids) < F.col("keep"), F.col("_value")).otherwise(F.col("_other"))
    return rows.join(broadcast_if_small(tables), hit).select(*rows.columns, drawn.alias(value))


def generate_similar_orders(headers: DataFrame, lines: DataFrame, *, seed: int = 1, n: int | None = None) -> DataFrame:
    """The lines of ``n`` invented orders, by default as many as there are current ones.

    Shares of stores, hours, months, weekdays, items, quantities and lines per order are about those given, and so is
    the share of guests.  The same seed gives the same rows.  Without given orders or lines, nothing is invented.
    """
    orders = stored(
        current_orders(headers).select(
            "store_id", "customer_id", "order_timestamp", F.hour("order_timestamp").alias("hour"), F.unix_date(F.to_date("order_timestamp")).alias("day")
        ), "patterns")
    known = orders.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("customers"), F.avg(F.col("customer_id").isNull().cast("int")).alias("guests"),
        F.min("order_timestamp").alias("first"), F.max("order_timestamp").alias("last"),
    ).first()
    sold = stored(dedupe_order_lines(lines).select("order_id", "item_id", "quantity"), "sold")
    sizes = sold.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    order = F.col("order_id")
    made = headers.sparkSession.range(1, (known.n if n is None else n) + 1).select(F.col("id").alias("order_id"))
    complete = orders.dropna(subset=["store_id", "order_timestamp"])
    made = draw(made, complete, "store_id", seed, order)
    made = draw(made, complete, "hour", seed, order, of="store_id")
    made = draw(made, complete, "day", seed, order, of="store_id")
    made = draw(made, sizes, "lines", seed, order)
    within = F.make_dt_interval(F.lit(0), F.col("hour").cast("int"), F.lit(0), random.unit(seed, "second", order).cast("decimal(18,6)") * 3600)
    time = F.date_from_unix_date(F.col("day").cast("int")).cast("timestamp_ntz") + within
    guest = random.unit(seed, "guest", order) < F.lit(float(known.guests or 0))
    made = made.select(
        "order_id", F.when(~guest, random.integer(seed, "customer", 1, max(1, known.customers), order)).alias("customer_id"), "store_id",
        F.greatest(F.lit(known["first"]), F.least(F.lit(known["last"]), time)).cast("timestamp_ntz").alias("order_timestamp"),
        F.explode(F.sequence(F.lit(1), F.col("lines").cast("int"))).alias("line_no"),
    )
    made = draw(made, sold, "item_id", seed, order, F.col("line_no"))
    return draw(made, sold, "quantity", seed, order, F.col("line_no"), of="item_id").select(
        "order_id", "customer_id", "store_id", "order_timestamp", "line_no", "item_id", F.col("quantity").cast("int"))
