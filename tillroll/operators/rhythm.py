"""Days on which a store's weekly rhythm of orders changed for good.

A store's days are cut into periods so that each weekday is as even as possible within a period, and
every period costs something.  The best cut up to a day follows from the best cuts up to
earlier days, so it is found without trying all cuts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import current_orders

EQUAL = 1e-6


def best_periods(counts: np.ndarray, shortest: int, weight: float = 8.0) -> list[int]:
    """The first day of each period; of equally good cuts, the one whose last period starts earliest."""
    n = len(counts)
    by_weekday = np.zeros((7, n + 1))
    by_weekday[np.arange(n) % 7, np.arange(1, n + 1)] = counts
    days = np.zeros((7, n + 1))
    days[np.arange(n) % 7, np.arange(1, n + 1)] = 1
    sums, days = by_weekday.cumsum(1), days.cumsum(1)
    squares = np.concatenate([[0], np.cumsum(counts.astype(float) ** 2)])
    period = weight * np.log(n) * counts.mean()
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(shortest, n + 1):
        first = np.arange(end - shortest + 1)
        held = sums[:, end, None] - sums[:, first]
        spread = squares[end] - squares[first] - (held**2 / np.maximum(1, days[:, end, None] - days[:, first])).sum(0)
        total = cost[first] + spread + period
        start[end] = np.flatnonzero(total <= total.min() + EQUAL)[0]
        cost[end] = total[start[end]]
    cuts = [n]
    while cuts[-1]:
        cuts.append(int(start[cuts[-1]]))
    return cuts[:0:-1]


def store_rhythm_changes(headers: DataFrame, *, first_day: str = "2024-01-01", days: int = 728, shortest: int = 28) -> DataFrame:
    """Each store's periods, with the orders in each; stores without orders on these days are left out.

    Orders are counted by store and day first, so a store's task holds one number a day.
    """
    at = F.datediff(F.to_date("order_timestamp"), F.to_date(F.lit(first_day)))
    daily = current_orders(headers).select("store_id", at.alias("at")).where(F.col("store_id").isNotNull() & F.col("at").between(0, days - 1))

    def cut(frame: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(days)
        counts[frame["at"]] = frame["n"]
        starts = best_periods(counts, shortest)
        ends = [*starts[1:], days]
        return pd.DataFrame({"store_id": frame["store_id"].iat[0], "first": starts, "last": [e - 1 for e in ends],
                             "orders": [int(counts[a:b].sum()) for a, b in zip(starts, ends)]})

    found = daily.groupBy("store_id", "at").agg(F.count(F.lit(1)).alias("n")).groupBy("store_id").applyInPandas(
        cut, "store_id long, first int, last int, orders long")
    date = lambda c: F.date_add(F.to_date(F.lit(first_day)), F.col(c))
    return found.select("store_id", date("first").alias("from_date"), date("last").alias("to_date"), "orders")
