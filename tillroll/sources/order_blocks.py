"""Current orders stored in blocks, so that a look-up by store, day or customer reads few of them.

Orders are cut into equal parts by store, each part by time, and each of those
by customer.  Every block then covers a small range of all three, which a
small list of blocks records, and Spark reads only the folders whose ranges fit.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.graph import stored, stored_for_now
from tillroll.functions.sizing import broadcast_if_small
from tillroll.operators.cleaning import HEADER_COLUMNS
from tillroll.schema import table
from tillroll.sources.files import write_table

FILTERS = ["store_id", "order_timestamp", "customer_id"]


class OrderBlocks:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.data = f"{root}/data"
        self.index = f"{root}/index"

    def write(self, orders: DataFrame, rows_per_block: int = 1_000_000, least_parts: int = 5) -> DataFrame:
        """Write ``orders`` in blocks of about equal size; returns them with their ``block``.

        Each column is cut into the same number of parts, at least ``least_parts``.
        Frequent values may be spread over several parts; rows with nulls go with the lowest values.
        """
        with stored_for_now(orders.select(*HEADER_COLUMNS), "orders-to-lay-out") as rows:
            parts = max(least_parts, math.ceil((rows.count() / rows_per_block) ** (1 / 3)))
            shares = [i / parts for i in range(1, parts)]
            rows = rows.withColumn("block", F.lit(0))
            for i, name in enumerate(FILTERS):
                # A fraction drawn from the order's id puts equal values in an order too, so that they can be cut.
                value = F.unix_seconds(F.col(name).cast("timestamp_ltz")) if name == "order_timestamp" else F.col(name)
                fraction = F.pmod(F.xxhash64("order_id", F.lit(i)), F.lit(1 << 20)) / (1 << 20)
                rows = rows.withColumn("place", F.coalesce(value, F.lit(-1)).cast("double") + fraction)
                cuts = stored(rows.groupBy("block").agg(F.percentile_approx("place", shares, 10_000).alias("cuts")), "cuts")
                above = F.size(F.filter("cuts", lambda cut: cut < F.col("place")))
                # At most parts * parts rows of cuts.
                rows = rows.join(F.broadcast(cuts), "block").select(*HEADER_COLUMNS, (F.col("block") * parts + above).alias("block"))
            rows.repartition("block").write.partitionBy("block").parquet(self.data)
        ranges = [f(c).alias(f"{end}_{c}") for c in FILTERS for end, f in (("least", F.min), ("most", F.max))]
        write_table(self.read().groupBy("block").agg(*ranges), self.index)
        return self.read()

    def read(self) -> DataFrame:
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table("order_headers").schema)
        return self.spark.read.schema(f"{fields}, block int").parquet(self.data)

    def find(self, store_id: int | None = None, day: dt.date | None = None, customer_id: int | None = None) -> DataFrame:
        """The orders of a store, a day, a customer, or any of these together."""
        blocks, rows = self.spark.read.parquet(self.index), self.read()
        for name, value in zip(FILTERS, (store_id, day, customer_id)):
            if value is not None:
                as_day = (lambda c: F.col(c).cast("date")) if name == "order_timestamp" else F.col
                blocks = blocks.where(F.lit(value).between(as_day(f"least_{name}"), as_day(f"most_{name}")))
                rows = rows.where(as_day(name) == F.lit(value))
        return rows.join(broadcast_if_small(blocks.select("block")), "block", "left_semi").select(*HEADER_COLUMNS, "block")
