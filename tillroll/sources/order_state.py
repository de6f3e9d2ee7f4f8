"""Current orders kept up to date by batches that rewrite only what they touch.

Orders are stored in ranges of their ids.  Ids are given out in order, so a batch of new orders and
corrections falls into a few recent ranges; these are read, merged and written anew.
A list names the version that holds each range.  It is written last and puts the version in force, so a
stopped batch leaves the state as it was, and applying it again under its number gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import merge
from tillroll.operators.cleaning import HEADER_COLUMNS, current_orders
from tillroll.schema import table
from tillroll.sources.versioned import VersionedTable

RANGE_WIDTH = 1_000_000


def id_range(width: int = RANGE_WIDTH) -> Column:
    """The range that an order's id falls into."""
    return F.coalesce(F.floor(F.col("order_id") / width), F.lit(-1)).cast("bigint")


def ranges_of(rows: DataFrame, width: int = RANGE_WIDTH) -> list[int]:
    """The distinct ranges of ``rows``: one number for ``width`` orders at most."""
    return [r.id_range for r in rows.select(id_range(width).alias("id_range")).distinct().collect()]


class OrderState:
    """Current orders and, given ``keys`` to group by, order counts and revenue per group."""

    def __init__(self, spark: SparkSession, root: str, keys: dict | None = None, keys_schema: str = "", keep=None,
                 width: int = RANGE_WIDTH):
        self.spark, self.data, self.width = spark, f"{root}/orders", width
        self.ranges = VersionedTable(spark, f"{root}/ranges")
        self.totals = VersionedTable(spark, f"{root}/totals")
        self.keys, self.keys_schema, self.keep = keys, keys_schema, keep

    def _held(self, version: int | None) -> dict[int, int]:
        return {r.id_range: r.version for r in self.ranges.read(version=version).collect()} if version else {}

    def _read(self, held: dict[int, int]) -> DataFrame:
        schema = table("order_headers").schema
        paths = [f"{self.data}/version={v}/id_range={r}" for r, v in held.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _totals(self, version: int | None) -> DataFrame:
        return self.totals.read(version=version) if version else merge.empty_group_state(self.spark, self.keys_schema)

    def current(self) -> DataFrame:
        return self._read(self._held(self.ranges.latest()))

    def group_totals(self) -> DataFrame:
        return self._totals(self.ranges.latest())

    def apply(self, batch: DataFrame, version: int | None = None) -> None:
        """Merge order versions, the latest arrival winning, as the next version of the state or a given one."""
        version = version or (self.ranges.latest() or 0) + 1
        base = max((v for v in self.ranges.versions() if v < version), default=None)
        held, touched = self._held(base), ranges_of(batch, self.width)
        old = self._read({r: held[r] for r in touched if r in held})
        merged = current_orders(old.unionByName(batch.select(*HEADER_COLUMNS))).withColumn("id_range", id_range(self.width))
        merged.repartition("id_range").write.mode("overwrite").partitionBy("id_range").parquet(f"{self.data}/version={version}")
        fresh = dict.fromkeys(touched, version)
        if self.keys:
            totals = merge.apply_group_delta(self._totals(base), old, self._read(fresh), self.keys, self.keep)
            self.totals.write(totals, version=version)
        self.ranges.write(self.spark.createDataFrame(list((held | fresh).items()), "id_range bigint, version int"), version=version)
