"""Current orders stored by order date, where a merge rewrites only the dates it touches.

Every merge writes the touched dates into a generation of its own.  A small list
of dates says which generation holds each one, and a merge takes effect when the new list is
committed.  Until then readers see the old table, and files of other dates never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.operators.cleaning import HEADER_COLUMNS, current_orders
from tillroll.schema import table
from tillroll.sources.versioned import VersionedTable


class DatedOrders:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.data = f"{root}/data"
        self.dates = VersionedTable(spark, f"{root}/dates")

    def _dates(self) -> DataFrame:
        schema = "order_date date, generation int"
        return self.spark.createDataFrame([], schema) if self.dates.latest() is None else self.dates.read(schema)

    def read(self) -> DataFrame:
        """All orders, with ``order_date`` and the ``generation`` that wrote them."""
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table("order_headers").schema)
        schema = f"{fields}, generation int, order_date date"
        if self.dates.latest() is None:
            return self.spark.createDataFrame([], schema)
        # One folder a date holds its orders; those of earlier generations aren't even listed.
        folders = [f"{self.data}/generation={r.generation}/order_date={r.order_date or '__HIVE_DEFAULT_PARTITION__'}"
                   for r in self._dates().collect()]
        return self.spark.read.schema(schema).option("basePath", self.data).parquet(*folders)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge order versions, the latest arrival winning; returns the orders with ``rewritten``.

        Merging rows that are already stored, or older ones, rewrites nothing.
        """
        generation = (self.dates.latest() or 0) + 1
        now = self.read()
        held = now.select("order_id", F.col("ingested_at").alias("held_at"), F.col("order_date").alias("old_date"))
        date = F.col("order_timestamp").cast("date")
        changed = stored(
            current_orders(batch).join(held, "order_id", "left")
            .where(F.col("held_at").isNull() | (F.col("ingested_at") > F.col("held_at"))).withColumn("order_date", date),
            "changed-orders",
        )
        left = changed.where(F.col("held_at").isNotNull()).select(F.col("old_date").alias("d"))
        touched = stored(changed.select(F.col("order_date").alias("d")).unionByName(left).distinct(), "touched-dates")
        if touched.isEmpty():
            return now.withColumn("rewritten", F.lit(False)).drop("generation")
        in_touched = F.col("order_date").eqNullSafe(F.col("d"))
        columns = [*HEADER_COLUMNS, "order_date"]
        stay = now.join(F.broadcast(touched), in_touched, "left_semi").join(changed, "order_id", "left_anti")
        (
            stay.select(*columns).unionByName(changed.select(*columns)).repartition("order_date", F.pmod("order_id", F.lit(8)))
            .write.mode("overwrite").partitionBy("order_date").parquet(f"{self.data}/generation={generation}")
        )
        others = self._dates().join(F.broadcast(touched), in_touched, "left_anti")
        self.dates.write(others.unionByName(touched.select(F.col("d").alias("order_date"), F.lit(generation).alias("generation"))))
        return self.read().withColumn("rewritten", F.col("generation") == generation).drop("generation")
