"""Structured Streaming jobs over arriving order rows.

Sources are Parquet folders that new files land in, read in arrival order.
Upserts and corrections are applied per micro-batch with ``foreachBatch``
against stored state whose version is the batch id + 1: Spark
replays an unfinished batch with the same id and the same rows after a
restart, so a replay rewrites the same version instead of applying the batch
twice.  Distinct lines use Spark's own state store for de-duplication and
the exactly-once file sink.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import merge
from tillroll.operators.cleaning import LINE_COLUMNS
from tillroll.schema import table
from tillroll.sources.order_state import OrderState, id_range, ranges_of
from tillroll.sources.versioned import VersionedTable


def order_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int = 1000) -> DataFrame:
    """A stream of the rows of table ``name`` as files arrive in ``folder``."""
    return (
        spark.readStream.schema(table(name).schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(folder)
    )


def run_available(stream_writer, checkpoint: str) -> None:
    """Run a stream until it has taken in all files present."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _keep_state(state: OrderState, headers: DataFrame, checkpoint: str) -> OrderState:
    """Merge each batch of arriving headers into ``state``; a batch that is sent again keeps its version."""
    merge_batch = lambda batch, batch_id: state.apply(batch, batch_id + 1)
    run_available(headers.writeStream.foreachBatch(merge_batch), checkpoint)
    return state


def stream_order_lines(spark: SparkSession, lines_folder: str, target_root: str, checkpoint_root: str) -> DataFrame:
    """Ingest arriving lines, each stored once however often it is sent; returns the lines as stored."""
    lines_path = os.path.join(target_root, "order_items")
    distinct = order_stream(spark, lines_folder, "order_items").dropDuplicates(["order_id", "line_no"])
    run_available(distinct.writeStream.format("parquet").option("path", lines_path).outputMode("append"),
         os.path.join(checkpoint_root, "lines"))
    lines = spark.read.schema(table("order_items").loose_schema).parquet(lines_path).select(*LINE_COLUMNS)
    return lines


def stream_load_orders(spark: SparkSession, headers_folder: str, lines_folder: str, target_root: str,
                       checkpoint_root: str) -> tuple[DataFrame, DataFrame]:
    """Ingest arriving headers and lines into current orders and distinct lines.

    Runs until the files present are consumed; running it again later with
    the same checkpoint picks up only the files that arrived since.
    Returns (current orders, distinct lines) as stored.
    """
    state = _keep_state(OrderState(spark, os.path.join(target_root, "current_orders")),
                        order_stream(spark, headers_folder, "order_headers"), os.path.join(checkpoint_root, "headers"))
    lines = stream_order_lines(spark, lines_folder, target_root, checkpoint_root)
    return state.current(), lines


def stream_revenue_per_store(spark: SparkSession, headers_folder: str, stores: DataFrame, state_root: str,
                             checkpoint_root: str) -> DataFrame:
    """Revenue per store kept current as orders and corrections arrive."""
    by_store = OrderState(spark, state_root, {"store_id": F.col("store_id")}, "store_id bigint", F.col("store_id").isNotNull())
    state = _keep_state(by_store, order_stream(spark, headers_folder, "order_headers"), checkpoint_root)
    view = merge.group_view(state.group_totals(), ["store_id"]).withColumnRenamed("revenue", "total_revenue")
    return (
        view.join(stores.select("store_id", "city", "address"), "store_id")
        .select("store_id", "city", "address", "total_revenue")
        .orderBy(F.desc_nulls_last("total_revenue"), "store_id")
    )


def stream_busiest_hours(spark: SparkSession, headers_folder: str, state_root: str, checkpoint_root: str) -> DataFrame:
    """Orders per hour of day kept current; each order counts in its latest version's hour."""
    by_hour = OrderState(spark, state_root, {"hour_of_day": F.hour("order_timestamp")}, "hour_of_day int")
    state = _keep_state(by_hour, order_stream(spark, headers_folder, "order_headers"), checkpoint_root)
    return (
        merge.group_view(state.group_totals(), ["hour_of_day"])
        .select("hour_of_day", F.col("orders").alias("number_of_orders"))
        .orderBy(F.desc("number_of_orders"), F.asc_nulls_last("hour_of_day"))
    )


class HourlyWindows:
    """Orders per store and clock hour, each order counted through its first arrival.

    Every batch adds the ids of orders seen for the first time, by range, so that later
    versions and copies are ignored however late; only ids in the ranges of a batch are read again.
    Window counts and the windows already emitted are small and stored whole.  A window [h, h + 1h) counts an order only if
    it arrived by h + 3h, and is emitted once arrivals pass that instant.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.seen = f"{root}/seen"
        self.counts = VersionedTable(spark, f"{root}/counts")
        self.emitted = VersionedTable(spark, f"{root}/emitted")
        self.progress = VersionedTable(spark, f"{root}/progress")

    def _v(self, below: int) -> int | None:
        return max((v for v in self.progress.versions() if v < below), default=None)  # written last

    def _read(self, t: VersionedTable, v: int | None, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema) if v is None else t.read(version=v)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        v = self._v(version)
        seen = self.spark.createDataFrame([], "order_id bigint")
        if v is not None:
            stored_ids = self.spark.read.schema("order_id bigint, version int, id_range bigint").parquet(self.seen)
            seen = stored_ids.where((F.col("version") <= v) & F.col("id_range").isin(ranges_of(batch))).select("order_id")
        counts = self._read(self.counts, v, "store_id bigint, window_start timestamp_ntz, orders bigint")
        emitted = self._read(self.emitted, v, "store_id bigint, window_start timestamp_ntz, orders bigint")
        progress = self._read(self.progress, v, "arrived_until timestamp_ntz")

        earliest = batch.groupBy("order_id").agg(
            F.min_by(F.struct("store_id", "order_timestamp", "ingested_at"), "ingested_at").alias("r")
        ).select("order_id", "r.*")
        fresh = earliest.join(seen, "order_id", "left_anti")
        window_start = F.date_trunc("hour", "order_timestamp")
        counted = (
            fresh.where(F.col("store_id").isNotNull() & F.col("order_timestamp").isNotNull())
            .withColumn("window_start", window_start)
            .where(F.col("ingested_at") <= F.col("window_start") + F.expr("INTERVAL 3 HOURS"))
            .groupBy("store_id", "window_start")
            .agg(F.count(F.lit(1)).alias("orders"))
        )
        new_counts = counts.unionByName(counted).groupBy("store_id", "window_start").agg(
            F.sum("orders").cast("bigint").alias("orders"))
        arrived = progress.unionByName(batch.select(F.col("ingested_at").alias("arrived_until"))).agg(
            F.max("arrived_until").alias("arrived_until"))
        closing = new_counts.join(F.broadcast(arrived), F.col("window_start") + F.expr("INTERVAL 3 HOURS") < F.col("arrived_until")).select(
            "store_id", "window_start", "orders")
        new_emitted = emitted.unionByName(closing.join(emitted.select("store_id", "window_start"),
                                                       ["store_id", "window_start"], "left_anti"))
        self.counts.write(new_counts, version=version)
        self.emitted.write(new_emitted, version=version)
        ids = fresh.select("order_id", id_range().alias("id_range")).repartition("id_range")
        ids.write.mode("overwrite").partitionBy("id_range").parquet(f"{self.seen}/version={version}")
        self.progress.write(arrived, version=version)

    def windows(self) -> DataFrame:
        """Every window with at least one counted order, closed or not yet closed."""
        return self._read(self.counts, self._v(1 << 62), "store_id bigint, window_start timestamp_ntz, orders bigint")

    def closed(self) -> DataFrame:
        return self._read(self.emitted, self._v(1 << 62), "store_id bigint, window_start timestamp_ntz, orders bigint")


def stream_hourly_store_orders(spark: SparkSession, headers_folder: str, state_root: str,
                               checkpoint_root: str) -> DataFrame:
    state = HourlyWindows(spark, state_root)
    run_available(order_stream(spark, headers_folder, "order_headers").writeStream.foreachBatch(state.apply), checkpoint_root)
    return state.windows()


def stream_closed_store_hours(spark: SparkSession, headers_folder: str, state_root: str,
                              checkpoint_root: str) -> DataFrame:
    """Orders per store and hour, only for hours that no later arrival can change."""
    state = HourlyWindows(spark, state_root)
    run_available(order_stream(spark, headers_folder, "order_headers").writeStream.foreachBatch(state.apply), checkpoint_root)
    return state.closed()


HOURLY_STORE_ORDERS_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS rn
                 FROM order_headers) WHERE rn = 1)
SELECT store_id, date_trunc('hour', order_timestamp) AS window_start, COUNT(*) AS orders
FROM first
WHERE store_id IS NOT NULL AND order_timestamp IS NOT NULL
  AND ingested_at <= date_trunc('hour', order_timestamp) + INTERVAL 3 HOUR
GROUP BY 1, 2
"""

CLOSED_STORE_HOURS_SQL = f"""
SELECT * FROM ({HOURLY_STORE_ORDERS_SQL})
WHERE window_start + INTERVAL 3 HOUR < (SELECT MAX(ingested_at) FROM order_headers)
"""
