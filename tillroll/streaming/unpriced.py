"""Alerts for orders that still have no total a day after they arrived.

One streaming aggregate keeps a small row per order: when it first arrived without a total,
and when it was first known to be priced.  All of these are least values, so
copies, late files and the cut into batches change nothing.  Each batch stores the
orders it touched that ever lacked a total.  A run ends by deciding on
those whose time is up; the others stay pending for the next run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.jobs import order_stream, run_available

PRICING_NOTICES = "order_id bigint, priced_at timestamp_ntz"
WAITING = "order_id bigint, since struct<at: timestamp_ntz, store_id: bigint>, priced_at timestamp_ntz"


class UnpricedOrders:
    """Stored state of the alerts; a version of any table belongs to the batch with that number less one.

    The pending orders are written last.  They make a run's alerts count, so a run that
    stops in between is decided again, and no alert is raised twice.
    """

    def __init__(self, spark: SparkSession, root: str, patience: dt.timedelta = dt.timedelta(hours=24)):
        self.spark, self.patience = spark, patience
        self.touched = VersionedTable(spark, f"{root}/touched")
        self.clock = VersionedTable(spark, f"{root}/clock")
        self.raised = VersionedTable(spark, f"{root}/alerts")
        self.pending = VersionedTable(spark, f"{root}/pending")

    def note(self, batch: DataFrame, batch_id: int) -> None:
        """Store the orders of a batch that ever lacked a total, and the latest arrival so far."""
        version, seen = batch_id + 1, Observation()
        rows = batch.observe(seen, F.max("latest").alias("latest")).where(F.col("since").isNotNull())
        self.touched.write(rows.drop("latest"), version=version)
        earlier = [v for v in self.clock.versions() if v < version]
        known = [self.clock.read(version=earlier[-1]).first().latest] if earlier else []
        latest = max((t for t in [*known, seen.get["latest"]] if t is not None), default=None)
        self.clock.write(self.spark.createDataFrame([(latest,)], "latest timestamp_ntz"), version=version)

    def decide(self) -> None:
        """Raise the alerts that are due, once all that has arrived by now is noted."""
        last, done = self.clock.latest(), self.pending.latest() or 0
        if last is None or last == done:
            return
        paths = [self.touched.path_of(v) for v in self.touched.versions() if done < v <= last]
        waiting = self.spark.read.schema(WAITING).parquet(*paths, *([self.pending.path_of(done)] if done else []))
        alert_at = F.col("since.at") + F.lit(self.patience)
        waiting = (
            waiting.groupBy("order_id").agg(F.min("since").alias("since"), F.min("priced_at").alias("priced_at"))
            .withColumn("alert_at", alert_at).where(F.col("priced_at").isNull() | (F.col("priced_at") > F.col("alert_at")))
        )
        due = F.col("alert_at") < F.lit(self.clock.read(version=last).first().latest)
        alerts = waiting.where(due).select("order_id", "since.store_id", F.col("since.at").alias("waiting_since"), "alert_at")
        self.raised.write(alerts.join(self.alerts().select("order_id"), "order_id", "left_anti"), version=last)
        self.pending.write(waiting.where(~due).drop("alert_at"), version=last)

    def alerts(self) -> DataFrame:
        """Every alert raised so far, each once."""
        schema = "order_id bigint, store_id bigint, waiting_since timestamp_ntz, alert_at timestamp_ntz"
        paths = [self.raised.path_of(v) for v in self.pending.versions()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)


def stream_unpriced_orders(spark: SparkSession, headers_folder: str, notices_folder: str, state_root: str, checkpoint_root: str,
                           patience: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Alerts for orders without a total or a pricing notice within ``patience`` of their arrival.

    Takes in what has arrived in both folders since the last run with the same checkpoint.
    Both folders should be filled up to about the same time when a run starts, as an alert isn't withdrawn.
    """
    headers = order_stream(spark, headers_folder, "order_headers")
    notices = spark.readStream.schema(PRICING_NOTICES).parquet(notices_folder)
    unpriced = F.coalesce("total_amount", F.lit(0)) == 0
    arrivals = headers.select(
        "order_id", F.col("ingested_at").alias("at"), F.when(unpriced, F.struct(F.col("ingested_at").alias("at"), "store_id")).alias("since"),
        F.when(~unpriced, F.col("ingested_at")).alias("priced_at"),
    ).unionByName(notices.select("order_id", F.col("priced_at").alias("at"), "priced_at"), allowMissingColumns=True)
    orders = arrivals.groupBy("order_id").agg(
        F.min("since").alias("since"), F.min("priced_at").alias("priced_at"), F.max("at").alias("latest"))
    state = UnpricedOrders(spark, state_root, patience)
    run_available(orders.writeStream.outputMode("update").foreachBatch(state.note), checkpoint_root)
    state.decide()
    return state.alerts()


UNPRICED_ORDERS_SQL = """
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) AS rn FROM order_headers) WHERE rn = 1),
w AS (SELECT order_id, store_id, ingested_at AS waiting_since, ingested_at + INTERVAL 24 HOUR AS alert_at
      FROM first WHERE total_amount IS NULL OR total_amount = 0)
SELECT * FROM w
WHERE NOT EXISTS (SELECT 1 FROM pricing_notices n WHERE n.order_id = w.order_id AND n.priced_at <= w.alert_at)
  AND NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = w.order_id AND h.total_amount <> 0
                  AND h.ingested_at > w.waiting_since AND h.ingested_at <= w.alert_at)
  AND alert_at < (SELECT GREATEST((SELECT MAX(ingested_at) FROM order_headers), (SELECT MAX(priced_at) FROM pricing_notices)))
"""
