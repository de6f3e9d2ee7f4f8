"""Joins and shuffles of tables that are too large for one process or task."""

import pytest
from pyspark.sql import functions as F

from tillroll.functions import sizing
from tillroll.operators.cleaning import distinct_line_keys
from tillroll.schema import table


def test_many_rows_behind_an_explode_are_not_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    try:
        many = spark.range(5).select(F.explode(F.sequence(F.lit(1), F.lit(100))).alias("id"))
        joined = spark.range(1000).join(sizing.broadcast_if_small(many, max_rows=10), "id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
        assert joined.count() == 500
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_distinct_lines_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_MAX_ROWS", 100)
    lines = spark.range(3000).select((F.col("id") % 1000).alias("order_id"), (F.col("id") % 2).alias("line_no"))
    found = distinct_line_keys(lines)
    assert found.rdd.getNumPartitions() == 60
    assert found.count() == 1000
    assert max(r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()) <= 100
