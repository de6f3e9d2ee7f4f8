"""Loads that set faulty rows aside."""

import os

from pyspark.sql import functions as F
from tillroll.operators.quarantine import LOAD_WITH_QUARANTINE_SQL
from tillroll.plans import load
from tillroll.sources.tables import read_tables


def test_prepared_tables_are_read_by_column(spark, data_root):
    prepared = load.prepare(read_tables(spark, os.path.join(data_root, "sf0.001")))
    for name, column, others in (("order_items", "quantity", ("line_no", "unit_price")), ("order_headers", "store_id", ("customer_id", "total_amount"))):
        plan = prepared[name].agg(F.max(column))._jdf.queryExecution().executedPlan().toString()
        assert f"{column}:" in plan.split("ReadSchema: ")[1] and not any(c in plan for c in others)


def test_faulty_store_takes_its_orders_and_their_lines_along(spark, data_root, scratch_dir):
    """The store's missing city is made up for the test."""
    source = os.path.join(data_root, "sf0.001")
    tables = load.prepare(read_tables(spark, source))
    plain = load.judge_rows(tables)
    store = plain["order_headers"].where("round IS NULL").first().store_id
    tables["stores"] = tables["stores"].withColumn("city", F.when(F.col("store_id") != store, F.col("city")))
    judged = load.judge_rows(tables)
    gone = judged["order_headers"].where(F.col("store_id") == store)
    assert judged["stores"].where(F.col("store_id") == store).first()[-2:] == (1, ["not_null:city"])
    assert {r.round for r in gone.select("round").distinct().collect()} <= {1, 2} and gone.where("round = 2").count() > 0
    kept_before = plain["order_items"].where("round IS NULL").join(gone.where("round = 2"), "order_id", "left_semi")
    lines = judged["order_items"].join(kept_before.select("order_id", "line_no"), ["order_id", "line_no"])
    assert kept_before.count() > 0 and {(r["round"], *r.rules) for r in lines.collect()} == {(3, "foreign_key:order_id")}
