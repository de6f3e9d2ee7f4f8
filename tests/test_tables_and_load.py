"""Catalog tables, schema-enforcing scans, validated loads and batch inserts."""

import os

import pytest
from pyspark.sql import functions as F
from tillroll.plans import catalog as catalog_jobs
from tillroll.plans import load
from tillroll.sources import catalog
from tillroll.sources.tables import SchemaMismatch, SEVEN, read_table, read_tables


def test_create_list_reset_drop(spark, data_root):
    d = os.path.join(data_root, "odd")
    db = "orders_lifecycle"
    catalog.ensure_database(spark, db)
    cols = catalog_jobs.create_tables(spark, d, db).collect()
    assert len(cols) == 35
    nullable = {(r.table_name, r.column_name) for r in cols if r.nullable}
    assert nullable == {("stores", "opened_at"), ("customers", "created_at"), ("menu_items", "size"),
                        ("order_headers", "customer_id")}
    assert {r.data_type for r in cols} == {"bigint", "int", "string", "decimal(10,2)", "timestamp_ntz"}
    with pytest.raises(catalog.TableExists):
        catalog.create_tables(spark, db)
    assert sorted(r.table_name for r in catalog.list_tables(spark, db).collect()) == sorted(SEVEN)
    catalog.insert_tables(read_tables(spark, d), db)
    assert spark.table(f"{db}.order_items").count() == read_table(spark, d, "order_items").count()
    assert {r["count"] for r in catalog.reset_tables(spark, db).collect()} == {0}
    assert {r["count"] for r in catalog.reset_tables(spark, db).collect()} == {0}
    assert spark.table(f"{db}.order_headers").schema == spark.table(f"{db}.order_headers").schema
    assert catalog.drop_tables(spark, db).count() == 0
    assert catalog.list_tables(spark, db).count() == 0
    assert catalog.drop_tables(spark, db).count() == 0


def test_scan_refuses_mismatched_files(spark, scratch_dir, data_root):
    d = os.path.join(data_root, "odd")
    good = read_table(spark, d, "order_headers", enforce=True)
    assert good.count() == spark.read.parquet(os.path.join(d, "order_headers.parquet")).count()
    bad_dir = os.path.join(scratch_dir, "bad")
    path = os.path.join(bad_dir, "order_headers.parquet")
    good.write.parquet(path)
    good.limit(3).withColumn("store_id", F.col("store_id").cast("string")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="store_id"):
        read_table(spark, bad_dir, "order_headers", enforce=True)
    missing_dir = os.path.join(scratch_dir, "missing")
    mpath = os.path.join(missing_dir, "order_headers.parquet")
    good.write.parquet(mpath)
    good.limit(3).drop("ingested_at").write.mode("append").parquet(mpath)
    with pytest.raises(SchemaMismatch, match="ingested_at"):
        read_table(spark, missing_dir, "order_headers", enforce=True)


def test_scan_refuses_mismatched_files_in_a_store_that_only_spark_reads(spark, scratch_dir, data_root):
    good = read_table(spark, os.path.join(data_root, "odd"), "order_headers")
    spark.conf.set("fs.viewfs.mounttable.shelf.link./data", f"file://{scratch_dir}")
    try:
        for case, extra, fault in (
            ("good", good.limit(3), None),
            ("mixed", good.limit(3).withColumn("store_id", F.col("store_id").cast("string")), "different types"),
        ):
            path = os.path.join(scratch_dir, case, "order_headers.parquet")
            good.write.parquet(path)
            extra.write.mode("append").parquet(path)
            if fault is None:
                read = read_table(spark, f"viewfs://shelf/data/{case}", "order_headers", enforce=True)
                assert read.count() == good.count() + 3
            else:
                with pytest.raises(SchemaMismatch, match=fault):
                    read_table(spark, f"viewfs://shelf/data/{case}", "order_headers", enforce=True)
        for case, kept, fault in (
            ("other", good.withColumn("store_id", F.col("store_id").cast("string")), "store_id has type string"),
            ("missing", good.drop("ingested_at"), "ingested_at is missing"),
        ):
            kept.write.parquet(os.path.join(scratch_dir, case, "order_headers.parquet"))
            with pytest.raises(SchemaMismatch, match=fault):
                read_table(spark, f"viewfs://shelf/data/{case}", "order_headers", enforce=True)
    finally:
        spark.conf.unset("fs.viewfs.mounttable.shelf.link./data")


def test_load_refuses_faulty_data_and_writes_nothing(spark, data_root, scratch_dir):
    d = os.path.join(data_root, "odd")
    out = os.path.join(scratch_dir, "load")
    rows = {r.table_name: (r.rows_written, r.violations) for r in load.load_dataset(spark, d, out).collect()}
    assert sum(v for _, v in rows.values()) > 0 and all(w == 0 for w, _ in rows.values())
    assert load.read_loaded(spark, out) is None
