"""Runnable catalog jobs: create, list, load, reset and drop the seven tables.

Each run uses a fresh database of its own, located under the cluster's
checkpoint folder, unless a database name is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.sizing import work_dir
from tillroll.sources import catalog
from tillroll.sources.tables import SEVEN, read_table, read_tables, table_path


def _database(spark: SparkSession, database: str | None) -> str:
    if database:
        return database
    name = f"orders_{uuid.uuid4().hex[:10]}"
    catalog.ensure_database(spark, name, work_dir(spark, name))
    return name


def _input_schemas(spark: SparkSession, data_dir: str) -> dict:
    """The columns, order and types of the stored tables."""
    return {n: spark.read.parquet(table_path(data_dir, n)).schema for n in SEVEN}


def create_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    db = _database(spark, database)
    return catalog.create_tables(spark, db, _input_schemas(spark, data_dir))


def list_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    db = _database(spark, database)
    catalog.create_tables(spark, db, _input_schemas(spark, data_dir))
    return catalog.list_tables(spark, db)


def drop_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    db = _database(spark, database)
    catalog.create_tables(spark, db, _input_schemas(spark, data_dir))
    catalog.insert_tables(read_tables(spark, data_dir), db)
    return catalog.drop_tables(spark, db)


def reset_tables(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Load the tables of ``data_dir`` into the database, then empty them for a clean reload."""
    db = _database(spark, database)
    if not catalog.existing(spark, db):
        catalog.create_tables(spark, db, _input_schemas(spark, data_dir))
        catalog.insert_tables(read_tables(spark, data_dir), db)
    return catalog.reset_tables(spark, db)


def scan_table(spark: SparkSession, data_dir: str, name: str = "order_headers") -> DataFrame:
    """Every stored row of one table, read with its declared schema; mismatched files fail."""
    return read_table(spark, data_dir, name, enforce=True)
