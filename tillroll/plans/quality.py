"""Runnable integrity jobs over a data folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from tillroll.functions.sizing import work_dir
from tillroll.operators import integrity
from tillroll.sources.files import write_table
from tillroll.sources.tables import SEVEN, read_tables

FOUR = ("stores", "customers", "ingredients", "menu_items")


def check_not_null(spark: SparkSession, data_dir: str):
    return integrity.check_not_null(read_tables(spark, data_dir))


def check_types(spark: SparkSession, data_dir: str):
    return integrity.check_types(read_tables(spark, data_dir, FOUR), FOUR)


def check_primary_keys(spark: SparkSession, data_dir: str):
    return integrity.check_primary_keys(read_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str):
    return integrity.check_unique(read_tables(spark, data_dir, ("stores", "customers", "ingredients")))


def check_foreign_keys(spark: SparkSession, data_dir: str):
    return integrity.check_foreign_keys(read_tables(spark, data_dir))


def integrity_report(spark: SparkSession, data_dir: str, output_dir: str | None = None):
    """Write the violations of the seven tables as a side table and return it."""
    out = output_dir or work_dir(spark, "integrity_report")
    report = integrity.integrity_report(read_tables(spark, data_dir, SEVEN))
    return write_table(report, os.path.join(out, "violations"))
