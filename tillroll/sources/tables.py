"""Reading order tables with their declared schema.

A dataset is a ``dict[str, DataFrame]`` keyed by table name; every job in the
library takes DataFrames, so the same code runs on Parquet folders, catalog
tables or a JDBC source.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import LOAD_ORDER, MENU_PRICE_CHANGES, table

SEVEN = LOAD_ORDER
_EXTRA_SCHEMAS = {"menu_price_changes": MENU_PRICE_CHANGES}


class SchemaMismatch(ValueError):
    """A stored file lacks a declared column or holds it with another type."""


def declared_schema(name: str) -> T.StructType:
    if name in _EXTRA_SCHEMAS:
        return _EXTRA_SCHEMAS[name]
    return table(name).schema


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's filesystem for a path as Spark lists it, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    scheme, rest = path.split("://", 1)
    host, _, key = rest.partition("/")
    system, root = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{host}")
    return system, f"{root.rstrip('/')}/{key}"


_ARROW_NAMES = {
    "bigint": {"int64"},
    "int": {"int32"},
    "string": {"string", "large_string"},
    "decimal(10,2)": {"decimal128(10, 2)"},
    "timestamp_ntz": {"timestamp[us]", "timestamp[ns]", "timestamp[ms]"},
}


def check_files(spark: SparkSession, tables: dict[str, tuple[str, T.StructType]]) -> None:
    """Fail if any file of the given tables lacks a declared column or types it differently.

    ``tables`` maps a table name to (path, declared schema).  Spark tasks list the files and
    read their footers; only the first fault reaches the driver.  In a store that Arrow
    can't open, Spark merges the footers of each table instead: that finds every wrong type, but
    a column counts as missing only if no file has it.
    """
    declared = {n: {f.name: f.dataType.simpleString() for f in schema.fields} for n, (_, schema) in tables.items()}
    listed = [
        spark.read.format("binaryFile").load(path).select(F.lit(name).alias("table_name"), "path")
        for name, (path, _) in tables.items()
    ]
    some = next((row.path for row in (files.first() for files in listed) if row), None)
    if some is None:
        return
    try:
        _arrow_path(some)
    except (pa.ArrowException, OSError):
        for name, (path, _) in tables.items():
            _check_merged(spark, path, declared[name])
        return

    def faults(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            rows = []
            for name, path in zip(batch["table_name"], batch["path"]):
                system, inner = _arrow_path(path)
                found = {f.name: str(f.type) for f in pq.read_schema(inner, filesystem=system)}
                rows += [(path, c, t, found.get(c)) for c, t in declared[name].items()
                         if found.get(c) not in _ARROW_NAMES.get(t, {t})]
            yield pd.DataFrame(rows, columns=["path", "name", "declared", "found"], dtype="object")

    files = reduce(DataFrame.unionAll, listed).coalesce(4 * spark.sparkContext.defaultParallelism)
    fault = files.mapInPandas(faults, "path string, name string, declared string, found string").first()
    if fault:
        _refuse(*fault)


def _check_merged(spark: SparkSession, path: str, declared: dict[str, str]) -> None:
    """Compare the declared columns with the schema that Spark merges from all footers under ``path``."""
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path).schema
    except Py4JJavaError as e:
        reason = e.java_exception.getMessage()
        if "CANNOT_MERGE_SCHEMAS" not in reason:
            raise
        raise SchemaMismatch(f"files in {path} hold a column with different types: {reason}") from e
    found = {f.name: f.dataType.simpleString() for f in merged}
    for name, kind in declared.items():
        if found.get(name) != kind:
            _refuse(path, name, kind, found.get(name))


def _refuse(path: str, name: str, declared: str, found: str | None) -> None:
    if found is None:
        raise SchemaMismatch(f"column {name} is missing from {path}")
    raise SchemaMismatch(f"column {name} has type {found} in {path}, declared {declared}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, enforce: bool = False
) -> DataFrame:
    """Read one table with its declared schema: names, order and types.

    With ``enforce`` every file is checked first and a missing or mistyped
    column fails the read with an error naming it; extra columns are dropped.
    """
    schema = declared_schema(name)
    path = table_path(data_dir, name)
    if enforce:
        check_files(spark, {name: (path, schema)})
    return spark.read.schema(schema).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str] = SEVEN, *, enforce: bool = False
) -> dict[str, DataFrame]:
    names = list(names)
    if enforce:
        check_files(spark, {n: (table_path(data_dir, n), declared_schema(n)) for n in names})
    return {n: read_table(spark, data_dir, n) for n in names}
