"""The seven order tables as catalog tables in a named database.

Every function takes the database name explicitly: the current database is
never assumed, so a reset or drop can only touch the database it names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.schema import LOAD_ORDER, table, type_name


class TableExists(RuntimeError):
    """create_tables found one of the tables already present; nothing was created."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def existing(spark: SparkSession, database: str) -> list[str]:
    """Which of the seven tables exist in ``database``, in load order."""
    if not spark.catalog.databaseExists(database):
        return []
    return [t for t in LOAD_ORDER if spark.catalog.tableExists(f"{_quote(database)}.{_quote(t)}")]


def create_tables(spark: SparkSession, database: str, schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Create the seven empty Parquet tables and describe their columns.

    ``schemas`` gives the column order and types (by default the declared
    ones).  If any table already exists, nothing is created.
    """
    present = existing(spark, database)
    if present:
        raise TableExists(f"{database}.{present[0]} already exists")
    rows = []
    for name in LOAD_ORDER:
        spec = table(name)
        fields = (schemas or {}).get(name) or spec.schema
        cols = ", ".join(f"{_quote(f.name)} {type_name(f.dataType)}" for f in fields.fields)
        spark.sql(f"CREATE TABLE {_quote(database)}.{_quote(name)} ({cols}) USING parquet")
        nullable = {c.name: c.nullable for c in spec.columns}
        for pos, f in enumerate(spark.table(f"{_quote(database)}.{_quote(name)}").schema.fields, start=1):
            rows.append((name, pos, f.name, type_name(f.dataType), nullable.get(f.name, True)))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, nullable boolean"
    )


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    rows = [(database, t.lower()) for t in existing(spark, database)]
    return spark.createDataFrame(rows, "database string, table_name string")


def drop_tables(spark: SparkSession, database: str) -> DataFrame:
    """Drop each of the seven tables that exists, children first; report those left (none)."""
    for name in reversed(LOAD_ORDER):
        if spark.catalog.databaseExists(database):
            spark.sql(f"DROP TABLE IF EXISTS {_quote(database)}.{_quote(name)}")
    return spark.createDataFrame([(t,) for t in existing(spark, database)], "table_name string")


def insert_tables(tables: dict[str, DataFrame], database: str) -> None:
    """Append each table's rows to the catalog table of the same name, parents first."""
    for name in LOAD_ORDER:
        target = f"{_quote(database)}.{_quote(name)}"
        spark = tables[name].sparkSession
        cols = spark.table(target).columns
        tables[name].select(*cols).write.insertInto(target)


def reset_tables(spark: SparkSession, database: str) -> DataFrame:
    """Empty all seven tables, children first, keeping their definitions; report the counts."""
    for name in reversed(LOAD_ORDER):
        spark.sql(f"TRUNCATE TABLE {_quote(database)}.{_quote(name)}")
    return counts(spark, database)


def counts(spark: SparkSession, database: str) -> DataFrame:
    rows = [(t, spark.table(f"{_quote(database)}.{_quote(t)}").count()) for t in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, count bigint")


RESET_TABLES_SQL = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, CAST(0 AS BIGINT) AS count" for t in LOAD_ORDER)

DROP_TABLES_SQL = "SELECT CAST(NULL AS VARCHAR) AS table_name WHERE false"
