"""Delete rules of the schema: restrict, cascade and set null, as dataset transforms.

A delete takes a dataset (``dict[str, DataFrame]``), a table and a set of
key values, and returns the new dataset; nothing is changed in place.  Key
sets are DataFrames, so a purge of millions of keys is a join, not a list
on the driver.  Restrict rules are checked first; one blocked key refuses
the whole delete.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.sizing import broadcast_if_small
from tillroll.schema import FOREIGN_KEYS, LOAD_ORDER, table

BLOCK_SCHEMA = "table_name string, key_value bigint, child_table string, child_rows bigint"


def key_frame(spark: SparkSession, keys, name: str = "key_value") -> DataFrame:
    """Distinct non-null key values as a one-column DataFrame."""
    if isinstance(keys, DataFrame):
        df = keys.select(F.col(keys.columns[0]).cast("bigint").alias(name))
    else:
        df = spark.createDataFrame([(int(k),) for k in keys], f"{name} bigint")
    return df.where(F.col(name).isNotNull()).distinct()


def _parent_key(parent: str) -> str:
    return table(parent).key[0]


def delete_restrict(tables: dict[str, DataFrame], parent: str, keys) -> DataFrame:
    """Keys of ``parent`` that some stored child row still references, with the count."""
    spark = next(iter(tables.values())).sparkSession
    wanted = key_frame(spark, keys)
    parts = []
    for fk in FOREIGN_KEYS:
        if fk.parent != parent or fk.on_delete != "restrict":
            continue
        refs = (
            tables[fk.child]
            .select(F.col(fk.column).alias("key_value"))
            .join(wanted, "key_value", "left_semi")
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("child_rows"))
        )
        parts.append(
            refs.select(
                F.lit(parent).alias("table_name"), "key_value", F.lit(fk.child).alias("child_table"), "child_rows"
            )
        )
    if not parts:
        return spark.createDataFrame([], BLOCK_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def _remove(df: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    return df.join(wanted.withColumnRenamed("key_value", column), column, "left_anti").select(*df.columns)


def apply_delete(tables: dict[str, DataFrame], name: str, keys) -> dict[str, DataFrame]:
    """The dataset after deleting ``keys`` from ``name``, with cascades and set-nulls.

    Restrict rules are not checked here; see :func:`delete_rows`.  Child
    tables (lines, recipe rows) are deleted by their own identity:
    order_item_id for lines and item_id for recipe rows.
    """
    spark = next(iter(tables.values())).sparkSession
    wanted = broadcast_if_small(key_frame(spark, keys))
    out = dict(tables)
    key = _parent_key(name)
    out[name] = _remove(tables[name], key, wanted)
    for fk in FOREIGN_KEYS:
        if fk.parent != name or fk.child not in tables:
            continue
        child = tables[fk.child]
        if fk.on_delete == "cascade":
            out[fk.child] = _remove(child, fk.column, wanted)
        elif fk.on_delete == "set_null":
            hit = wanted.withColumnRenamed("key_value", "_hit").withColumn("_flag", F.lit(True))
            joined = child.join(hit, child[fk.column] == hit["_hit"], "left")
            out[fk.child] = joined.select(
                *[
                    F.when(F.col("_flag"), F.lit(None).cast(child.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                    if c == fk.column
                    else F.col(c)
                    for c in child.columns
                ]
            )
    return out


def delete_cascade(tables: dict[str, DataFrame], parent: str, keys) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete orders with their lines, or menu items with their recipe rows.

    Returns the new dataset and ``(table_name, rows_deleted)`` for the parent
    and its cascade child.  Menu items referenced by order lines are
    protected by the restrict rule: if any is, nothing is deleted.
    """
    if parent not in ("order_headers", "menu_items"):
        raise ValueError("cascade deletes start from order_headers or menu_items")
    child = "order_items" if parent == "order_headers" else "menu_item_ingredients"
    blocked = delete_restrict(tables, parent, keys).limit(1).count() > 0
    after = tables if blocked else apply_delete(tables, parent, keys)
    spark = next(iter(tables.values())).sparkSession
    counts = [
        (t, tables[t].count() - after[t].count()) for t in (parent, child)
    ]
    return after, spark.createDataFrame(counts, "table_name string, rows_deleted bigint")


def delete_set_null(tables: dict[str, DataFrame], keys) -> dict[str, DataFrame]:
    """Delete customers; their orders stay, with a null customer_id."""
    return apply_delete(tables, "customers", keys)


def delete_rows(tables: dict[str, DataFrame], name: str, keys) -> tuple[dict[str, DataFrame], bool]:
    """Restrict check, then delete with cascades and set-nulls; all or nothing.

    Returns the resulting dataset and whether the delete was refused.  For
    order lines and recipe rows only that table changes: lines are keyed
    by order_item_id and recipe rows by item_id.
    """
    blocked = delete_restrict(tables, name, keys).limit(1).count() > 0
    if blocked:
        return dict(tables), True
    return apply_delete(tables, name, keys), False


def rows_after(tables: dict[str, DataFrame], refused: bool) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    counts = [(t, tables[t].count(), refused) for t in LOAD_ORDER]
    return spark.createDataFrame(counts, "table_name string, rows_after bigint, refused boolean")
