"""Loading a raw order dataset: prepare, price, total, validate, then write all or none.

A load writes into a numbered attempt folder under its output folder and
commits by writing a ``_COMMITTED`` marker after the seventh table.
Readers only use committed attempts, so a load that is stopped partway, or
refused, leaves nothing that counts as written; running it again writes a
fresh attempt with exactly the rows of one uninterrupted run, since every
preparation step (including new keys) is deterministic.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.functions.sizing import work_dir
from tillroll.operators import integrity, keys, pricing
from tillroll.operators.cleaning import current_orders, dedupe_order_lines
from tillroll.operators.quarantine import judge_rows
from tillroll.schema import LOAD_ORDER
from tillroll.sources.files import write_table
from tillroll.sources.tables import declared_schema, read_tables, table_path

MARKER = "_COMMITTED"


class Attempts:
    """Numbered load attempts under one output folder, on any Hadoop filesystem."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _numbers(self) -> list[int]:
        if not self._fs.exists(self._Path(self.root)):
            return []
        out = []
        for st in self._fs.listStatus(self._Path(self.root)):
            name = st.getPath().getName()
            if name.startswith("attempt-") and name[8:].isdigit():
                out.append(int(name[8:]))
        return sorted(out)

    def path(self, n: int) -> str:
        return f"{self.root}/attempt-{n:04d}"

    def committed(self) -> int | None:
        done = [n for n in self._numbers() if self._fs.exists(self._Path(f"{self.path(n)}/{MARKER}"))]
        return done[-1] if done else None

    def stopped(self) -> list[int]:
        """Attempts that began but never committed: output of a stopped run."""
        return [n for n in self._numbers() if not self._fs.exists(self._Path(f"{self.path(n)}/{MARKER}"))]

    def new(self) -> str:
        numbers = self._numbers()
        return self.path((numbers[-1] if numbers else 0) + 1)

    def commit(self, path: str) -> None:
        self._fs.create(self._Path(f"{path}/{MARKER}")).close()


def prepare(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Current orders, distinct lines with keys and prices, and totals from those lines."""
    # A line without a key is a new one, so prices are copied before keys are given out.
    # Later steps read these tables many times, a few columns at once.  So they are stored by column,
    # and lines already before they get keys: only new ones are written again.
    reduced = stored(pricing.snapshot_prices(dedupe_order_lines(tables["order_items"]), tables["menu_items"]), "lines")
    new = keys.assign_keys(reduced.where("order_item_id IS NULL"), start=keys.next_key(reduced, "order_item_id"))
    lines = reduced.where("order_item_id IS NOT NULL").unionByName(stored(new, "new-lines"))
    orders = stored(pricing.backfill_order_totals(current_orders(tables["order_headers"]), lines), "orders")
    prepared = dict(tables)
    prepared["order_headers"] = orders
    prepared["order_items"] = lines
    return prepared


def load_dataset(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prepare and validate the seven raw tables; write them all, parents first, or none.

    Returns ``(table_name, rows_written, violations)``.  When any violation is
    found the violations list is written into the attempt's folder and no table is.
    """
    root = output_dir or work_dir(spark, "load")
    raw = read_tables(spark, data_dir, enforce=True)
    prepared = prepare(raw)
    violations = integrity.integrity_report(prepared).checkpoint()
    per_table = {r.table_name: r["count"] for r in violations.groupBy("table_name").count().collect()}
    attempts = Attempts(spark, root)
    target = attempts.new()
    written = {name: 0 for name in LOAD_ORDER}
    if sum(per_table.values()) == 0:
        for name in LOAD_ORDER:
            df = prepared[name].select(*[F.col(f.name).cast(f.dataType) for f in declared_schema(name).fields])
            df.write.mode("errorifexists").parquet(table_path(target, name))
        for name in LOAD_ORDER:
            written[name] = spark.read.parquet(table_path(target, name)).count()
        attempts.commit(target)
    else:
        violations.write.mode("errorifexists").parquet(os.path.join(target, "violations"))
    rows = [(name, written[name], per_table.get(name, 0)) for name in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, violations bigint")


def load_with_quarantine(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load a dataset despite faulty rows, and return the orders that were written.

    The seven tables are prepared as in ``load_dataset``.  Valid rows are written as tables; the others go to ``quarantine``
    with the ``rules`` that they break and the ``round`` in which they had to go.  Orders follow their store, and
    lines their order or item; an order whose customer is absent or set aside stays without one.
    Totals are computed again from the lines that remain.  ``report`` holds the rows written and set aside for each
    table.  Nothing counts until all is written, so earlier tables stay in force if the load fails.
    """
    attempts = Attempts(spark, output_dir or work_dir(spark, "quarantine-load"))
    target = attempts.new()
    judged = judge_rows(prepare(read_tables(spark, data_dir, enforce=True)))
    valid = {name: rows.where("round IS NULL").drop("round", "rules") for name, rows in judged.items()}
    valid["order_headers"] = pricing.with_totals(valid["order_headers"], valid["order_items"])
    for name in LOAD_ORDER:
        write_table(valid[name].select(*declared_schema(name).names), table_path(target, name))
        write_table(judged[name].where("round IS NOT NULL"), table_path(f"{target}/quarantine", name))
    count = lambda kept: F.count(F.when(F.col("round").isNull() == kept, 1))
    report = reduce(DataFrame.unionByName, [
        judged[name].agg(count(True).alias("written"), count(False).alias("quarantined"))
        .select(F.lit(name).alias("table_name"), "written", "quarantined")
        for name in LOAD_ORDER
    ])
    write_table(report, f"{target}/report")
    attempts.commit(target)
    return spark.read.schema(declared_schema("order_headers")).parquet(table_path(target, "order_headers"))


def resume_load_after_stop(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Finish a load into ``output_dir`` that may have been stopped partway.

    Uncommitted attempts of the stopped run are left untouched and never
    read; the load runs again into a new attempt and commits it.
    """
    return load_dataset(spark, data_dir, output_dir)


def read_loaded(spark: SparkSession, output_dir: str) -> dict[str, DataFrame] | None:
    """The tables of the last committed load, or None when nothing was committed."""
    n = Attempts(spark, output_dir).committed()
    if n is None:
        return None
    base = Attempts(spark, output_dir).path(n)
    return {name: spark.read.schema(declared_schema(name)).parquet(table_path(base, name)) for name in LOAD_ORDER}


def insert_rows(
    target: DataFrame, batch: DataFrame, headers: DataFrame, menu_items: DataFrame
) -> tuple[DataFrame, bool]:
    """Give a batch of new lines fresh keys after the target's; accept it only if every row is valid.

    A row is invalid with a null order_id, item_id, quantity or unit_price,
    an unknown order or item, or a key already in the target.  Returns the
    batch lines with their key and ``accepted``, and whether it was accepted.
    """
    batch = batch.dropDuplicates(["order_id", "line_no"]).withColumn("order_item_id", F.lit(None).cast("bigint"))
    start = keys.next_key(target, "order_item_id")
    keyed = keys.assign_keys(batch.select(*target.columns), start=start).checkpoint()
    required = F.col("order_id").isNull() | F.col("item_id").isNull() | F.col("quantity").isNull() | F.col("unit_price").isNull()
    bad = (
        keyed.where(required).select("order_id")
        .unionByName(integrity.orphans(keyed, "order_id", headers, "order_id").select("order_id"))
        .unionByName(integrity.orphans(keyed, "item_id", menu_items, "item_id").select("order_id"))
        .unionByName(keyed.join(target.select("order_item_id"), "order_item_id", "left_semi").select("order_id"))
    )
    accepted = bad.limit(1).count() == 0
    result = keyed.select(
        F.col("order_item_id") if accepted else F.lit(None).cast("bigint").alias("order_item_id"),
        "order_id", "line_no", "item_id", "quantity", "unit_price",
        F.lit(accepted).alias("accepted"),
    )
    return result, accepted


def append_lines(spark: SparkSession, lines_path: str, batch: DataFrame, headers: DataFrame,
                 menu_items: DataFrame) -> DataFrame:
    """insert_rows against the stored lines at ``lines_path``; append the batch if accepted."""
    stored = spark.read.schema(declared_schema("order_items")).parquet(lines_path)
    result, accepted = insert_rows(stored, batch, headers, menu_items)
    if accepted:
        result.drop("accepted").write.mode("append").parquet(lines_path)
    return result
