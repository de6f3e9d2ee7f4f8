"""Size checks that gate broadcasting and the shared work folder for lineage cuts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A broadcast side is shipped whole to every executor; above this many rows a
# shuffle join is the safer plan.
BROADCAST_MAX_ROWS = 2_000_000

# A hash table of this many narrow rows takes some hundred MB of a task's memory.
TASK_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    The count runs one small job over ``df``; callers use this for tables
    that are catalog-sized by nature (menus, change logs, key lists), where
    the count is cheap and the bound is then proven rather than estimated.
    A larger table is joined by a shuffle, even where Spark expects fewer
    rows than there are, as it does behind an ``explode``.
    """
    return F.broadcast(df) if df.count() <= max_rows else df.hint("merge")


def dealt_out(df: DataFrame, *keys: str, counted: DataFrame | None = None) -> DataFrame:
    """``df`` shuffled by ``keys``, so that a task gets ``TASK_MAX_ROWS`` rows or fewer unless one key has more.

    Adaptive execution joins parts of a shuffle up to a size in bytes, which
    for narrow rows means many millions.  It leaves a given number of parts
    alone.  The count runs one small job over ``df``, or over ``counted``: a
    table that ``df`` is worked out from and that is quicker to count.
    """
    rows = (df if counted is None else counted).count()
    if rows <= TASK_MAX_ROWS:
        return df.repartition(*keys)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, 2 * rows // TASK_MAX_ROWS), *keys)


def numbers(spark: SparkSession, n: int, name: str) -> DataFrame:
    """1 to ``n`` in column ``name``, in parts of at most a quarter of ``TASK_MAX_ROWS``.

    Rows that are generated from them are wide, several to a number, and stay in the same task up to the next shuffle.
    """
    parts = max(spark.sparkContext.defaultParallelism, -(-4 * n // TASK_MAX_ROWS))
    return spark.range(1, n + 1, 1, parts).withColumnRenamed("id", name)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, which a cluster points at
    shared storage; a machine-local temporary folder would vanish with its
    executor.  Each call gets a new sub-folder, so runs never collide.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc
        checkpoint = jsc.sc().getCheckpointDir()
        root = checkpoint.get() if checkpoint.isDefined() else None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
