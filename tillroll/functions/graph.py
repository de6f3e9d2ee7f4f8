"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.sizing import work_dir
from tillroll.sources.files import write_table


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    return write_table(df, work_dir(df.sparkSession, purpose))


@contextmanager
def stored_for_now(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """As ``stored``, but the table is deleted when the ``with`` block ends, so what outlives it must not read it."""
    spark, path = df.sparkSession, work_dir(df.sparkSession, purpose)
    try:
        yield write_table(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component is its smallest reachable node.

    ``edges`` has two integer columns, ``a`` and ``b``; rows with a null are
    ignored, and an edge from a node to itself only names the node.

    Every round gives each node, and the node it points to, the smallest
    label among its neighbours, then lets each node jump to its label's label.
    Chains therefore halve, and the rounds grow with the logarithm of the
    longest path.  A node with very many neighbours is pre-aggregated where it
    is a target, and where it is a source its rows can be split between tasks,
    since both join sides are plain scans of stored tables.
    """
    edges = edges.select(F.col("a").cast("long").alias("a"), F.col("b").cast("long").alias("b")).dropna()
    both = stored(
        edges.select(F.explode(F.array(
            F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
            F.struct(F.col("b").alias("src"), F.col("a").alias("dst")),
            F.struct(F.col("a").alias("src"), F.col("a").alias("dst")),
            F.struct(F.col("b").alias("src"), F.col("b").alias("dst")),
        )).alias("e")).select("e.*").distinct(),
        "edges",
    )
    labels = stored(both.groupBy(F.col("dst").alias("node")).agg(F.min("src").alias("component")), "labels")
    total = None
    while True:
        # Labels only ever fall, so an unchanged sum means that nothing changed.
        now = labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels
        total = now
        seen = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy("dst").agg(
            F.min("component").alias("least"),
            F.min(F.when(F.col("src") == F.col("dst"), F.col("component"))).alias("own"),
        )
        hooked = stored(
            seen.select("least", F.explode(F.array("dst", "own")).alias("node"))
            .groupBy("node").agg(F.min("least").alias("component")),
            "hooked",
        )
        up = hooked.select(F.col("node").alias("component"), F.col("component").alias("next"))
        labels = stored(
            hooked.join(up, "component").select("node", F.col("next").alias("component")), "labels"
        )
