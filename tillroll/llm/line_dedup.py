"""Dropping lines that several documents repeat, such as licence notes and menus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.graph import stored

BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without outer ASCII blanks, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def drop_repeated_lines(docs: DataFrame, *, min_chars: int = 10, min_docs: int = 2, carry: bool = False) -> DataFrame:
    """Keep each repeated line only in the smallest ``doc_id`` that holds it.

    Returns ``doc_id``, ``text`` (the lines that stay, joined by newlines),
    ``n_lines`` and ``n_dropped``.  Lines whose key has at least ``min_chars``
    characters and occurs in at least ``min_docs`` documents are repeated.

    A null or empty text is one empty line and comes back empty.  Rows with the same ``doc_id`` are one
    document when repeats are counted.  A row without ``doc_id`` is returned
    unchanged and counts for nothing.  With ``carry``, ``carried`` is a struct of
    all other columns that came in, whatever their names.

    Only hashes, ids and positions of lines are shuffled, and counted before
    they meet; the text moves once, to its own list of dropped positions.
    """
    others = [f"`{c}`" for c in docs.columns if c.lower() != "text"]
    carried = [F.struct(*others).alias("carried")] if carry else []
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *carried)
    key = F.col("key")
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
        .where(F.length("line") >= min_chars)
        .select("doc_id", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        # Two hashes: at many billions of lines, 64 bits alone would collide.
        .select("doc_id", "pos", F.xxhash64(key).alias("h"), F.xxhash64(F.lit(1), key).alias("h2"))
    )
    repeated = (
        lines.select("h", "h2", "doc_id").distinct()
        .groupBy("h", "h2").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"))
        .where(F.col("n") >= min_docs).select("h", "h2", "first")
    )
    dropped = (
        lines.join(stored(repeated, "repeated-lines"), ["h", "h2"])
        .where(F.col("doc_id") > F.col("first"))
        .groupBy("doc_id").agg(F.collect_set("pos").alias("gone"))
    )
    every = F.split("text", "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("gone"))
    kept = F.array_join(F.transform(stay, lambda i: F.get(every, i)), "\n")
    return docs.join(dropped, "doc_id", "left").select(
        "doc_id",
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size(every).cast("long").alias("n_lines"),
        F.coalesce(F.size(every) - F.size(stay), F.lit(0)).cast("long").alias("n_dropped"),
        *(["carried"] if carry else []),
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and a digest of what stays."""
    kept = drop_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
