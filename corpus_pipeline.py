"""Preparing a text corpus for training, stage by stage.

Each stage reads what the one before it kept.  All but the last return the
columns of ``documents``, and any others that it has; the last returns each document's token ids.

Null texts are read as empty.  Rows without ``doc_id`` pass every stage unless their text alone decides; repeated rows
are kept or dropped together.  An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.functions.sizing import broadcast_if_small, work_dir
from tillroll.llm.decontaminate import find_contamination
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.pieces import encode_pieces
from tillroll.llm.quality import THRESHOLD, quality_scores
from tillroll.llm.simhash import simhash_groups
from tillroll.sources.files import write_table


def leave_out(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose id is not in ``found``; their texts are only shuffled if there are too many ids to broadcast."""
    ids = stored(found.select("doc_id").where("doc_id is not null").distinct(), "left-out")
    return docs.join(broadcast_if_small(ids), "doc_id", "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold."""
    scores = quality_scores(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return leave_out(docs, scores.where(F.col("score") < THRESHOLD))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents that have nothing left."""
    cut = F.col("n_dropped") > 0
    changed = {"text": F.col("text"), "n_chars": F.when(cut, F.length("text")).otherwise(F.col("carried")["n_chars"])}
    columns = [
        (changed[c] if c in changed else F.col("carried")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns
    ]
    return drop_repeated_lines(docs, carry=True).where(~(cut & (F.btrim("text") == ""))).select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    extra = simhash_groups(docs, shingle_words=3, max_bits=2).where("doc_id != component_id")
    return leave_out(docs, extra)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    return leave_out(docs, find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they give back."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), memory=24_000_000)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared work folder and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), work_dir(spark, name))
    return docs
