"""Removing long byte strings that occur more than once, in one document or in several."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.graph import stored, stored_for_now
from tillroll.llm.batches import map_slices, raw_texts
from tillroll.llm.repeats import at_edge, covered, map_runs, mixed, repeated_runs, with_spans

WORD = 8


def byte_symbols(text: bytes) -> np.ndarray:
    """A number for the eight bytes from each position on."""
    x = np.frombuffer(text, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        x = x[:-width] | x[width:] << np.uint64(8 * width)
    return mixed(x * np.uint64(0x94D049BB133111EB) + np.uint64(1))


def remove_repeated_strings(docs: DataFrame, *, length: int = 400) -> DataFrame:
    """Remove every byte that a ``length``-byte string covers which also starts anywhere else.

    Returns ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``, the
    number of maximal removed stretches.  Strings never cross documents, overlaps
    count, and all is judged on the input.  A null text is read as empty.  Rows without
    ``doc_id`` are returned whole and repeat nothing; a row that comes twice repeats itself.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    window, seed = length - WORD + 1, length * 4 // 5 - WORD + 1
    found = repeated_runs(docs, byte_symbols, window, seed, F.col("n") > 1, F.col("n") > 1)

    def single(r, i):
        at = np.repeat(r.start[i] - np.cumsum(r.count[i]) + r.count[i], r.count[i]) + np.arange(r.count[i].sum())
        return {"seed": np.repeat(r.seed[i], r.count[i]), "window": r.windows[at - (r.start[0] if len(r.start) else 0)], "start": at}

    at_edges = map_runs(docs, byte_symbols, window, seed, single, "seed long, window long, start long", at_edge, found.edges)
    with stored_for_now(at_edges, "windows") as windows:
        twice = windows.groupBy("seed", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        with stored_for_now(twice, "repeated-windows") as twice:
            edges = stored(windows.join(twice, ["seed", "window"]).select("doc_id", "start", F.lit(1).cast("long").alias("count")), "edges")

    def cut(part):
        out: dict[str, list] = {"kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
        found = raw_texts(part)
        for text, gone in zip(found, covered([len(t) for t in found], part.column("spans"), length)):
            out["kept"].append(text if gone is None else np.frombuffer(text, np.uint8)[~gone].tobytes())
            out["n_bytes"].append(len(text))
            out["n_removed"].append(0 if gone is None else np.count_nonzero(gone))
            out["n_spans"].append(0 if gone is None else np.count_nonzero(gone[1:] > gone[:-1]) + int(gone[0]))
        return {"doc_id": part.column("doc_id")} | out

    return map_slices(with_spans(docs, found.spans.unionByName(edges)), cut,
                      "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, removed bytes and stretches, and a digest of what stays."""
    kept = remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
