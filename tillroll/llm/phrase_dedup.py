"""Removing passages that an earlier document already holds, with repeated-phrase automata.

Passages that recur as a whole are found by their hashes.  Around their ends,
phrases are confirmed by their words and compiled into sharded Aho-Corasick
automata.  Every candidate passage is streamed through the automaton of its shard.
"""

from __future__ import annotations

from itertools import compress

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.functions.graph import stored
from tillroll.llm.batches import map_slices, raw_texts, remembered
from tillroll.llm.repeats import at_edge, covered, repeated_runs, runs_of, with_spans

SEED_WORDS = 5
SHARD_PASSAGES = 10_000
LEAST_SHARDS = 64
MAX_KNOWN = 400_000


def word_symbols(text: bytes) -> np.ndarray:
    """A number for each word; words are what ASCII blanks separate."""
    known = remembered("words", dict)
    if len(known) > MAX_KNOWN:
        known.clear()
    words = text.split()
    for w in set(words).difference(known):
        known[w] = xxh64_intdigest(w)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _passages(docs: DataFrame, words: int, table: np.ndarray) -> DataFrame:
    """The text of each run that ``table`` marks, with the place of its first word."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def work(part):
        out: dict[str, list] = {"doc_id": [], "seed": [], "start": [], "passage": []}
        for doc_id, text in zip(part.column("doc_id").to_pylist(), raw_texts(part)):
            split = None
            for runs in runs_of(word_symbols(text), words, SEED_WORDS):
                for i in at_edge(runs, doc_id, shared.value):
                    split = split or text.split()
                    start = int(runs.start[i])
                    out["doc_id"].append(doc_id)
                    out["seed"].append(int(runs.seed[i].view(np.int64)))
                    out["start"].append(start)
                    out["passage"].append(b" ".join(split[start : start + int(runs.count[i]) + words - 1]).decode())
        return out

    return map_slices(docs.where(F.col("doc_id").isNotNull()), work, "doc_id long, seed long, start long, passage string")


def _locate(passages: DataFrame, words: int) -> DataFrame:
    """Places of phrases that also start in a document with a smaller id."""
    each = F.split("passage", " ")
    phrases = F.transform(
        F.sequence(F.lit(1), F.size(each) - words + 1), lambda i: F.array_join(F.slice(each, i, words), " ")
    )
    confirmed = stored(
        passages.select("seed", "doc_id", F.explode(phrases).alias("phrase"))
        .groupBy("seed", "phrase").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"),
        "phrases",
    )
    # The passages of a crowded seed are dealt to several shards, which each get its phrases.
    sizes = passages.groupBy("seed").agg(F.count(F.lit(1)).alias("n"))
    share = SHARD_PASSAGES // 10
    crowded = stored(sizes.where(F.col("n") > share).select("seed", F.ceil(F.col("n") / share).cast("int").alias("parts")), "crowded-seeds")
    shards = max(LEAST_SHARDS, passages.count() // SHARD_PASSAGES)
    shard = F.pmod(F.xxhash64("seed", "part"), F.lit(shards)).cast("int").alias("shard")
    parts = F.coalesce("parts", F.lit(1))
    dealt = passages.join(crowded, "seed", "left").withColumn("part", F.pmod(F.xxhash64("doc_id"), parts).cast("int"))
    listed = confirmed.join(crowded, "seed", "left").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))

    def stream(passages: pd.DataFrame, phrases: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, int]] = []
        if len(passages) and len(phrases):
            machine = ahocorasick.Automaton()
            for phrase, first in zip(phrases["phrase"], phrases["first"]):
                machine.add_word(f" {phrase} ", first)
            machine.make_automaton()
            for doc_id, start, passage in zip(passages["doc_id"], passages["start"], passages["passage"]):
                text = f" {passage} "
                found += [(doc_id, start + text.count(" ", 0, end) - words, 1)
                          for end, first in machine.iter(text) if first < doc_id]
        return pd.DataFrame(found, columns=["doc_id", "start", "count"], dtype="int64")

    return (
        dealt.select(shard, "doc_id", "start", "passage").groupBy("shard")
        .cogroup(listed.select(shard, "phrase", "first").groupBy("shard"))
        .applyInPandas(stream, "doc_id long, start long, count long")
    )


def remove_repeated_passages(docs: DataFrame, *, words: int = 13) -> DataFrame:
    """Remove each word in a window of ``words`` words that also starts in a document with a smaller ``doc_id``.

    Returns ``doc_id``, ``text`` (the words that stay, joined by single
    spaces), ``n_words`` and ``n_removed``.  Windows are judged on the input.  A null text has no
    words.  Rows without ``doc_id`` lose nothing and take nothing from others; rows with
    the same ``doc_id`` take nothing from each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = repeated_runs(docs, word_symbols, words, SEED_WORDS, F.col("first") < F.col("last"), F.col("doc_id") > F.col("first"))
    edges = _locate(stored(_passages(docs, words, found.edges), "passages"), words)

    def cut(part):
        out: dict[str, list] = {"text": [], "n_words": [], "n_removed": []}
        found = [t.split() for t in raw_texts(part)]
        for split, gone in zip(found, covered([len(w) for w in found], part.column("spans"), words)):
            kept = split if gone is None else compress(split, (~gone).tolist())
            out["text"].append(b" ".join(kept).decode())
            out["n_words"].append(len(split))
            out["n_removed"].append(0 if gone is None else np.count_nonzero(gone))
        return {"doc_id": part.column("doc_id")} | out

    return map_slices(with_spans(docs, found.spans.unionByName(edges)), cut,
                      "doc_id long, text string, n_words long, n_removed long")


def phrase_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, removed words, and a digest of what stays."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
