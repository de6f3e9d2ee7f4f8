"""Finding benchmark texts in training documents with spaced seeds.

A spaced seed hashes a span of words but ignores some fixed positions, so a
copy still meets its original where single words were replaced.  Spans of
documents and of benchmark texts that share a hash are laid side by side, and a hit counts
if enough words agree in a run of words around the seed.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.batches import map_slices, remembered, texts
from tillroll.llm.marks import is_marked, marked

WINDOW = 13
#: The first three fit around any two replaced words in ``WINDOW``.  The others are for shorter benchmark texts.
MASKS = ("11011010011", "1110010111", "1110111", "1111", "11011", "10111", "11101", "111", "11", "1")
AGREE = 0.8
MAX_KNOWN = 500_000
_WORD = re.compile(r"[^\W_]+")


def word_hashes(text: str) -> np.ndarray:
    """A number for each word, ignoring letter case and marks."""
    known = remembered("words", dict)
    if len(known) > MAX_KNOWN:
        known.clear()
    words = _WORD.findall(text.lower())
    for w in set(words).difference(known):
        known[w] = xxh64_intdigest(w.encode()) | 1
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def masks_for(size: int) -> tuple[int, ...]:
    """Which ``MASKS`` find a benchmark text of ``size`` words, with as many words replaced as may differ."""
    if size >= WINDOW:
        return 0, 1, 2
    if size >= 8:
        return 0, 1, 2, 3
    if size >= 5:
        return 3, 4, 5, 6
    return (MASKS.index("1" * size),) if size else ()


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash for each span of ``len(mask)`` words, over the positions marked 1."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.zeros(n, np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            out = (out ^ words[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return out


def _around(words: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """The words from ``WINDOW`` before each position to ``WINDOW`` behind the longest span; 0 outside the text."""
    width = 2 * WINDOW + max(map(len, MASKS))
    padded = np.concatenate([np.zeros(WINDOW, np.uint64), words, np.zeros(width, np.uint64)]).view(np.int64)
    return [padded[i : i + width] for i in at]


def _seeds(df: DataFrame, name: str, table: np.ndarray | None = None, masks: list[int] | None = None) -> DataFrame:
    """Seeds of each text with the words around them; with ``table``, only those that it marks.

    ``masks`` are the ones to use; without them, each text gets those for its size.
    """
    shared = df.sparkSession.sparkContext.broadcast(table) if table is not None else None

    def work(part):
        out: dict[str, list] = {name: [], "mask": [], "seed": [], f"{name}_words": [], f"{name}_size": []}
        for key, text in zip(part.column(name).to_pylist(), texts(part)):
            words = word_hashes(text)
            for k in masks_for(len(words)) if masks is None else masks:
                seeds = seed_hashes(words, MASKS[k])
                at = np.arange(len(seeds))
                if shared is not None:
                    at = np.flatnonzero(is_marked(shared.value, seeds))
                out[name] += [key] * len(at)
                out["mask"] += [k] * len(at)
                out["seed"] += seeds[at].view(np.int64).tolist()
                out[f"{name}_words"] += _around(words, at)
                out[f"{name}_size"] += [len(words)] * len(at)
        return out

    return map_slices(df.select(F.col(name).cast("long"), "text"), work,
                      f"{name} long, mask int, seed long, {name}_words array<long>, {name}_size int")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``agreeing``, the most equal words in a run of 13, for each overlap found.

    A document overlaps a benchmark text if, in 13 neighbouring words laid side by
    side (or the whole benchmark text, if that is shorter), 80 % or more are equal.  Null texts and
    texts without words overlap nothing.  Pairs are returned
    once, also where rows repeat.

    Documents first pass a table of bits that marks the benchmark's seeds.
    It drops only spans that meet no benchmark seed, whatever the benchmark's size.
    """
    items = _seeds(benchmark.where(F.col("item_id").isNotNull()), "item_id").distinct()
    masks = sorted(r.mask for r in items.select("mask").distinct().collect())
    met = _seeds(docs.where(F.col("doc_id").isNotNull()), "doc_id", marked(items, "seed"), masks).join(items, ["mask", "seed"])

    def compare(batches):
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            side = [np.stack(batch.column(c).to_numpy(zero_copy_only=False)) for c in ("doc_id_words", "item_id_words")]
            equal = np.cumsum(np.pad((side[0] == side[1]) & (side[0] != 0), ((0, 0), (1, 0))), axis=1)
            best = (equal[:, WINDOW:] - equal[:, :-WINDOW]).max(1)
            need = AGREE * np.minimum(WINDOW, batch.column("item_id_size").to_numpy())
            found = pa.record_batch([batch.column("doc_id"), batch.column("item_id"), pa.array(best.astype(np.int32))],
                                    ["doc_id", "item_id", "agreeing"])
            yield found.filter(pa.array(best >= need))

    return (
        met.select("doc_id", "item_id", "doc_id_words", "item_id_words", "item_id_size")
        .mapInArrow(compare, "doc_id long, item_id long, agreeing int")
        .groupBy("doc_id", "item_id").agg(F.max("agreeing").alias("agreeing"))
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark text, each with the benchmark items it overlaps."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return find_contamination(read("documents"), read("benchmark")).groupBy("doc_id").agg(
        F.array_join(F.array_sort(F.collect_set("item_id")).cast("array<string>"), ",").alias("items"),
        F.max("agreeing").alias("agreeing"),
    )
