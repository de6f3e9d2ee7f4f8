"""Finding strings of a fixed length that occur more than once in a corpus.

A text is a sequence of numbers (one for each word, or for the bytes from each position).  Each window
of it picks the seed inside it with the smallest hash.  Neighbouring
windows mostly pick the same seed, and together they form a run.  Equal windows pick
equal seeds wherever they stand, so only runs with a common seed can hold equal
windows.  Whole runs are compared first; single windows need a look only where
different runs share a seed, which is at the ends of repeated passages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.graph import stored, stored_for_now
from tillroll.llm.batches import map_slices, raw_texts
from tillroll.llm.marks import is_marked, marked

BASE = 0x9E3779B97F4A7C15
CHUNK = 1 << 16
_PLACE = np.uint64((1 << 20) - 1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of each hash over all of it."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    n = 2 * CHUNK
    return tuple(
        np.cumprod(np.append(np.ones(1, np.uint64), np.full(n, b, np.uint64)), dtype=np.uint64)
        for b in (BASE, pow(BASE, -1, 1 << 64))
    )


class Runs(NamedTuple):
    """Runs of windows: the first window, how many, the seed, a hash of all that they cover; and a hash per window."""

    start: np.ndarray
    count: np.ndarray
    seed: np.ndarray
    whole: np.ndarray
    windows: np.ndarray


def runs_of(x: np.ndarray, window: int, seed: int) -> Iterator[Runs]:
    """The runs of a sequence of numbers, for up to ``CHUNK`` windows at a time.

    ``window`` may be up to ``CHUNK`` long.
    """
    up, down = _powers()
    for at in range(0, len(x) - window + 1, CHUNK):
        part = x[at : at + CHUNK + window - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)], dtype=np.uint64)])
        every = lambda n: mixed((sums[n:] - sums[:-n]) * down[: len(sums) - n])
        seeds = every(seed)
        # The smallest hash with its place below it, so that the first of equal ones wins.
        least, width = seeds & ~_PLACE | np.arange(len(seeds), dtype=np.uint64), 1
        reach = window - seed + 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if reach > width:
            least = np.minimum(least[: width - reach], least[reach - width :])
        place = (least & _PLACE).astype(np.int64)
        start = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        count = np.diff(np.append(start, len(place)))
        whole = mixed((sums[start + count - 1 + window] - sums[start]) * down[start] + count.astype(np.uint64))
        yield Runs(start + at, count, seeds[place[start]], whole, every(window))


Symbols = Callable[[bytes], np.ndarray]


def map_runs(docs: DataFrame, symbols: Symbols, window: int, seed: int,
             columns: Callable[[Runs, np.ndarray], dict], schema: str,
             choose: Callable[[Runs, int, np.ndarray], np.ndarray] | None = None,
             table: np.ndarray | None = None) -> DataFrame:
    """``doc_id`` and the ``columns`` of each text's runs, or of those that ``choose`` finds in ``table``."""
    shared = docs.sparkSession.sparkContext.broadcast(table) if table is not None else None
    names = [c.split()[0] for c in schema.split(", ")]

    def work(part):
        out: dict[str, list] = {n: [np.zeros(0, np.int64)] for n in ["doc_id", *names]}
        for doc_id, text in zip(part.column("doc_id").to_pylist(), raw_texts(part)):
            for runs in runs_of(symbols(text), window, seed):
                chosen = np.arange(len(runs.start)) if shared is None else choose(runs, doc_id, shared.value)
                found = columns(runs, chosen)
                out["doc_id"].append(np.full(len(found[names[0]]), doc_id))
                for n in names:
                    out[n].append(found[n].view(np.int64))
        return {n: np.concatenate(v) for n, v in out.items()}

    return map_slices(docs.where(F.col("doc_id").isNotNull()), work, f"doc_id long, {schema}")


class Repeats(NamedTuple):
    """``spans`` (``doc_id``, ``start``, ``count``) of repeated windows, and bits for the runs left to look at."""

    spans: DataFrame
    edges: np.ndarray


def by_seed(runs: Runs, doc_id: int, table: np.ndarray) -> np.ndarray:
    """Runs whose seed is marked."""
    return np.flatnonzero(is_marked(table, runs.seed))


def at_edge(runs: Runs, doc_id: int, table: np.ndarray) -> np.ndarray:
    """Runs that share a seed with different ones, in the first document that holds them."""
    return np.flatnonzero(is_marked(table, runs.whole ^ np.uint64(doc_id % (1 << 64))))


def repeated_runs(docs: DataFrame, symbols: Symbols, window: int, seed: int, repeated: Column, gone: Column) -> Repeats:
    """Runs that occur elsewhere as a whole.

    ``repeated`` tells from ``n``, ``first`` and ``last`` (the number of
    occurrences, and the smallest and largest ``doc_id``) whether anything can repeat; ``gone`` from
    ``n``, ``first`` and ``doc_id`` whether an occurrence is to be reported.
    """
    ends = (F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    seeds = map_runs(docs, symbols, window, seed, lambda r, _: {"seed": r.seed}, "seed long")
    table = marked(seeds.groupBy("seed").agg(*ends).where(repeated), "seed")
    marked_runs = map_runs(
        docs, symbols, window, seed,
        lambda r, i: {"seed": r.seed[i], "whole": r.whole[i], "start": r.start[i], "count": r.count[i]},
        "seed long, whole long, start long, count long", by_seed, table,
    )
    with stored_for_now(marked_runs, "runs") as runs, stored_for_now(runs.groupBy("seed", "whole").agg(*ends), "run-kinds") as kinds:
        spans = runs.join(kinds.where(repeated), ["seed", "whole"]).where(gone).select("doc_id", "start", "count")
        spans = stored(spans, "repeated-runs")
        # Further copies of a run are settled by now.  So its first document stands for all when windows are compared.
        several = kinds.groupBy("seed").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
        with stored_for_now(several, "mixed-seeds") as several:
            edges = kinds.join(several, "seed").select(F.col("whole").bitwiseXOR(F.col("first")).alias("key"))
            return Repeats(spans, marked(edges, "key"))


def covered(sizes: list[int], spans: pa.ListArray, window: int) -> Iterator[np.ndarray | None]:
    """For each text, which of its places lie in a window that starts in its ``spans``; None if it has none."""
    ends = np.cumsum(np.nan_to_num(pc.list_value_length(spans).to_numpy(zero_copy_only=False)).astype(np.int64))
    flat = spans.flatten()
    first = flat.field("start").to_numpy()
    behind = first + flat.field("count").to_numpy() - 1 + window
    for n, a, b in zip(sizes, np.append(0, ends[:-1]), ends):
        if a == b:
            yield None
            continue
        opened = np.bincount(np.minimum(first[a:b], n), minlength=n + 1)
        yield np.cumsum(opened - np.bincount(np.minimum(behind[a:b], n), minlength=n + 1))[:-1] > 0


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document with the list of its spans; null where it has none."""
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    return docs.join(lists, "doc_id", "left")
