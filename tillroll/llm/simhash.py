"""Near-duplicate documents by SimHash, with pigeonring filtering.

Two fingerprints within ``d`` bits, cut into ``d + 2`` segments on a ring, must
have a segment from which on every chain of consecutive segments keeps its
summed difference within its share of the budget: a chain of ``l`` segments
differs in at most ``l * d / (d + 2)`` bits.  At least two segments are equal
throughout, so fingerprints meet on pairs of equal segments; the chain
test prunes these candidates, and the full bit distance decides.

Only different fingerprints are compared, so exact copies cost nothing.  Where
very many fingerprints share a pair of segments, they aren't compared with each other:
each one lists itself with up to ``d / 2`` bits flipped, and two of them
list a common value exactly if they are within ``d`` bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.graph import connected_components, stored
from tillroll.llm.batches import map_slices, raw_texts

BITS = 64
MAX_BUCKET = 64
_CHUNK = 65_536


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as an unsigned number; 0 without words."""
    words = text.lower().split()  # of bytes: lowers A-Z and splits at ASCII blanks only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, _CHUNK):
        part = words[at : at + _CHUNK + shingle_words - 1]
        rows = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [part]
        h = np.array([xxhash.xxh64_intdigest(b" ".join(r), 42) for r in rows], "<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long."""

    def work(part):
        found = np.array([fingerprint(t, shingle_words) for t in raw_texts(part)], np.uint64)
        return {"doc_id": part.column("doc_id"), "fp": found.view(np.int64)}

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, fp long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each of the ``max_bits + 2`` segments."""
    edges = [BITS * k // (max_bits + 2) for k in range(max_bits + 3)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _cut(value: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(F.lit((1 << width) - 1).cast("long"))


def chain_test(differing: Column, max_bits: int) -> Column:
    """True if some chain of segments stays within its proportional budget at every length."""
    m = max_bits + 2
    d = [F.bit_count(_cut(differing, *s)) for s in _segments(max_bits)]
    passed = F.lit(False)
    for start in range(m):
        chain, so_far = F.lit(True), F.lit(0)
        for length in range(1, m + 1):
            so_far = so_far + d[(start + length - 1) % m]
            chain = chain & (so_far <= length * max_bits // m)
        passed = passed | chain
    return passed


def fingerprint_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all ``node`` whose ``fp`` are within ``max_bits`` bits.

    ``values`` is a stored table with one row per fingerprint.  In crowded
    buckets the edges lead through one of the nodes, not between all pairs.
    """
    segments = _segments(max_bits)
    keys = F.array(*(
        F.struct(F.lit(k).alias("pair"), _cut(F.col("fp"), *segments[i]).alias("x"), _cut(F.col("fp"), *segments[j]).alias("y"))
        for k, (i, j) in enumerate(combinations(range(len(segments)), 2))
    ))
    keyed = values.select("node", "fp", F.explode(keys).alias("key")).select("node", "fp", "key.*")
    on = ["pair", "x", "y"]
    shared = stored(keyed.groupBy(*on).agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    few = keyed.join(shared.where(F.col("n") <= MAX_BUCKET), on)
    differing = F.col("l.fp").bitwiseXOR(F.col("r.fp"))
    near = (
        few.alias("l").join(few.alias("r"), on).where(F.col("l.node") < F.col("r.node"))
        .where(chain_test(differing, max_bits)).where(F.bit_count(differing) <= max_bits)
        .select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))
    )
    crowded = keyed.join(shared.where(F.col("n") > MAX_BUCKET), on).select("node", "fp").distinct()
    flips = [sum(1 << b for b in c) for k in range(max_bits // 2 + 1) for c in combinations(range(BITS), k)]
    flips = [f - (1 << BITS) if f >> (BITS - 1) else f for f in flips]
    listed = crowded.select(
        "node", F.explode(F.transform(F.array(*map(F.lit, flips)), lambda f: F.col("fp").bitwiseXOR(f))).alias("value")
    )
    hubs = listed.groupBy("value").agg(F.min("node").alias("a"), F.max("node").alias("most")).where("a < most")
    through = listed.join(hubs, "value").where(F.col("node") > F.col("a")).select("a", F.col("node").alias("b"))
    return near.unionByName(through).distinct()


def simhash_groups(docs: DataFrame, *, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id``, the smallest ``doc_id`` reachable over near fingerprints.

    A null text, an empty one and one without words have fingerprint 0 and are linked like any
    other.  Rows without ``doc_id`` are returned with a null component.
    Repeated rows are returned as often as they came.  ``max_bits`` must be even.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number")
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    values = stored(found.dropna().groupBy("fp").agg(F.min("doc_id").alias("node")), "values")
    linked = connected_components(fingerprint_links(values, max_bits))
    component = F.coalesce("component", "node").alias("component_id")
    groups = stored(values.join(linked, "node", "left").select("fp", component), "groups")
    return found.join(groups, "fp", "left").select(
        "doc_id", "fp", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def simhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and its group of near duplicates."""
    groups = simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
