"""Compressing vectors to one byte per part, with codebooks searched through a GNAT.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry
in the codebook of its position.  The entries of a codebook stand in a geometric near-neighbour access
tree: every node has some split points, and each other entry belongs to the nearest
of them.  A node stores how near and how far each child's entries lie from every split point.
One distance from a part to a split point can so rule out whole children.

Components are integers, so all distances are exact, and of equally near entries the first wins.
Bounds on distances are rounded outwards, so no entry is ruled out that might be as near.
"""

from __future__ import annotations

from hashlib import sha256
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.functions.sizing import broadcast_if_small
from tillroll.llm.batches import map_slices

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
SPLITS = 12
LEAF = 16


class Node(NamedTuple):
    """``points`` are entries; ``near`` and ``far`` bound the distance from point i (row) to the entries of child j."""

    points: np.ndarray
    near: np.ndarray
    far: np.ndarray
    children: list


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer arrays, exact below 2 ** 53."""
    x, y = a.astype(np.float64), b.astype(np.float64)
    return ((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)).astype(np.int64)


def spread_points(rows: np.ndarray, count: int) -> list[int]:
    """Rows that lie far from each other, starting with the first."""
    chosen = [0]
    least = squares(rows, rows[:1])[:, 0]
    while len(chosen) < count and least.max() > 0:
        chosen.append(int(least.argmax()))
        least = np.minimum(least, squares(rows, rows[chosen[-1:]])[:, 0])
    return chosen


def build_tree(entries: np.ndarray, numbers: np.ndarray | None = None) -> Node:
    """The tree over ``entries``, or over those in ``numbers``."""
    numbers = np.arange(len(entries)) if numbers is None else numbers
    if len(numbers) <= LEAF:
        return Node(numbers, np.zeros((0, 0)), np.zeros((0, 0)), [])
    rows = entries[numbers]
    chosen = spread_points(rows, SPLITS)
    if len(chosen) < 2:  # all entries are equal
        return Node(numbers, np.zeros((0, 0)), np.zeros((0, 0)), [])
    apart = squares(rows[chosen], rows)
    child = apart.argmin(0)
    child[chosen] = -1
    held = [np.flatnonzero(child == j) for j in range(len(chosen))]
    held = [h for h in held if len(h)]
    # Roots are rounded outwards by one step, so the bounds hold for the true distances.
    near = np.array([[np.nextafter(np.sqrt(apart[i, h].min()), -np.inf) for h in held] for i in range(len(chosen))])
    far = np.array([[np.nextafter(np.sqrt(apart[i, h].max()), np.inf) for h in held] for i in range(len(chosen))])
    return Node(numbers[chosen], near, far, [build_tree(entries, numbers[h]) for h in held])


def nearest(rows: np.ndarray, entries: np.ndarray, tree: Node) -> tuple[np.ndarray, np.ndarray]:
    """(number of the nearest entry, squared distance) for each row; the lowest number wins a tie."""
    best = np.full(len(rows), np.iinfo(np.int64).max)  # squared distance, then entry number, as one integer

    def visit(node: Node, at: np.ndarray) -> None:
        apart = squares(rows[at], entries[node.points])
        best[at] = np.minimum(best[at], (apart * len(entries) + node.points).min(1))
        if not node.children:
            return
        root = np.sqrt(apart)
        low, high = np.nextafter(root, -np.inf), np.nextafter(root, np.inf)
        for j, child in enumerate(node.children):
            reach = np.nextafter(np.sqrt(best[at] // len(entries)), np.inf)[:, None]
            gap = np.maximum(low - node.far[:, j], node.near[:, j] - high)
            # A child is left out only if all of it is farther than the best so far, by more than any rounding.
            maybe = (gap <= reach + 1e-9 * (1 + high)).all(1)
            if maybe.any():
                visit(child, at[maybe])

    if len(rows):
        visit(tree, np.arange(len(rows)))
    return best % len(entries), best // len(entries)


def largest_component(width: int, entries: int) -> int:
    """Integer components up to this keep all distances over ``width`` components exact."""
    return isqrt(min(2**53, 2**62 // max(1, entries)) // (8 * max(1, width)))


def _integers(vectors: DataFrame, parts: int, entries: int) -> tuple[DataFrame, int]:
    """Sound vectors as ``vec_id``, ``label`` and whole numbers ``v``; and the width of a part."""
    number = F.col("embedding").cast("array<double>")
    sound = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int")
    rows = vectors.select(F.col("vec_id").cast("long"), label.alias("label"), number.alias("v")).where(sound)
    longest = rows.agg(F.max(F.size("v"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    most = largest_component(width, entries)
    whole = F.transform("v", lambda x: F.floor(x * SCALE).cast("long"))
    padded = F.slice(F.concat(whole, F.array_repeat(F.lit(0).cast("long"), width * parts)), 1, width * parts)
    fits = F.forall("v", lambda x: F.abs(x) < most / SCALE)
    return stored(rows.where(fits).select("vec_id", "label", padded.alias("v")), "whole-vectors"), width


def _matrix(part: pa.RecordBatch, width: int) -> np.ndarray:
    """The batch's vectors, as rows of one array."""
    return part.column("v").flatten().to_numpy().reshape(part.num_rows, width)


def learn_codebooks(whole: DataFrame, width: int, *, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as an array of (part, entry, component), refined from the vectors with the smallest ids."""
    first = whole.where(F.col("vec_id").isNotNull()).orderBy("vec_id", "v").limit(entries).toArrow()
    books = np.array(first.column("v").to_pylist(), np.int64).reshape(first.num_rows, parts, width).transpose(1, 0, 2)
    if not first.num_rows:
        return books
    spark = whole.sparkSession
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast([(book, build_tree(book)) for book in books])

        def add_up(batches):
            totals = np.zeros((parts, len(shared.value[0][0]), width + 1), np.int64)
            for batch in batches:
                rows = _matrix(batch, parts * width)
                for p, (book, tree) in enumerate(shared.value):
                    piece = rows[:, p * width : (p + 1) * width]
                    code, _ = nearest(piece, book, tree)
                    np.add.at(totals[p], code, np.column_stack([piece, np.ones(len(piece), np.int64)]))
            p, e = np.nonzero(totals[:, :, -1])
            yield pa.record_batch({"part": pa.array(p, pa.int32()), "entry": pa.array(e, pa.int32()),
                                   "sums": pa.array(list(totals[p, e]), pa.list_(pa.int64()))})

        sums = [F.sum(F.col("sums")[k]).alias(f"s{k}") for k in range(width + 1)]
        found = whole.select("v").mapInArrow(add_up, "part int, entry int, sums array<long>").groupBy("part", "entry").agg(*sums)
        books = books.copy()
        for r in found.toArrow().to_pylist():
            books[r["part"], r["entry"]] = [r[f"s{k}"] // r[f"s{width}"] for k in range(width)]
        shared.unpersist()
    return books


def encode_vectors(whole: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (an entry number for each part) and ``error``, the squared distance to the entries."""
    parts, _, width = books.shape
    shared = whole.sparkSession.sparkContext.broadcast([(book, build_tree(book)) for book in books])

    def work(part):
        rows = _matrix(part, parts * width)
        found = [nearest(rows[:, p * width : (p + 1) * width], *shared.value[p]) for p in range(parts)]
        return {"vec_id": part.column("vec_id"), "label": part.column("label"),
                "code": list(np.column_stack([c for c, _ in found]).astype(np.int32)), "error": sum(d for _, d in found)}

    label = whole.schema["label"].dataType.simpleString()
    return map_slices(whole, work, f"vec_id long, label {label}, code array<int>, error long")


def compress_vectors(vectors: DataFrame, *, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The codes of all sound ``embedding`` rows (see ``encode_vectors``), and the codebooks.

    Each component is scaled by ``SCALE`` and rounded down.  Vectors that are null or hold a null, infinite or
    NaN part are dropped, and so are those with a component so large that distances would not be exact
    (above 8,000 at 16 components a part).  A shorter vector is read as if it ended in zeros.  Rows without
    ``vec_id`` are encoded but start no entry; repeated rows count as often as they come.  With fewer vectors than
    ``entries``, the codebooks are shorter.
    """
    whole, width = _integers(vectors, parts, entries)
    books = learn_codebooks(whole, width, parts=parts, entries=entries, rounds=rounds)
    if not books.shape[1]:  # no row has an id, so there is nothing to start from
        whole, books = whole.limit(0), np.zeros((parts, 1, width), np.int64)
    return encode_vectors(whole, books), books


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: its code in hexadecimal, its error, the error of all vectors with its label, a digest of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    codes = stored(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    text = F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(broadcast_if_small(totals), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
