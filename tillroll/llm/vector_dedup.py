"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again near the median of a random
projection.  Vectors close to a split go to both sides, so near ones seldom part,
and many trees make a miss in all of them very unlikely.  A split that would cut
through a group of near vectors moves aside, and a node that is mainly one such
group stays whole.  Vectors that share a leaf are compared exactly, in double
precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.graph import connected_components, stored

TREES = 12
LEAF = 512
SPILL = 0.05
SAMPLE = 50_000
LEAST_SAMPLED = 16
#: Where a node may be split, as shares of its vectors, best first.
CUTS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.1, 0.9)
#: A split may part this share of a node's links.
PARTED = 0.05
#: A node stays whole if every split parts more and this share of its pairs are links: ten comparisons a link at most.
CROWDED = 0.1
PROBED = 256


def split_of(rows: np.ndarray, direction: np.ndarray, least: float) -> tuple[np.ndarray, float, float]:
    """Direction, and the lower and upper edge of the band that goes both ways; a node left whole goes left."""
    if not len(rows):
        return direction, 0.0, 0.0
    at = rows @ direction
    bands = np.quantile(at, [[c - SPILL for c in CUTS], [c + SPILL for c in CUTS]]).T
    some = rows[:PROBED]
    linked = np.triu(some @ some.T >= least, 1)
    i, j = np.nonzero(linked)
    parted = [np.mean(((at[i] > high) & (at[j] < low)) | ((at[j] > high) & (at[i] < low))) if len(i) else 0.0 for low, high in bands]
    best = next((k for k, share in enumerate(parted) if share <= PARTED), None)
    if best is None and len(i) >= CROWDED * len(some) * (len(some) - 1) / 2:
        return np.zeros_like(direction), np.inf, 0.0
    return direction, *bands[int(np.argmin(parted)) if best is None else best]


def grow_tree(sample: np.ndarray, depth: int, seed: int, least: float) -> list[list[tuple[np.ndarray, float, float]]]:
    """The split of each node, level by level; ``sample`` is in random order."""
    rng = np.random.default_rng(seed)
    nodes, levels = [sample], []
    for _ in range(depth):
        level, below = [], []
        for rows in nodes:
            direction, low, high = split_of(rows, rng.normal(size=sample.shape[1]), least)
            level.append((direction, low, high))
            at = rows @ direction
            below += [rows[at <= high], rows[at >= low]]
        levels.append(level)
        nodes = below
    return levels


def leaves_of(vectors: np.ndarray, levels: list) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf that a row falls in."""
    row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    for level in levels:
        directions = np.stack([d for d, _, _ in level])
        low, high = (np.array([x[k] for x in level]) for k in (1, 2))
        at = np.einsum("ij,ij->i", vectors[row], directions[node])
        left, right = at <= high[node], at >= low[node]
        row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
    return row, node


def rows_by_leaf(leaves: pd.Series) -> dict[int, np.ndarray]:
    """The positions in ``leaves``, a list for each row, that name each leaf."""
    flat, row = np.concatenate(leaves.tolist()), np.repeat(np.arange(len(leaves)), leaves.map(len))
    order = np.argsort(flat, kind="stable")
    names, start = np.unique(flat[order], return_index=True)
    return dict(zip(names.tolist(), np.split(row[order], start[1:])))


def spanning_roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of ``linked``, a row that it is connected with; -1 if it has no link."""
    row, column = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    for root in np.flatnonzero(linked.any(1)):
        fresh = np.array([root] if row[root] < 0 else [], np.int64)
        row[fresh] = root
        while len(fresh):
            met = np.flatnonzero(linked[fresh].any(0) & (column < 0))
            column[met] = root
            fresh = np.flatnonzero(linked[:, met].any(1) & (row < 0))
            row[fresh] = root
    return row, column


def compare_blocks(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """``node``, ``root`` and ``others`` for the links between two blocks of a leaf, or within one.

    A link whose ends also share an earlier leaf is left to that leaf, so that each counts once.
    """
    x, y = frame["x"].iat[0], frame["y"].iat[0]
    one, two = frame[frame["own"] == x], frame[frame["own"] == y]
    if not len(one) or not len(two):
        return pd.DataFrame({"node": [], "root": [], "others": []}, dtype="int64")
    linked = np.stack(one["v"]) @ np.stack(two["v"]).T >= least
    if x == y:
        linked = np.triu(linked, 1)
    i, j = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    if not len(i):
        return pd.DataFrame({"node": [], "root": [], "others": []}, dtype="int64")
    one, two, linked = one.iloc[i], two.iloc[j], linked[np.ix_(i, j)]
    left, right = rows_by_leaf(one["earlier"]), rows_by_leaf(two["earlier"])
    for leaf in left.keys() & right.keys():
        linked[np.ix_(left[leaf], right[leaf])] = False
    row, column = spanning_roots(linked)
    node = one["node"].to_numpy()
    found = pd.DataFrame({
        "node": np.concatenate([node, two["node"].to_numpy()]),
        "root": node[np.concatenate([row, column])],
        "others": np.concatenate([linked @ two["n"].to_numpy(), one["n"].to_numpy() @ linked]),
    })
    return found[np.concatenate([row, column]) >= 0]


def vector_links(values: DataFrame, least: float, *, trees: int = TREES, leaf: int = LEAF) -> DataFrame:
    """Links between unit vectors ``v`` of ``node`` whose cosine is ``least`` or more, summed up by blocks.

    Each row has a ``node``, a ``root`` that it is connected with, and ``others``, the sum of ``n`` over
    nodes that it links with.  A node's ``others`` add up to all its links, and the
    pairs of ``node`` and ``root`` connect what the links connect.  So a group of near vectors gives
    rows for its members and not for its pairs.

    The trees are fitted on at most ``SAMPLE`` vectors; every vector is placed.  A
    leaf with more than ``2 * leaf`` vectors is compared in blocks, each pair of blocks on its own, so no
    task holds more than two blocks at a time.
    """
    n = values.count()
    # With few vectors the sample is whole; else the smallest hashes are as good as random.  Tasks only send hashes
    # below a bound that leaves about twice the sample, so what they send doesn't grow with their number.
    h, few = F.xxhash64("node"), min(1.0, 2 * SAMPLE / max(1, n))
    sample = values.where(h / 2.0**64 + 0.5 <= few).orderBy(h, "node").limit(SAMPLE)
    rows = sample.select("v").toArrow().column("v").to_numpy() if n else []
    if not len(rows):
        return values.select("node", F.col("node").alias("root"), F.col("n").alias("others")).limit(0)
    sample = np.stack(rows)
    depth = max(0, int(np.ceil(np.log2(min(n / leaf, len(sample) / LEAST_SAMPLED)))))
    forest = values.sparkSession.sparkContext.broadcast([grow_tree(sample, depth, t, least) for t in range(trees)])

    def place(frames):
        for frame in frames:
            if not len(frame):
                continue
            vectors = np.stack(frame["v"])
            placed = [leaves_of(vectors, levels) for levels in forest.value]
            row = np.concatenate([r for r, _ in placed])
            name = np.concatenate([(tree << depth) + at for tree, (_, at) in enumerate(placed)])
            ends = np.cumsum(np.bincount(row, minlength=len(frame)))[:-1]
            yield frame.assign(leaves=np.split(name[np.argsort(row, kind="stable")], ends))

    placed = stored(
        values.select("node", "n", "v").mapInPandas(place, "node long, n long, v array<double>, leaves array<long>"), "leaves"
    )
    sizes = placed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(
        F.ceil(F.count(F.lit(1)) / (2 * leaf)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.struct(F.least(k, F.col("own")).alias("x"), F.greatest(k, F.col("own")).alias("y")),
    )
    # The sample's size bounds the number of leaves, so their sizes fit every task.
    cells = (
        placed.withColumn("leaf", F.explode("leaves")).join(F.broadcast(stored(sizes, "leaf-sizes")), "leaf")
        .withColumn("own", own).withColumn("earlier", F.filter("leaves", lambda x: x < F.col("leaf")))
        .withColumn("cell", F.explode(pairs)).select("leaf", "cell.x", "cell.y", "own", "node", "n", "v", "earlier")
    )
    return cells.groupBy("leaf", "x", "y").applyInPandas(
        lambda frame: compare_blocks(frame, least), "node long, root long, others long"
    )


def vector_groups(vectors: DataFrame, *, least: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    Equal vectors are compared once and counted as often as they occur.  A
    vector that is null, empty, all zeros or has a null, infinite or NaN part links with
    nothing.  A shorter vector is read as if it ended in zeros.  Rows without
    ``vec_id`` get a null component and link with nothing.
    """
    number = F.col("embedding").cast("array<double>")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sound = F.col("vec_id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), number.alias("v"))
    unit = (
        rows.where(sound).withColumn("length", length).where("length > 0 and length < double('infinity')")
        .select("vec_id", "v", F.transform("v", lambda x: x / F.col("length")).alias("unit"))
    )
    same = unit.groupBy("v").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("n"), F.first("unit").alias("unit"))
    classes = stored(same, "vectors")
    width = classes.agg(F.max(F.size("unit"))).first()[0] or 0
    padded = F.slice(F.concat("unit", F.array_repeat(F.lit(0.0), width)), 1, max(1, width))
    links = stored(vector_links(classes.select("node", "n", padded.alias("v")), least), "vector-links")
    degrees = links.groupBy("node").agg(F.sum("others").alias("others"))
    edges = links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    found = stored(
        classes.join(degrees, "node", "left").join(connected_components(edges), "node", "left").select(
            "v", (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        "vector-groups",
    )
    component = F.coalesce("component_id", "vec_id")
    linked = F.col("vec_id").isNotNull()
    return rows.join(found, "v", "left").select(
        "vec_id", F.when(linked, F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(linked, component).alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def vector_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vector: how many others it links with, its group, and whether it stays."""
    return vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
