"""Document quality by a factorisation machine.

Features are hashed words, statistics of the text's structure and its stated
length.  Besides a weight, each feature has a short vector, and every pair of
features adds the product of their vectors.  The sum over all pairs
equals half of (square of the sum minus sum of the squares), so a score takes
time in proportion to the number of words.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import map_slices, raw_texts
from tillroll.llm.language import held_out

TRAIN_DOCS = 8_000
BUCKETS = 1 << 16
RANK = 8
THRESHOLD = 0.7
STATS = 12
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b".,;:?'\"-()"
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in _MARKS)


def features(text: bytes, n_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of a text, and the buckets of its different words."""
    words = text.lower().split()
    counts = Counter(words)
    size, n = max(1, len(text)), max(1, len(words))
    share = lambda chars: (len(text) - len(text.translate(None, chars))) / size
    lines = text.count(b"\n") + 1
    stats = np.array([
        share(_UPPER), share(_DIGITS), share(_MARKS), share(_SYMBOLS), np.log1p(len(words)),
        len(counts) / n, max(counts.values(), default=0) / n, np.log(size / n), np.log(n / lines),
        text.count(b"|") / n, np.log1p(max(0, n_chars or 0)), n_chars is None,
    ], np.float64)
    return stats, np.array([STATS + crc32(w) % BUCKETS for w in counts], np.int64)


class FactorisationMachine:
    """Weights, one vector of ``RANK`` numbers per feature, and the scale of the statistics."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 7):
        self.mean, self.spread, self.bias = mean, spread, 0.0
        self.weight = np.zeros(STATS + BUCKETS)
        self.vector = np.random.default_rng(seed).normal(0, 0.02, (STATS + BUCKETS, RANK))

    def rows(self, found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start of each row, feature numbers, values); words share a length of 1 in each row."""
        at = [np.concatenate([np.arange(STATS), words]) for _, words in found]
        value = [
            np.concatenate([np.clip((stats - self.mean) / self.spread, -4, 4), np.full(len(words), len(words) ** -0.5 if len(words) else 0)])
            for stats, words in found
        ]
        starts = np.concatenate([[0], np.cumsum([len(a) for a in at])[:-1]])
        return starts, np.concatenate(at), np.concatenate(value)

    def score(self, starts, at, value) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each row, and its summed vectors."""
        part = self.vector[at] * value[:, None]
        summed = np.add.reduceat(part, starts)
        pairs = 0.5 * (summed**2 - np.add.reduceat(part**2, starts)).sum(1)
        return self.bias + np.add.reduceat(self.weight[at] * value, starts) + pairs, summed

    def fit(self, found: list, labels: np.ndarray, *, steps: int = 600, batch: int = 64, rate: float = 0.05) -> None:
        """Stochastic gradient steps with per-feature step sizes (Adagrad) on the log loss."""
        order, rng = np.arange(len(found)), np.random.default_rng(11)
        seen_w, seen_v, seen_b = np.full(len(self.weight), 1e-4), np.full(self.vector.shape, 1e-4), 1e-4
        for _ in range(-(-steps * batch // len(found))):
            rng.shuffle(order)
            for k in range(0, len(order), batch):
                rows = order[k : k + batch]
                starts, at, value = self.rows([found[i] for i in rows])
                odds, summed = self.score(starts, at, value)
                error = (1 / (1 + np.exp(-odds)) - labels[rows]) / len(rows)
                lengths = np.diff(np.append(starts, len(at)))
                each = np.repeat(error, lengths) * value
                used, place = np.unique(at, return_inverse=True)
                total = lambda x: np.bincount(place, x, len(used))
                grad = total(each) + 1e-5 * self.weight[used]
                seen_w[used] += grad**2
                self.weight[used] -= rate * grad / np.sqrt(seen_w[used])
                step = each[:, None] * (np.repeat(summed, lengths, 0) - self.vector[at] * value[:, None])
                grad = np.stack([total(step[:, f]) for f in range(RANK)], 1) + 1e-5 * self.vector[used]
                seen_v[used] += grad**2
                self.vector[used] -= rate * grad / np.sqrt(seen_v[used])
                seen_b += error.sum() ** 2
                self.bias -= rate * error.sum() / np.sqrt(seen_b)


def learn_quality(docs: DataFrame, labels: DataFrame, *, most: int = TRAIN_DOCS) -> FactorisationMachine:
    """Fit on at most ``most`` labelled documents, those with the smallest hashes of ``doc_id``.

    Rows with a null label or id are ignored.  Without any labelled document, every score is 0.5.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )

    def work(part):
        found = [features(t, n) for t, n in zip(raw_texts(part), part.column("n_chars").to_pylist())]
        return {"quality": part.column("quality"), "stats": [s for s, _ in found], "words": [w for _, w in found]}

    rows = map_slices(
        _columns(docs).join(F.broadcast(chosen), "doc_id").select("quality", "text", "n_chars"),
        work, "quality int, stats array<double>, words array<long>",
    ).toArrow()
    found = list(zip(*([np.asarray(x) for x in rows.column(c).to_numpy()] for c in ("stats", "words"))))
    if not found:
        return FactorisationMachine(np.zeros(STATS), np.ones(STATS))
    # Rows arrive in any order; training on a sorted list makes the model repeatable.
    labels_of = rows.column("quality").to_numpy()
    order = sorted(range(len(found)), key=lambda i: (found[i][0].tobytes(), labels_of[i]))
    found, target = [found[i] for i in order], labels_of[order].astype(float)
    stats = np.stack([s for s, _ in found])
    model = FactorisationMachine(stats.mean(0), stats.std(0) + 1e-3)
    model.fit(found, target)
    return model


def _columns(docs: DataFrame) -> DataFrame:
    n_chars = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    return docs.select(F.col("doc_id").cast("long"), "text", n_chars.alias("n_chars"))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score``, the chance of label 1, for every whole text; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(part):
        found = [features(t, n) for t, n in zip(raw_texts(part), part.column("n_chars").to_pylist())]
        odds = shared.value.score(*shared.value.rows(found))[0] if found else np.zeros(0)
        return {"doc_id": part.column("doc_id"), "score": 1 / (1 + np.exp(-np.clip(odds, -30, 30)))}

    return map_slices(_columns(docs), work, "doc_id long, score double")


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores from a model that never sees the labels of held-out documents."""
    return score_quality(docs, learn_quality(docs, labels.where(~held_out(F.col("doc_id")))))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its quality score, and 1 where the score reaches the threshold."""
    read = lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    return quality_scores(read("documents"), read("labels")).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
