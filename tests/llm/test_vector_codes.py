"""Vector codes and codebooks against plain numpy over all entries."""

import numpy as np

from tillroll.llm.vector_codes import build_tree, compress_vectors, nearest


def plain(rows: np.ndarray, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, errors and codebooks of whole-number rows that are in order of their ids."""
    n, width = len(rows), rows.shape[1] // 4
    cut = rows.reshape(n, 4, width).transpose(1, 0, 2)
    books = cut[:, :entries].copy()
    for k in range(rounds + 1):
        apart = ((cut[:, :, None] - books[:, None]) ** 2).sum(3)
        code = apart.argmin(2)
        if k < rounds:
            for p in range(4):
                for e in set(code[p].tolist()):
                    books[p, e] = cut[p][code[p] == e].sum(0) // (code[p] == e).sum()
    return code.T, apart.min(2).sum(0), books


def test_tree_finds_the_first_of_the_nearest_entries():
    rng = np.random.default_rng(1)
    entries = rng.integers(-4, 5, (256, 3))  # so small that many entries are equal or equally near
    rows = rng.integers(-6, 7, (4_000, 3))
    apart = ((rows[:, None] - entries) ** 2).sum(2)
    code, error = nearest(rows, entries, build_tree(entries))
    assert (code == apart.argmin(1)).all() and (error == apart.min(1)).all()


def test_codes_equal_plain_search(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(900, 8)).round(2)
    rows[500:520] = rows[7]
    odd = [None, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [0.0] * 7, [1e30] * 8]
    table = spark.createDataFrame(
        [(i, r.tolist(), i % 3, "x") for i, r in enumerate(rows)] + [(1_000 + i, r, None, "x") for i, r in enumerate(odd)],
        "vec_id long, embedding array<double>, label int, code string").repartition(5)
    codes, books = compress_vectors(table, entries=40, rounds=3)
    want = plain(np.floor(rows * 1024).astype(np.int64), 40, 3)
    found = sorted(codes.collect())
    assert [r.vec_id for r in found] == list(range(900))
    assert ([r.code for r in found] == want[0]).all() and ([r.error for r in found] == want[1]).all()
    assert (books == want[2]).all()


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0, -1.0]), (2, [1.0]), (None, []), (2, [1.0])], "vec_id long, embedding array<float>")
    codes, books = compress_vectors(table)
    assert codes.count() == 4 and books.shape == (4, 3, 1)
    for empty in (table.limit(0), table.where("vec_id is null")):
        assert compress_vectors(empty)[0].count() == 0
