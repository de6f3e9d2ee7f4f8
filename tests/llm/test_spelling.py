"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

from tillroll.llm import spelling
from tillroll.llm.spelling import WORD, lower, pieces_of, spelling_variants


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list) -> set:
    counts = Counter(lower(w) for t in texts for w in WORD.findall(t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [x for x in counts if one_letter_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = {"hello" + "o" * k: 3_200 // 5**k for k in range(1, 5)}  # a chain of forms
    for stem in ("balloon", "Éclairs", "straße", "commit"):
        words |= {stem: 60}
        words |= {stem[:i] + c + stem[i + k :]: rng.randint(4, 70) for c in "lmé" for i in range(len(stem)) for k in (0, 1)}
    text = [w.upper() if w.isascii() and rng.random() < 0.1 else w for w, n in words.items() for _ in range(n)]
    rng.shuffle(text)
    texts = [None, "", "12 $$", *(" ".join(text[k::7]) for k in range(7))]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    found = spelling_variants(table).collect()
    want = expected(texts)
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert max(len({r.word, r.form, r.root}) for r in found if r.form) == 3
    assert spelling_variants(table.limit(0)).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 10)
    text = "some words that are longer thantenletters"
    assert "".join(pieces_of(text)) == text
    assert [w for p in pieces_of(text) for w in WORD.findall(p)] == text.split()
