"""Prefix token counts against the tokenizer run on every prefix."""

import os
import random
import unicodedata
from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.token_counts import PrefixCounter, count_prefixes, fit_budget

normal = partial(unicodedata.normalize, "NFC")
FILE = lambda name="word_bpe_49k.json": os.path.join(os.environ["TOKENIZER_DIR"], name)
LONG = "thereafter" * 4_000 + "!" * 5_000 + " so " + "é" * 50


def odd_texts() -> list:
    """Texts of odd characters, made up for the test: joining marks, endings, special tokens, letters that change in lower case."""
    rng = random.Random(5)
    pieces = [*"aB.,!|;:'sİıßéʼṅ \n\t $5Ωक़<>|ſKꟐǅ", "é", "<|endoftext|>", "n't", "'re", "'ll", "</w>", "the ", "tion"]
    return [None, "", " ", "\n\n"] + ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(600)]


def test_every_prefix_has_the_count_of_its_own_encoding(spark):
    texts, library = odd_texts(), Tokenizer.from_file(FILE())
    rows = [(i if i % 9 else None, i, t) for i, t in enumerate([*texts, *texts[:5]])]
    table = spark.createDataFrame(rows, "doc_id long, steps int, text string")  # a column of its own named steps
    found = count_prefixes(table, FILE()).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    for i, _, text in rows:
        if i is None:
            continue
        text = text or ""
        counts = np.cumsum(np.frombuffer(by_id[i].steps, np.int8), dtype=int).tolist()
        ends = [k for k in range(1, len(text) + 1) if normal(text[:k]) + normal(text[k:]) == normal(text)]
        want = library.encode_batch([text[:k] for k in ends], add_special_tokens=False) if ends else []
        assert [counts[k - 1] for k in ends] == [len(e.ids) for e in want], text
        assert by_id[i].n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert by_id[i].n_bytes == len(text.encode())


def test_budget_and_long_words(spark):
    library = Tokenizer.from_file(FILE())
    counted = count_prefixes(spark.createDataFrame([(1, LONG), (2, None), (3, "one two three")], "doc_id long, text string"), FILE())
    assert {r.doc_id: r.n_tokens for r in counted.collect()} == {1: len(library.encode(LONG, add_special_tokens=False).ids), 2: 0, 3: 3}
    cut = {r.doc_id: r.n_chars for r in fit_budget(counted, 2).collect()}
    assert cut[2] == 0 and "one two three"[: cut[3]] == "one two "
    assert len(library.encode(LONG[: cut[1]], add_special_tokens=False).ids) <= 2
    assert count_prefixes(spark.createDataFrame([], "doc_id long, text string"), FILE()).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with open(FILE("byte_bpe_50k.json"), encoding="utf-8") as f, pytest.raises(ValueError):
        PrefixCounter(f.read())
