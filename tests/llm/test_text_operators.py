"""Text and vector operators against brute force, on small tables that hold odd rows."""

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillroll.functions.sizing import work_dir
from tillroll.llm.decontaminate import find_contamination
from tillroll.llm.language import learn_languages, predict_languages
from tillroll.llm.line_dedup import drop_repeated_lines
from tillroll.llm.phrase_dedup import remove_repeated_passages
from tillroll.llm.pieces import encode_pieces
from tillroll.llm.quality import quality_scores
from tillroll.llm.simhash import fingerprint, simhash_groups
from tillroll.llm.substring_dedup import remove_repeated_strings
from tillroll.llm.token_shards import WaveletMatrix, WordTokenizer, read_token_shards, write_token_shards
from tillroll.llm.vector_dedup import vector_groups

WORDS = [f"w{i}" for i in range(400)]


def words(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


PASSAGE = words(0, 120)
TEXTS = {
    1: words(1, 90) + " " + PASSAGE + "\nAll rights reserved here\n" + words(2, 40),
    2: words(3, 60) + " " + PASSAGE + "\n  all Rights reserved HERE \t\n" + words(4, 70),
    3: None, 4: "", 5: " \n\x0b ", 6: words(5, 30), 7: words(5, 30), 8: "▁▁ a  b　ü\U0001f600<s></s>",
    9: "ab" * 900, 10: words(6, 20_000), 11: PASSAGE,
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()], "doc_id long, text string, spans string").repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_pieces_equal_the_library(docs, none):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for i, r in by_id(encode_pieces(docs, model)).items():
        want = library.encode(TEXTS[i] or "") + [library.eos_id()]
        assert (list(r.ids), r.decoded, r.n_corrected) == (want, library.decode(want), 0)
    assert encode_pieces(none, model).count() == 0


def test_repeated_strings(docs, none):
    texts, seen = {i: (t or "").encode() for i, t in TEXTS.items()}, {}
    for t in texts.values():
        for k in range(len(t) - 399):
            seen[t[k : k + 400]] = seen.get(t[k : k + 400], 0) + 1
    for i, r in by_id(remove_repeated_strings(docs)).items():
        gone = np.zeros(len(texts[i]), bool)
        for k in range(len(texts[i]) - 399):
            if seen[texts[i][k : k + 400]] > 1:
                gone[k : k + 400] = True
        assert (bytes(r.kept), r.n_removed) == (bytes(b for b, g in zip(texts[i], gone) if not g), gone.sum())
    assert remove_repeated_strings(none).count() == 0


def test_repeated_passages(docs, none):
    texts, first = {i: (t or "").encode().split() for i, t in TEXTS.items()}, {}
    for i, t in texts.items():
        for k in range(len(t) - 12):
            first.setdefault(tuple(t[k : k + 13]), i)
    for i, r in by_id(remove_repeated_passages(docs)).items():
        gone = {k + j for k in range(len(texts[i]) - 12) if first[tuple(texts[i][k : k + 13])] < i for j in range(13)}
        kept = b" ".join(w for k, w in enumerate(texts[i]) if k not in gone).decode()
        assert (r.text, r.n_removed) == (kept, len(gone))
    assert remove_repeated_passages(none).count() == 0


def test_repeated_lines(docs, none):
    found = by_id(drop_repeated_lines(docs))
    assert found[1].n_dropped == 0 and found[2].n_dropped == 1 and "ights" not in found[2].text
    assert found[7].text == "" and found[6].text == TEXTS[6] and (found[3].text, found[3].n_lines) == ("", 1)
    assert found[5].text == TEXTS[5]
    assert drop_repeated_lines(none).count() == 0


def test_simhash_groups_link_all_near_fingerprints(spark, docs, none):
    prints = {i: fingerprint((t or "").encode(), 3) for i, t in TEXTS.items()}
    for i, r in by_id(simhash_groups(docs)).items():
        assert r.fp % 2**64 == prints[i]
        assert r.component_id == min(j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    assert simhash_groups(none).count() == 0


def test_crowded_fingerprints_are_all_linked(spark, monkeypatch):
    from tillroll.functions.graph import connected_components, stored
    from tillroll.llm import simhash

    monkeypatch.setattr(simhash, "MAX_BUCKET", 2)
    base = 0x0123456789ABCDEF
    values = [base, base ^ 3, base ^ 5, base ^ (1 << 40), base ^ (7 << 50), base ^ (7 << 50) ^ 1]
    table = stored(spark.createDataFrame(list(enumerate(values)), "node long, fp long"), "test")
    found = {r.node: r.component for r in connected_components(simhash.fingerprint_links(table, 2)).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 4, 5: 4}


def test_wavelet_matrix():
    ids = np.random.default_rng(2).integers(0, 50, 3_000).astype(np.uint32)
    matrix = WaveletMatrix.of(ids, 6)
    assert (matrix.ids() == ids).all() and all(matrix.access(i) == ids[i] for i in range(0, 3_000, 97))
    assert matrix.rank(7, 1_500) == (ids[:1_500] == 7).sum() and matrix.select(7, 4) == np.flatnonzero(ids == 7)[4]
    with pytest.raises(IndexError):
        matrix.select(55, 0)


def test_token_shards_round_trip(spark, docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path, library, at = work_dir(spark, "test-shards"), Tokenizer.from_file(file), 0
    write_token_shards(docs, file, path, end_id=2)
    for i, r in sorted(by_id(read_token_shards(spark, path)).items()):
        want = library.encode(TEXTS[i] or "", add_special_tokens=False).ids + [2]
        assert (r.start, list(r.ids)) == (at, want)
        at += len(want)


def test_contamination_survives_replaced_words(spark):
    item = words(7, 30).split()
    changed = [w if k % 8 else "other" for k, w in enumerate(item)]
    docs = spark.createDataFrame(
        [(1, words(8, 50) + " " + " ".join(changed) + " " + words(9, 50)), (2, words(10, 200)), (3, None), (None, " ".join(item))],
        "doc_id long, text string")
    items = spark.createDataFrame([(4, " ".join(item)), (5, None), (6, "too short")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_contamination(docs, items).collect()] == [(1, 4)]


def test_contamination_finds_every_way_to_replace_a_fifth_of_the_words(spark):
    """Quotes of 13 words from a longer text, and whole texts of 1 to 12 words."""
    items, docs, want = [], [], set()
    for size in range(1, 14):
        quote = [f"n{size}x{k}" for k in range(size)]
        items.append((size, " ".join(quote if size < 13 else ["before"] * 8 + quote + ["after"] * 8)))
        for replaced in itertools.combinations(range(size), size // 5):
            want.add((len(docs), size, size - len(replaced)))
            text = ["other" if k in replaced else w for k, w in enumerate(quote)]
            docs.append((len(docs), " ".join(["so", *text, "on"])))
    found = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == want


def test_vector_groups(spark):
    rng = np.random.default_rng(3)
    a, b = rng.normal(size=(2, 16))
    rows = [a, a, a + 0.01 * b, b, None, np.zeros(16), np.full(16, np.nan), -a]
    table = spark.createDataFrame([(i, None if v is None else v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    found = by_id(vector_groups(table), "vec_id")
    assert [found[i].n_links for i in range(8)] == [2, 2, 2, 0, 0, 0, 0, 0]
    assert [found[i].component_id for i in range(8)] == [0, 0, 0, 3, 4, 5, 6, 7]
    assert vector_groups(table.limit(0)).count() == 0


def test_large_group_of_near_vectors_is_linked_whole(spark):
    rng = np.random.default_rng(4)
    near = rng.normal(size=64) + 0.23 * rng.normal(size=(12_000, 64))
    rows = np.concatenate([near, rng.normal(size=(12_000, 64))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    want = np.concatenate([(part @ unit.T >= 0.9).sum(1) - 1 for part in np.split(unit, 24)])
    assert want[:12_000].min() > 10_000
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(rows)), "embedding": list(rows)}))
    found = vector_groups(table).orderBy("vec_id").toPandas()
    assert found["n_links"].sum() >= 0.999 * want.sum()
    assert (found["n_links"] <= want).all()
    assert (found["component_id"][:12_000] == 0).all()


def test_language_and_quality_on_held_out_documents(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet"))
    docs = read("documents")
    learned = learn_languages(docs.where("doc_id % 2 = 0"))
    test = docs.where("doc_id % 2 = 1 and lang is not null")
    hits = predict_languages(test, learned).join(test, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert hits > 0.95
    odd = spark.createDataFrame([(1, None), (2, "12 %%"), (3, "")], "doc_id long, text string")
    assert {r.lang_pred for r in predict_languages(odd, learned).collect()} == {"und"}
    labels = read("labels")
    scored = quality_scores(docs, labels).join(labels, "doc_id").where("crc32(string(doc_id)) % 4 = 2")
    right = {r.quality: r.share for r in scored.groupBy("quality").agg({"score": "avg"}).toDF("quality", "share").collect()}
    assert right[1] > 0.9 and right[0] < 0.3
    assert all(0 <= r.score <= 1 for r in quality_scores(odd, labels.limit(0)).collect())


def test_words_are_encoded_as_in_whole_texts():
    """Texts of odd characters, made up for the test: marks, letters that change in lower case, special tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    rng = random.Random(3)
    pieces = [*"aB.,!|;:'sİıßéʼń̇ \n\t $5Ωक़<>|ſKꟐǅ", "<|endoftext|>", "n't", "</w>", "the "]
    texts = [None, "", " ", "\n\n"] + ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(5000)]
    whole = tokenizer.library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode(pa.array(texts))] == [e.ids for e in whole]
