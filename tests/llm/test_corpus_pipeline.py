"""The corpus pipeline on small tables that hold odd rows and columns of any name."""

import random

import pytest

from corpus_pipeline import STAGES, run

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, gone string, n_lines int, n_dropped int, spans int"
NOTE = "This line stands in several documents."


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "cat", "sat", "on", "a", "mat", "and", "then", "slept", "for", "hours"]) + str(rng.randint(0, 99)) for _ in range(words))


@pytest.fixture()
def folder(spark, scratch_dir):
    quote = prose(50, 30)
    texts = {1: prose(1) + "\n" + NOTE, 2: prose(2) + "\n" + NOTE, 3: prose(1) + "\n" + NOTE, 4: prose(4) + " " + quote + " " + prose(5),
             5: None, 6: "", 7: "%$ 12 ## |" * 40, 8: prose(8, 9_000), None: prose(9)}
    rows = [(i, t, "en", "s", None if t is None else len(t), "x", 7, 8, 9) for i, t in texts.items()]
    spark.createDataFrame(rows + rows[1:2], COLUMNS).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i != 7), 0) for i in (1, 2, 3, 4, 7, 8)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, quote)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_stages_after_the_classifier(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(STAGES)
    lines = stages["line_dedup"](spark, docs, folder)
    assert lines.columns == docs.columns
    found = {r.doc_id: r for r in lines.collect()}
    assert NOTE in found[1].text and NOTE not in found[2].text and found[2].n_chars == len(found[2].text)
    assert (found[2].gone, found[2].n_lines, found[2].n_dropped, found[2].spans) == ("x", 7, 8, 9)
    near = {r.doc_id for r in stages["near_dedup"](spark, docs, folder).collect()}
    assert 1 in near and 3 not in near and {2, 4, 5, 7, 8, None} <= near and 6 not in near
    clean = {r.doc_id for r in stages["decontamination"](spark, docs, folder).collect()}
    assert clean == {1, 2, 3, 5, 6, 7, 8, None}


def test_whole_run_and_empty_table(spark, folder, scratch_dir):
    assert {"doc_id", "ids"} <= set(run(spark, folder).columns)
    empty = f"{scratch_dir}/empty"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert run(spark, empty).count() == 0
