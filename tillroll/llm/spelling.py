"""Grouping spelling variants by permuterm rotations.

Each word gets an end mark, and all its rotations are sorted.  A rotation that leaves out its last
letter stands for the word with any letter there, so words that differ in one replaced
letter meet in one range of the sorted list.  The whole rotations of a word one
letter shorter fall in the same range, which gives the inserted and deleted letters.

A range holds at most one word for each letter of the alphabet.  Each word reports how many others it
meets and the most frequent one, so pairs are never listed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log, log2

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.graph import stored
from tillroll.llm.batches import slices, texts

LETTERS = "A-Za-zÀ-ÿ"
WORD = re.compile(f"[{LETTERS}]+")
END = "$"
MOST_COUNTED = 300_000
PIECE = 1_000_000
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
_GAP = re.compile(f"[^{LETTERS}]")


def lower(word: str) -> str:
    """The word with A-Z in lower case; accented letters stay as they are."""
    return word.lower() if word.isascii() else word.translate(_LOWER)


def pieces_of(text: str) -> Iterator[str]:
    """The text in pieces of about ``PIECE`` characters, never cut inside a word."""
    at = 0
    while len(text) - at > PIECE:
        gap = _GAP.search(text, at + PIECE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def count_words(docs: DataFrame, *, min_chars: int, min_count: int) -> DataFrame:
    """``word`` and ``n`` for the words of all texts that are long and frequent enough."""

    def work(batches):
        found: Counter[str] = Counter()

        def flush():
            total: Counter[str] = Counter()
            for word, n in found.items():
                if len(word) >= min_chars:
                    total[lower(word)] += n
            found.clear()
            return pa.record_batch({"word": pa.array(list(total), pa.string()), "n": pa.array(list(total.values()), pa.int64())})

        for part in slices(batches):
            for text in texts(part):
                for piece in pieces_of(text):
                    found.update(WORD.findall(piece))
            if len(found) > MOST_COUNTED:
                yield flush()
        yield flush()

    return docs.select("text").mapInArrow(work, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``n`` and ``word`` of the most frequent near word) for words that have one.

    Two words are near if one letter inserted, deleted or replaced makes them equal.  Of equally frequent
    words, the first in the order of code points is the best.
    """
    length = F.length("word")
    rotation = lambda i, end: F.concat(F.substr("word", i + 1), F.lit(END), F.substr("word", F.lit(1), end))
    ranges = F.concat(
        F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(rotation(i, i).alias("range"), F.lit("").alias("skipped"))),
        F.transform(F.sequence(F.lit(1), length), lambda i: F.struct(
            rotation(i, i - 1).alias("range"), F.substr("word", i, F.lit(1)).alias("skipped"))),
    )
    rows = words.select("word", "n", F.explode(ranges).alias("r")).select("word", "n", "r.*")
    skips = F.col("skipped") != ""
    # In "hello", either l can go to give "helo"; only the first of a run of equal letters counts.
    once = skips & (F.col("skipped") != F.substr("range", F.length("range")))
    whole = Window.partitionBy("range").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = lambda flag: F.sum(flag.cast("int")).over(whole)
    me = F.struct("n", "word")
    first, second = F.first(me).over(whole), F.nth_value(me, 2).over(whole)
    met = rows.select(
        "word",
        F.when(skips, total(skips) - 1 + F.when(once, total(~skips)).otherwise(0)).otherwise(total(once)).alias("n_near"),
        F.when(first["word"] == F.col("word"), second).otherwise(first).alias("best"),
    ).where(F.col("best").isNotNull())
    order = F.struct((-F.col("best.n")).alias("least"), F.col("best.word").alias("word"))
    return met.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(order).alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.least")).alias("n"), F.col("best.word").alias("word")).alias("best")
    )


def spelling_variants(docs: DataFrame, *, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Each frequent word with the form that it is a variant of.

    Returns ``word``, ``n`` (its occurrences), ``n_near`` (how many words are one letter away), ``form``
    and ``form_n`` (the most frequent of them, if it occurs ``ratio`` times as often), and
    ``root``, where the forms of forms end; a word without a form is its own root.

    Words are runs of Latin letters in ``text``, with A-Z in lower case; they count if they have ``min_chars``
    letters and occur ``min_count`` times.  Null and empty texts have no words; repeated rows count again.
    """
    words = stored(count_words(docs, min_chars=min_chars, min_count=min_count), "words")
    near = stored(near_words(words), "near-words")
    chosen = F.col("best.n") >= ratio * F.col("n")
    found = stored(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(chosen, F.col("best.word")).alias("form"), F.when(chosen, F.col("best.n")).alias("form_n"),
        ),
        "word-forms",
    )
    # Each form is ``ratio`` times as frequent as its variant, which bounds the chains; every round doubles the step.
    roots = stored(found.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    most = found.agg(F.max("form_n")).first()[0]
    longest = 1 + int(log(max(1, most / min_count), ratio) + 1e-9) if most else 0
    for _ in range(ceil(log2(longest)) if longest > 1 else 0):
        up = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(up, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
