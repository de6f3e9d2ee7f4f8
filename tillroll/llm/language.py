"""Language identification by compression.

Each language has a dictionary of raw sample text.  A text is compressed with
every dictionary, and the language whose dictionary makes it smallest wins.
"""

from __future__ import annotations

import re

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.sizing import broadcast_if_small
from tillroll.llm.batches import map_slices, texts

SAMPLES = 400
SAMPLE_CHARS = 1_000
CHUNK = 8_192
NARROW = 0.01
LEVEL = 3
_OTHER = re.compile(r"[\W\d_]+")


def letters_only(text: str) -> bytes:
    """Lower-case words with single spaces between them; empty if there is no letter."""
    text = _OTHER.sub(" ", text.lower())
    return text.encode() if any(map(str.isalpha, text)) else b""


def learn_languages(labelled: DataFrame, *, samples: int = SAMPLES, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary of raw text for each ``lang``, from at most ``samples`` pieces of ``chars`` characters.

    All texts are cut into such pieces from end to end, and those with the smallest hashes are taken.  So each part of a
    text may be learned from, and the choice is repeatable.  Rows with a null language or text are
    ignored; repeated rows give repeated pieces.
    """
    pieces = F.ceil(F.length("text") / chars).cast("int")
    known = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", "doc_id", "text", pieces.alias("pieces"))
    # Only hashes below a bound are sent on, which leaves about twice the pieces needed, however many tasks there are.
    share = F.least(F.lit(1.0), 2.0 * samples / F.sum("pieces"))
    shares = known.groupBy("lang").agg(share.alias("share"))
    h = F.xxhash64("doc_id", "at")
    order = Window.partitionBy("lang").orderBy("h", "doc_id", "at", "text")
    rows = (
        known.join(broadcast_if_small(shares), "lang")
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumn("h", h).where(F.col("h") / 2.0**64 + 0.5 <= F.col("share"))
        .select("lang", "doc_id", "at", "h", F.substr("text", F.col("at") * chars + 1, F.lit(chars)).alias("text"))
        .withColumn("n", F.row_number().over(order)).where(F.col("n") <= samples)
        .orderBy("lang", "n").collect()
    )
    found: dict[str, list[bytes]] = {}
    for r in rows:
        found.setdefault(r["lang"], []).append(letters_only(r["text"]))
    return {lang: b" ".join(texts) for lang, texts in found.items() if any(texts)}


def predict_languages(docs: DataFrame, dictionaries: dict[str, bytes], *, narrow: float = NARROW) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` for every text, read in full.

    ``score`` is 0.5 where the best size is smaller than the next by the share
    ``narrow``, and nears 1 as the margin grows; narrower margins are not
    ``accepted``.  A text that is null or has no letter is ``und`` with score 0.
    """

    def work(part):
        makers = {
            lang: zstandard.ZstdCompressor(
                level=LEVEL, write_content_size=False,
                dict_data=zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            )
            for lang, raw in dictionaries.items()
        }
        best, scores = [], []
        for text in map(letters_only, texts(part)):
            chunks = [text[at : at + CHUNK] for at in range(0, len(text), CHUNK)]
            sizes = sorted((sum(len(m.compress(c)) for c in chunks), lang) for lang, m in makers.items())
            if not chunks or not sizes:
                best.append("und")
                scores.append(0.0)
                continue
            margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            best.append(sizes[0][1])
            scores.append(margin / (margin + narrow) if margin else 0.0)
        return {"doc_id": part.column("doc_id"), "lang_pred": best, "score": scores, "accepted": [s >= 0.5 for s in scores]}

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), work,
                      "doc_id long, lang_pred string, score double, accepted boolean")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dictionaries = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, dictionaries).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted"
    )
