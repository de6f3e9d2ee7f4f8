"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

Text is encoded by merging adjacent symbols.  An agenda holds every adjacent
pair that forms a vocabulary piece, ordered by score and then by position; the
best pair merges, and the pairs on its two new sides join the agenda.

Merges never cross from a word into the space before the next one, and never
join two characters that no piece has side by side.  So a text is encoded word
by word, and each worker remembers the words it has met.  Each Arrow batch's
new words are checked against the sentencepiece library.
"""

from __future__ import annotations

import re
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.batches import WordMemory, map_slices, remembered, texts

SPACE = "▁"
MEMORY = 120_000_000
_SPACED = re.compile(" +[^ ]*")


class PieceEncoder:
    """Encodes with one vocabulary; remembers words that it met lately."""

    def __init__(self, model: bytes, memory: int = MEMORY):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(lib.get_piece_size())
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in ids if not (lib.is_control(i) or lib.is_byte(i) or lib.is_unknown(i))]
        if any(lib.is_unused(i) for i in plain) or not all(map(lib.is_byte, self.byte_ids)):
            raise ValueError("only merge-type vocabularies with byte fallback and no unused pieces are supported")
        self.id_of = {lib.id_to_piece(i): i for i in plain}
        self.rank_of = {lib.id_to_piece(i): -lib.get_score(i) for i in plain}
        self.adjacent = {p[k : k + 2] for p in self.id_of for k in range(len(p) - 1)}
        if any(pair[1] == SPACE != pair[0] for pair in self.adjacent):
            raise ValueError("the vocabulary has pieces that run from a word into the next space")
        self.end_id = lib.eos_id()
        self.words = WordMemory(memory * 2 // 3)
        self.most_parts = memory // 800
        self.parts: dict[str, list[int]] = {}

    def merge(self, symbols: str) -> list[int]:
        """Ids of a string by the agenda alone."""
        piece: list[str] = list(symbols)
        n = len(piece)
        left, right = list(range(-1, n - 1)), list(range(1, n + 1))
        rank_of = self.rank_of
        agenda = [
            (rank_of[p], i, i + 1, p) for i in range(n - 1) if (p := piece[i] + piece[i + 1]) in rank_of
        ]
        heapify(agenda)
        while agenda:
            _, a, b, joined = heappop(agenda)
            if not piece[a] or right[a] != b or piece[a] + piece[b] != joined:
                continue  # one of the two has merged with another since
            piece[a], piece[b] = joined, ""
            after = right[a] = right[b]
            if after < n:
                left[after] = a
                if (p := joined + piece[after]) in rank_of:
                    heappush(agenda, (rank_of[p], a, after, p))
            before = left[a]
            if before >= 0 and (p := piece[before] + joined) in rank_of:
                heappush(agenda, (rank_of[p], before, a, p))
        out: list[int] = []
        for p in filter(None, piece):
            if p in self.id_of:
                out.append(self.id_of[p])
            else:
                out.extend(self.byte_ids[b] for b in p.encode())
        return out

    def encode_word(self, word: str) -> list[int]:
        """Ids of a word and the space before it, cut where no merge can happen."""
        word = SPACE + word.replace(" ", SPACE)
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self.adjacent), len(word)]
        out: list[int] = []
        for a, b in zip(cuts, cuts[1:]):
            part = word[a:b]
            ids = self.parts.get(part)
            if ids is None:
                ids = self.merge(part)
                if len(part) <= 20:
                    self.parts[part] = ids
            out += ids
        return out

    def encode(self, batch: list[str]) -> tuple[list[np.ndarray], list[int]]:
        """Ids of each text with the end id, and for each text the words that the library corrected."""
        split = []
        for text in batch:
            text = text.replace(SPACE, " ")
            words = text.split(" ")
            if "" in words:  # runs of spaces stay with the word after them
                words = [w[1:] for w in _SPACED.findall(" " + text)] if text else []
            split.append(words)
        if len(self.parts) > self.most_parts:
            self.parts.clear()
        odd: set[str] = set()

        def learn(new: list[str]) -> dict[str, bytes]:
            out = {}
            for word, want in zip(new, self.library.encode(new, num_threads=1)):
                ids = self.encode_word(word)
                if ids != want and word:
                    ids = want
                    odd.add(word)
                out[word] = array("i", ids).tobytes()
            return out

        listed = list(set().union(*split))
        known = dict(zip(listed, self.words.recall(listed, learn)))
        end = array("i", [self.end_id]).tobytes()
        found = [np.frombuffer(b"".join([known[w] for w in words]) + end, "<i4") for words in split]
        return found, [len(odd.intersection(words)) if odd else 0 for words in split]


def encode_pieces(docs: DataFrame, model_file: str, *, memory: int = MEMORY) -> DataFrame:
    """``doc_id``, ``ids`` (with the end id), ``decoded`` (the text that the ids give back), ``n_corrected``.

    ``n_corrected`` counts words on which the agenda and the library disagreed;
    the library's ids hold there.  A null text is read as empty and gives the end id
    alone.  Each worker remembers words in about ``memory`` bytes; less makes it slower.  Rows are independent, so repeated rows, null ids and
    extra columns change nothing.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def work(part):
        encoder = remembered("encoder", lambda: PieceEncoder(model, memory))
        found, odd = encoder.encode(texts(part))
        return {
            "doc_id": part.column("doc_id"), "ids": found,
            "decoded": [encoder.library.decode(ids.tolist()) for ids in found],
            "n_corrected": odd,
        }

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), work,
                      "doc_id long, ids array<int>, decoded string, n_corrected int", most=2_000_000)


def piece_report(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Per document: the number of ids, and digests of the ids and of the decoded text."""
    import os

    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "n_corrected",
    )
