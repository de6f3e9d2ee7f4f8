"""Exact token counts for every prefix of a text, by dynamic programming.

How a string is cut into tokens follows from its shorter prefixes: the last token ``t``
of a prefix stands behind the tokens of the prefix without ``t``, and exactly one ``t``
stays unmerged beside the last token there.  So one pass over a string gives the
count at each of its positions, and strings that begin alike share the work.

The counts are kept as one small step per character.  Their sums tell how many tokens any prefix
has and where a text must end to fit a budget, without encoding again.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.batches import WordMemory, map_slices, remembered

LIMIT = 2048
#: Letters that stay single characters in lower case and never join with what follows.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([.,!|;:]*)")
END = "</w>"
NONE = -1
MAX_PAIRS = 1_000_000
#: No letter is composed of more characters than this.
MAX_JOINED = 32


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class PrefixCounter:
    """Token counts at every prefix, for byte-level vocabularies that mark the ends of words."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        told = json.loads(definition)
        model = told["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != END or model.get("ignore_merges"):
            raise ValueError("only merge vocabularies that mark word ends with </w> are supported")
        if self.library.encode("a b", add_special_tokens=False).ids != [
            i for w in "ab" for i in self.library.encode(w, add_special_tokens=False).ids
        ]:
            raise ValueError("the vocabulary must drop white space between words")
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.rank = {m: i for i, m in enumerate(merges)}
        self.tokens = {i: t for t, i in model["vocab"].items()}
        # For each string that a token ends with: the token that it is itself, within a word and at its end.
        self.tails: dict[str, tuple[int, int]] = {}
        for token in model["vocab"]:
            body = token.removesuffix(END)
            for k in range(len(body)):
                tail = body[k:]
                if tail not in self.tails:
                    self.tails[tail] = model["vocab"].get(tail, NONE), model["vocab"].get(tail + END, NONE)
        specials = [re.escape(t["content"]) for t in told["added_tokens"]]
        self.special = re.compile("|".join(specials) or "(?!)")
        self.letters = _byte_letters()
        self.beside: dict[int, bool] = {}
        self.words = WordMemory(160_000_000)

    def _stays(self, left: int, right: int) -> bool:
        """Whether two tokens are found again when their characters are merged anew; ``left`` may be ``NONE``."""
        want = [self.tokens[t] for t in (left, right) if t != NONE]
        parts = [*"".join(want).removesuffix(END)]
        if want[-1].endswith(END):
            parts[-1] += END
        rank, never = self.rank, len(self.rank)
        while len(parts) > 1:
            ranks = [rank.get(pair, never) for pair in zip(parts, parts[1:])]
            least = min(ranks)
            if least == never:
                break
            k = ranks.index(least)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts == want

    def count_words(self, words: list[str]) -> dict[str, list[int]]:
        """For each word of byte letters, the tokens of its first 1, 2, ... letters, each read as a whole word."""
        if len(self.beside) > MAX_PAIRS:
            self.beside.clear()
        tails, beside = self.tails, self.beside
        out: dict[str, list[int]] = {}
        # Of each prefix: its last token and count where the word goes on, and the count where it ends.
        before, last, inner, whole = "", [NONE], [0], []
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1 :], inner[same + 1 :], whole[same:]
            for i in range(same + 1, len(word) + 1):
                at, token, n_inner, n_whole = i, NONE, 0, 0
                while not (n_inner and n_whole):
                    at -= 1
                    within, ending = tails[word[at:i]]
                    left = last[at]
                    if within != NONE and not n_inner:
                        pair = left << 20 | within
                        if pair not in beside:
                            beside[pair] = self._stays(left, within)
                        if beside[pair]:
                            token, n_inner = within, inner[at] + 1
                    if ending != NONE and not n_whole:
                        pair = left << 20 | ending
                        if pair not in beside:
                            beside[pair] = self._stays(left, ending)
                        if beside[pair]:
                            n_whole = inner[at] + 1
                last.append(token)
                inner.append(n_inner)
                whole.append(n_whole)
            out[word] = whole.copy()
            before = word
        return out

    def _mapped(self, text: str) -> str:
        return "".join([self.letters[b] for b in text.encode()])

    def _clusters(self, text: str) -> list[str]:
        """The text cut wherever both sides are normalised independently."""
        if text.isascii():
            return [*text]
        normal = lambda x: unicodedata.normalize("NFC", x)
        out: list[str] = []
        for c in text:
            tail = out[-1] if out else ""
            joins = tail and not c.isascii() and len(tail) < MAX_JOINED and normal(tail + c) != normal(tail) + normal(c)
            if joins:
                out[-1] += c
            else:
                out.append(c)
        return out

    def _ordinary(self, text: str) -> list[int]:
        """Counts at every position of a text in which no special token is recognised."""
        if not text:
            return []
        clusters = self._clusters(text)
        seen = [self.library.normalizer.normalize_str(c) for c in clusters] if self.library.normalizer else clusters
        shown = "".join(seen)
        at_byte = np.cumsum([0, *(len(c.encode()) for c in shown)])
        pieces = self.library.pre_tokenizer.pre_tokenize_str(shown)
        counted = self.count_words(list({p for p, _ in pieces}))
        at, total = np.zeros(len(shown) + 1, np.int64), 0
        for piece, (a, b) in pieces:
            at[a] = total
            inside = np.array(counted[piece])[at_byte[a + 1 : b + 1] - at_byte[a] - 1]
            if b - a > 1 and shown[a] == "'" and shown[a + 1].isalpha():
                inside[:-1] = range(1, b - a)  # until such an ending is complete, its mark and letters are words
            at[a + 1 : b + 1] = total + inside
            total = int(at[b])
            at[b + 1 :] = total
        ends = at[np.cumsum([len(s) for s in seen])].tolist()
        return [n for cluster, n in zip(clusters, ends) for _ in cluster]

    def counts(self, word: str) -> list[int]:
        """Counts at every position of any string."""
        out: list[int] = []
        start = total = 0
        for found in self.special.finditer(word):
            part = self._ordinary(word[start : found.end()])
            before = found.start() - start
            own = total + (part[before - 1] if before else 0) + 1
            out += [total + n for n in part[:-1]] + [own]
            start, total = found.end(), own
        return out + [total + n for n in self._ordinary(word[start:])]

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        """Steps of each word, with one more for the blank behind it."""
        plain = [PLAIN.fullmatch(w) for w in new]
        lower = {m[1]: m[1].lower() for m in plain if m}
        mapped = {c: c if c.isascii() else self._mapped(c) for c in set(lower.values())}
        counted = self.count_words(list(set(mapped.values())))
        marks = {m[2] for m in plain if m}
        behind = {m: self.counts(m) for m in marks}
        out = {}
        for w, m in zip(new, plain):
            if m:
                core = lower[m[1]]
                n = counted[mapped[core]]
                if len(n) > len(core):  # letters of two bytes count where they end
                    n = [n[k - 1] for k in np.cumsum([len(c.encode()) for c in core])]
                n = n + [n[-1] + k for k in behind[m[2]]] if m[2] else n
            else:
                n = self.counts(w)
            steps = [b - a & 255 for a, b in zip([0, *n], n)]
            out[w] = bytes([*steps, 0])
        return out

    def steps(self, column: pa.Array) -> tuple[list[bytes], np.ndarray]:
        """For each text, a signed byte per character by which the count changes there; and the whole count."""
        if not len(column):
            return [], np.zeros(0, np.int64)
        split = pc.split_pattern(pc.replace_substring(column.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        known = self.words.recall(words.dictionary.to_pylist(), self._learn)
        joined = pa.array(known, pa.large_binary()).take(words.indices)
        offsets = split.offsets.to_numpy()
        at = np.frombuffer(joined.buffers()[1], np.int64)[offsets - offsets[0]]
        data = joined.buffers()[2]
        totals = np.add.reduceat(np.frombuffer(data, np.int8), at[:-1], dtype=np.int64)
        view = memoryview(data)
        return [bytes(view[a : b - 1]) for a, b in zip(at.tolist(), at[1:].tolist())], totals


def count_prefixes(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``steps``, a signed byte for each character of the text.

    The first ``k`` steps add up to the tokens of the first ``k`` characters, encoded on
    their own.  A prefix that ends inside a letter made of several characters counts as if it held all of
    it.  No begin or end tokens are counted; special tokens that a text spells out count as one.

    A null text is read as empty and has no tokens.  Rows are independent, so repeated rows, null ids
    and extra columns change nothing.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def work(part):
        text = part.column("text").fill_null("")
        steps, totals = remembered("counter", lambda: PrefixCounter(definition)).steps(text)
        return {"doc_id": part.column("doc_id"), "n_bytes": pc.binary_length(text).cast(pa.int64()), "n_tokens": totals, "steps": steps}

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), work,
                      "doc_id long, n_bytes long, n_tokens long, steps binary", most=8_000_000)


def fit_budget(counted: DataFrame, most: int) -> DataFrame:
    """``doc_id`` and ``n_chars``, the length of the longest prefix that has at most ``most`` tokens."""

    def work(part):
        found = []
        for steps in part.column("steps").to_pylist():
            fits = np.flatnonzero(np.cumsum(np.frombuffer(steps or b"", np.int8), dtype=np.int64) <= most)
            found.append(int(fits[-1]) + 1 if len(fits) else 0)
        return {"doc_id": part.column("doc_id"), "n_chars": found}

    return map_slices(counted.select("doc_id", "steps"), work, "doc_id long, n_chars long")


def token_count_report(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Per document: bytes, tokens, and whether it exceeds the usual context of ``LIMIT`` tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counted = count_prefixes(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"))
