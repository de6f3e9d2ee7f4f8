"""Token ids stored as wavelet matrices, and read back from the stored shards.

A wavelet matrix keeps a sequence of ids as one bit-plane per bit of the
vocabulary size.  With a small directory of counts, it answers which id stands at a
position, how often an id occurs before one, and where its k-th occurrence
is, without unpacking the sequence.

A stored table has one file per range of ``doc_id`` and one row per shard of about
two million ids.  Each row holds the documents' ids and ends, and the planes of the shard.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tillroll.functions.sizing import broadcast_if_small, work_dir
from tillroll.llm.batches import WordMemory, begin, remembered, slices

SHARD_IDS = 2_000_000
BLOCK_BYTES = 64
# Latin letters, but for the one that becomes two characters in lower case.
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
SHARD_SCHEMA = (
    "part int, shard int, n_ids long, doc_ids array<long>, ends array<long>, "
    "planes array<binary>, zeros array<long>"
)


class WaveletMatrix:
    """Rank, select and access over ids kept as bit-planes, the highest bit first."""

    def __init__(self, n: int, planes: list[bytes], zeros: list[int]):
        self.n, self.zeros = n, zeros
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self._before: dict[int, np.ndarray] = {}

    @classmethod
    def of(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros = [], []
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for level in range(bits - 1, -1, -1):
            bit = (ids >> level & 1).astype(bool)
            planes.append(np.packbits(bit).tobytes())
            zeros.append(int(len(ids) - np.count_nonzero(bit)))
            ids = np.concatenate([ids[~bit], ids[bit]])
        return cls(len(ids), planes, zeros)

    def _ones(self, level: int, i: int) -> int:
        """Ones in a plane before position ``i``."""
        plane = self.planes[level]
        if level not in self._before:  # ones before each block of bytes
            starts = np.arange(0, len(plane), BLOCK_BYTES)
            counts = np.add.reduceat(np.bitwise_count(plane).astype(np.int64), starts) if len(plane) else starts
            self._before[level] = np.concatenate([[0], np.cumsum(counts)])
        block = i // 8 // BLOCK_BYTES
        rest = plane[block * BLOCK_BYTES : (i + 7) // 8]
        return int(self._before[level][block]) + int(np.unpackbits(rest)[: i - block * BLOCK_BYTES * 8].sum())

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        out = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.planes[level][i >> 3]) >> (7 - (i & 7)) & 1
            ones = self._ones(level, i)
            i = zeros + ones if bit else i - ones
            out = out << 1 | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int) -> int:
        """Occurrences of ``token`` before position ``end``."""
        start, stop = self._range(token, end)
        return stop - start

    def count(self, token: int) -> int:
        return self.rank(token, self.n)

    def select(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` of ``token``, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"token {token} has no occurrence {k}")
        low, high = 0, self.n  # the shortest prefix with k + 1 occurrences ends behind it
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > k else (middle, high)
        return low

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, np.uint32)
        for level in range(len(self.zeros) - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.n).astype(bool)
            above = np.empty_like(out)
            above[~bit] = out[: self.zeros[level]]
            above[bit] = out[self.zeros[level] :] | np.uint32(1 << (len(self.zeros) - 1 - level))
            out = above
        return out


class WordTokenizer:
    """Encodes texts word by word and remembers those it met lately.

    Only for vocabularies whose merges never cross white space and which drop it.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.bits = max(1, (self.library.get_vocab_size() - 1).bit_length())
        self.ends_word = np.zeros(1 << self.bits, bool)
        self.ends_word[[i for token, i in self.library.get_vocab().items() if token.endswith("</w>")]] = True
        self.words = WordMemory(140_000_000)
        ids = lambda text: self.library.encode(text, add_special_tokens=False).ids
        if ids("Word word.\nword") != ids("word") * 2 + ids(".") + ids("word") or not self.ends_word[ids("word")[-1]]:
            raise ValueError("the vocabulary must lower letters, drop white space, mark word ends and keep marks apart")

    def _encode_words(self, words: list[str]) -> dict[str, bytes]:
        found = self.library.encode_batch_fast(words, add_special_tokens=False)
        return {w: np.array(e.ids, "<u4").tobytes() for w, e in zip(words, found)}

    def _encode_plain(self, words: list[str]) -> dict[str, bytes]:
        """As ``_encode_words``, for words of letters: encoded many at a time and cut at the ends of words."""
        groups = [words[at : at + 500] for at in range(0, len(words), 500)]
        out: dict[str, bytes] = {}
        for group, e in zip(groups, self.library.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(e.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(group):
                data = ids.tobytes()
                out.update((w, data[a:b]) for w, a, b in zip(group, [0, *ends], ends))
            else:
                out.update(self._encode_words(group))
        return out

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        # Sentence marks after letters are tokens of their own; so such a word is looked up without them.
        cores = [w.rstrip(".,!|;:") for w in new]
        cores = [c.lower() if LETTERS.fullmatch(c) else "" for c in cores]
        rests = [w[len(c):] for w, c in zip(new, cores)]
        parts = self._encode_plain(list(set(cores) - {""})) | self._encode_words(list(set(rests))) | {"": b""}
        return {w: parts[c] + parts[r] for w, c, r in zip(new, cores, rests)}

    def encode(self, column: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers; none for a null."""
        if not len(column):
            return []
        split = pc.split_pattern(pc.replace_substring(column.fill_null(""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        known = self.words.recall(words.dictionary.to_pylist(), self._learn)
        ids = pa.array(known, pa.large_binary()).take(words.indices)
        offsets = split.offsets.to_numpy()
        at = np.frombuffer(ids.buffers()[1], np.int64)[offsets - offsets[0]].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(at, at[1:])]


def write_token_shards(docs: DataFrame, tokenizer_file: str, path: str, *, end_id: int) -> None:
    """Encode every text, append ``end_id``, and write the ids to ``path`` in ascending ``doc_id`` order.

    A null or empty text is the end id alone.  Rows without ``doc_id`` come first; equal ids stay side by
    side.  The files are written by Spark's own committer, so a lost task leaves nothing behind.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin(path)
        tokenizer = remembered("tokenizer", lambda: WordTokenizer(definition))
        end = np.array([end_id], "<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[bytes] = []
        size = 0

        def row():
            ends = np.cumsum([len(h) // 4 for h in held])
            matrix = WaveletMatrix.of(np.frombuffer(b"".join(held), "<u4"), tokenizer.bits)
            values = [part, number, matrix.n, doc_ids, ends, [p.tobytes() for p in matrix.planes], matrix.zeros]
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

        for piece in slices(batches, 8_000_000):
            for doc_id, ids in zip(piece.column("doc_id").to_pylist(), tokenizer.encode(piece.column("text"))):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= SHARD_IDS:
                    yield row()
                    doc_ids, held, size, number = [], [], 0, number + 1
        if held:
            yield row()

    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(shards, SHARD_SCHEMA)
        .write.option("compression", "zstd").parquet(path)
    )


def read_token_shards(spark: SparkSession, path: str, *, with_ids: bool = True) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``crc32`` and ``ids`` of each stored document.

    ``crc32`` is the checksum of the ids as little-endian unsigned 32-bit numbers.  Without ``with_ids``, only it is
    worked out from the stored ids.
    """
    table = spark.read.parquet(path)
    # Sums over files, then over a file's shards: neither window holds more than a row for each.
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        table.select("part", "shard", "n_ids").join(parts.select("part", before.alias("before")), "part")
        .select("part", "shard", (F.col("before") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("offset"))
    )

    def unpack(batches):
        for batch in batches:
            for r in batch.to_pylist():
                ids = WaveletMatrix(r["n_ids"], r["planes"], r["zeros"]).ids()
                data = memoryview(ids.astype("<u4", copy=False).tobytes())
                ends = np.array(r["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                for at in range(0, len(ends), 1000):
                    a, b = starts[at : at + 1000], ends[at : at + 1000]
                    columns = {
                        "doc_id": pa.array(r["doc_ids"][at : at + 1000], pa.int64()), "start": pa.array(a + r["offset"]),
                        "n_tokens": pa.array(b - a), "crc32": pa.array([zlib.crc32(data[4 * i : 4 * j]) for i, j in zip(a, b)], pa.int64()),
                    }
                    if with_ids:
                        places = np.append(a, b[-1]).astype(np.int32) - int(a[0])
                        columns["ids"] = pa.ListArray.from_arrays(places, ids[a[0] : b[-1]].astype(np.int32))
                    yield pa.record_batch(columns)

    schema = "doc_id long, start long, n_tokens long, crc32 long" + ", ids array<int>" * with_ids
    return table.join(broadcast_if_small(offsets), ["part", "shard"]).mapInArrow(unpack, schema)


def token_shard_report(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token shards; per document read back: start, length and checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_dir(spark, "token-shards")
    write_token_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file, path, end_id=2)

    return read_token_shards(spark, path, with_ids=False).withColumnRenamed("crc32", "ids_crc32")
