"""Running Python over Arrow batches in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 4_000_000


def slices(batches: Iterator[pa.RecordBatch], most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``most`` bytes, and one row at least."""
    for batch in batches:
        rows = max(1, min(batch.num_rows, int(batch.num_rows * most / max(1, batch.nbytes))))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def map_slices(df: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, most: int = SLICE_BYTES) -> DataFrame:
    """``df`` with ``work`` applied to each slice; ``work`` returns the columns of ``schema`` by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    to = to_arrow_schema(StructType.fromDDL(schema))

    call = uuid4().hex

    def run(batches):
        begin(call)
        for part in slices(batches, most):
            columns = work(part)
            yield pa.record_batch([pa.array(columns[f.name], type=f.type) for f in to], schema=to)

    return df.mapInArrow(run, schema)


def texts(part: pa.RecordBatch, name: str = "text") -> list[str]:
    """The column's strings, null read as empty."""
    return [t or "" for t in part.column(name).to_pylist()]


def raw_texts(part: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The column's strings as UTF-8 bytes, null read as empty."""
    return [t or b"" for t in part.column(name).cast(pa.binary()).to_pylist()]


class WordMemory:
    """What was worked out for words met before, within a bound on memory.

    Words live in two halves.  A full half becomes the older one, and the one before it is forgotten;
    words that come again move to the younger half.  So frequent words stay.
    """

    def __init__(self, most_bytes: int = 60_000_000):
        self.most, self.size = most_bytes // 2, 0
        self.young: dict = {}
        self.old: dict = {}

    def recall(self, words: list, learn: Callable[[list], dict]) -> list:
        """The value of each of the different ``words``; ``learn`` gives those of words not known."""
        young, old = self.young, self.old
        missing = [w for w in words if w not in young]
        new = []
        for w in missing:
            if w in old:
                young[w] = old[w]
            else:
                new.append(w)
        if new:
            young.update(learn(new))
        found = [young[w] for w in words]
        for w in [w for w in missing if len(w) > 80]:
            del young[w]
        self.size += 250 * len(missing)
        if self.size > self.most:
            self.young, self.old, self.size = {}, young, 0
        return found


_held: dict = {}


def begin(call: str) -> None:
    """Forget what this worker process remembers, unless it did so for the same ``call``.

    Worker processes outlive the stages that they serve; so one stage's memory ends where the next begins.
    """
    if _held.get("call") != call:
        _held.clear()
        pa.default_memory_pool().release_unused()
        _held["call"] = call


def remembered(name: str, make: Callable):
    """What ``make`` returned first within the running call."""
    if name not in _held:
        _held[name] = make()
    return _held[name]
