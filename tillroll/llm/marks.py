"""A table of bits that tells tasks which hashes are worth sending on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.graph import stored_for_now

LEAST_BITS, MOST_BITS = 1 << 26, 1 << 30
BITS_A_VALUE = 16
# Each value marks three slots, named by different bits of it; not by the highest, which are mostly 0 in hashes chosen as the smallest.
SHIFTS = (0, 12, 24)


def marked(df: DataFrame, column: str) -> np.ndarray:
    """Bits set in the slots of each value of ``column`` (a long); a marked value always passes ``is_marked``.

    The table grows with the number of values, from 8 to 128 MB, so that fewer than one stranger
    in a hundred passes with up to 67 million values, and one in thirty with twice as many.
    """
    with stored_for_now(df.select(F.col(column).alias("value")), "marked") as values:
        bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_A_VALUE * values.count() - 1).bit_length()))
        slots = F.array(*[F.shiftrightunsigned("value", s).bitwiseAND(F.lit(bits - 1).cast("long")) for s in SHIFTS])
        slot = F.col("slot")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63).cast("long")).cast("int"))
        words = (
            values.select(F.explode(slots).alias("slot"))
            .groupBy(F.shiftright(slot, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("word"))
        ).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[words.column("at").to_numpy()] = words.column("word").to_numpy()
    return table.view(np.uint64)


def is_marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` have all their slots marked."""
    slots = hashes >> np.array(SHIFTS, np.uint64)[:, None] & np.uint64(64 * len(table) - 1)
    found = table[(slots >> np.uint64(6)).view(np.int64)] >> (slots & np.uint64(63))
    return (np.bitwise_and.reduce(found) & np.uint64(1)).astype(bool)
