"""Bloom filters of fixed size, built by Spark and tested inside tasks.

A filter has ``2 ** slot_bits`` bits (8 MB by default) whatever the data; a
fuller one lets more rows through and never loses one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 26
#: Bits of one bitmap as Spark's bitmap functions build them.
_BITMAP = 1 << 15
#: Bits that reach Spark's driver at once, 16 MB of them.
_PART = 1 << 27


def collect_slots(slots: DataFrame, slot_bits: int = SLOT_BITS) -> np.ndarray:
    """The bitmap of all values in column ``slot`` (from 0)."""
    place = F.col("slot") + 1
    bitmaps = (slots.groupBy(F.bitmap_bucket_number(place).alias("number"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
    out = np.zeros(max(1, (1 << slot_bits) // _BITMAP) * _BITMAP // 8, np.uint8)
    # Each partition is fetched by a job of its own, so there are few.
    for row in bitmaps.repartition(max(1, (1 << slot_bits) // _PART)).toLocalIterator():
        at = (row["number"] - 1) * _BITMAP // 8
        out[at:at + _BITMAP // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def holds(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Which of ``slots`` are set."""
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def among(key: Column, keys: DataFrame) -> Column:
    """True for every key in the one column of ``keys``, and for few others."""
    mask = (1 << SLOT_BITS) - 1
    hashed = F.xxhash64(F.col(keys.columns[0]))
    slots = keys.select(F.explode(F.array(hashed.bitwiseAND(F.lit(mask)), F.shiftrightunsigned(hashed, 32).bitwiseAND(F.lit(mask)))).alias("slot"))
    bits = keys.sparkSession.sparkContext.broadcast(collect_slots(slots))

    @F.arrow_udf("boolean")
    def test(column: pa.Array) -> pa.Array:
        value = column.to_numpy(zero_copy_only=False).view(np.uint64)
        low, high = (v.astype(np.int64) & mask for v in (value, value >> np.uint64(32)))
        return pa.array(holds(bits.value, low) & holds(bits.value, high))

    return test(F.xxhash64(key))
