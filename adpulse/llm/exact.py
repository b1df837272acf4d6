"""Exact copies of texts, found with two passes over a Bloom filter.

The first pass sets two slots per text and keeps the slots that were set more
than once.  The second pass tests each text: one that misses a kept slot is
certainly the only one of its kind and passes straight through; only the rest
is shuffled to find the groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.bloom import SLOT_BITS, collect_slots, holds
from adpulse.llm.words import text_blocks

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _digests(texts: pa.Array) -> list[bytes]:
    """SHA-256 of each text after lower-casing A-Z."""
    out = []
    for block in text_blocks(texts):
        data = memoryview(_LOWER[block.data])
        cuts = block.offsets.tolist()
        out += [hashlib.sha256(data[a:b]).digest() for a, b in zip(cuts[:-1], cuts[1:])]
    return out


def _slots(digests: list[bytes], slot_bits: int) -> np.ndarray:
    """Two filter slots per digest."""
    heads = np.frombuffer(b"".join(d[:8] for d in digests), np.uint32).reshape(-1, 2)
    return heads.astype(np.int64) & ((1 << slot_bits) - 1)


def repeated_slots(docs: DataFrame, text: str, slot_bits: int) -> np.ndarray:
    """First pass: a bitmap of the slots that two or more texts set."""

    def slots(batches):
        for batch in batches:
            found = _slots(_digests(batch.column(0)), slot_bits)
            yield pa.record_batch([pa.array(found.ravel())], ["slot"])

    repeated = (docs.select(F.col(text).cast("string")).mapInArrow(slots, "slot long")
                .groupBy("slot").agg(F.count("*").alias("n")).where("n > 1"))
    return collect_slots(repeated, slot_bits)


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", slot_bits: int = SLOT_BITS) -> DataFrame:
    """Add ``text_sha256``, ``keep_id``, ``group_size`` and ``kept`` to every row.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty.  Of equal texts the row with the largest key stays.  Rows that
    repeat key and text alike are all marked kept (:func:`drop_copies` then
    leaves one); a null key stays only if its whole group has none.  Columns
    of these four names are replaced.

    The filter has ``2 ** slot_bits`` bits (8 MB by default) whatever the
    corpus; a fuller filter sends more rows through the shuffle and changes
    no result.
    """
    spark = docs.sparkSession
    bits = spark.sparkContext.broadcast(repeated_slots(docs, text, slot_bits))

    @F.arrow_udf("struct<sha string, again boolean>")
    def judged(texts: pa.Array) -> pa.Array:
        digests = _digests(texts)
        slots = _slots(digests, slot_bits)
        return pa.StructArray.from_arrays(
            [pa.array([d.hex() for d in digests], pa.string()), pa.array(holds(bits.value, slots).all(axis=1))], ["sha", "again"])

    names = [c for c in docs.columns if c.lower() not in {"text_sha256", "keep_id", "group_size", "kept"}]
    marked = docs.select(*names, judged(F.col(text).cast("string")).alias("__judged"))
    marked = marked.select(*names, F.col("__judged.sha").alias("text_sha256"), F.col("__judged.again").alias("__again"))
    once = (marked.where("not __again")
            .withColumns({"keep_id": F.col(key), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)}))
    again = marked.where("__again")
    groups = again.groupBy("text_sha256").agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size"))
    rest = again.join(groups, "text_sha256").withColumn("kept", F.col(key).eqNullSafe(F.col("keep_id")))
    columns = [*names, "text_sha256", "keep_id", "group_size", "kept"]
    return once.select(columns).unionByName(rest.select(columns))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each group of equal texts, with the columns of ``docs``."""
    marked = mark_copies(docs.select(F.struct("*").alias("__row"), F.col(key).alias("__key"), F.col(text).alias("__text")),
                         "__key", "__text")
    kept = marked.where("kept")
    alone = kept.where("group_size = 1")
    groups = kept.where("group_size > 1").dropDuplicates(["text_sha256"])
    return alone.select("__row.*").unionByName(groups.select("__row.*"))
