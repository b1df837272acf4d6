"""Phrases whose words stand together more often than chance.

Counting every run of words of a large corpus would shuffle more than the
corpus itself.  The corpus is therefore cut into shards that fit a task, and
each shard is mined on its own with its share of the required support: a
phrase that reaches the support overall reaches its share in one shard at
least.  What the shards found is then counted over all shards, unless it
cannot reach the support even if every other shard only just missed it.

Required support should grow with the corpus.  With more shards than support,
one occurrence is enough for a shard; results stay exact, but the first pass
then sends on every phrase it sees.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.bloom import collect_slots, holds
from adpulse.llm.words import mix, row_of, text_blocks
from adpulse.session import cut_lineage

BLANK, STOP, WORD = 0, 1, 2
#: Phrases end at line breaks and at . , ; : ! ?; blanks and tabs part words.
_KINDS = np.full(256, WORD, np.uint8)
_KINDS[[9, 32]] = BLANK
_KINDS[[10, 11, 12, 13, *b".,;:!?"]] = STOP
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Shard(NamedTuple):
    """The words of some texts in order, as numbers of ``names``.  Word i + 1
    belongs to the same piece of text as word i where ``goes_on[i]``."""

    size: int
    names: pa.Array
    words: np.ndarray
    goes_on: np.ndarray
    groups: list
    group: np.ndarray


def _split(batch: pa.RecordBatch, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of the texts in column 0: bytes, the letters and lengths of
    its words, which of them go on in the next word, and their groups."""
    for block in text_blocks(batch.column(0)):
        data = _LOWER[block.data]
        kind = _KINDS[data]
        edge = np.empty(len(data) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[block.offsets] = True
        edges = np.flatnonzero(edge)
        begin, end = edges[:-1], edges[1:]
        real = kind[begin] == WORD if len(data) else np.empty(0, bool)
        # Every stop and every new text opens a new piece.
        piece = np.cumsum((kind[begin] == STOP) | np.isin(begin, block.offsets)) if len(data) else begin
        begin, end, piece = begin[real], end[real], piece[real]
        rows = row_of(np.searchsorted(begin, block.offsets))
        yield (len(data), data[kind == WORD], (end - begin).astype(np.int32),
               np.append(piece[1:] == piece[:-1], False)[:len(begin)], codes[block.rows[0]:block.rows[1]][rows])


def _in_shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[Shard]:
    """Texts (column 0) and their groups (column 1) as shards of about so many bytes."""
    known: dict = {}
    held: list[tuple] = []

    def shard() -> Shard:
        parts = list(zip(*held))
        held.clear()
        # Each kind of part is let go as soon as it is joined.
        group, goes_on, lengths = (np.concatenate(parts.pop()) for _ in range(3))
        offsets = np.zeros(len(lengths) + 1, np.int64)
        np.cumsum(lengths, out=offsets[1:])
        words = pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.concatenate(parts.pop())))
        words = words.dictionary_encode()
        return Shard(sum(parts.pop()), words.dictionary, words.indices.to_numpy(), goes_on, list(known), group)

    size = 0
    for batch in batches:
        codes = np.array([known.setdefault(v, len(known)) for v in batch.column(1).to_pylist()], np.int32)
        for part in _split(batch, codes):
            held.append(part)
            size += part[0]
            if size >= shard_bytes:
                yield shard()
                size = 0
    if held:
        yield shard()


def _runs(shard: Shard, longest: int, keep: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Count runs of 1 to ``longest`` words per group of texts.

    ``keep(length, first, counts)`` says which of the different runs count,
    given where each stands for the first time; a longer run is only looked at
    if both its ends do.  Yields length, first places and counts of those kept.
    """
    n = len(shard.words)
    places = np.arange(n, dtype=np.int32)
    small = np.int32 if len(shard.groups) * len(shard.names) < 1 << 31 else np.int64
    keys = shard.group.astype(small) * small(len(shard.names)) + shard.words
    for length in range(1, longest + 1):
        order = np.argsort(keys)
        ranked = keys[order]
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(keys) else np.empty(0, np.int64)
        del ranked
        counts = np.diff(np.append(starts, len(keys)))
        first = places[order[starts]]
        kept = keep(length, first, counts)
        yield length, first[kept], counts[kept]
        if length == longest or not kept.any():
            return
        del keys
        number = np.where(kept, np.cumsum(kept) - 1, -1).astype(np.int32)
        run = np.full(n, -1, np.int32)
        run[places[order]] = np.repeat(number, counts)
        del order
        places = np.flatnonzero((run[:-1] >= 0) & (run[1:] >= 0) & shard.goes_on[:-1]).astype(np.int32)
        keys = run[places].astype(np.int64) * int(kept.sum()) + run[places + 1]


def _hashes(shard: Shard, length: int, first: np.ndarray, names: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each run and its group."""
    total = groups[shard.group[first]]
    for step in range(length):
        total = mix(total * _STEP + names[shard.words[first + step]])
    return total


def _word_hashes(shard: Shard) -> tuple[np.ndarray, np.ndarray]:
    names = (xxhash.xxh3_64_intdigest(w.as_buffer()) for w in shard.names.cast(pa.large_binary()))
    return (np.fromiter(names, np.uint64, len(shard.names)),
            np.array([xxhash.xxh3_64_intdigest(g) for g in shard.groups], np.uint64))


def _added_up(parts: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Add up the last column over equal rows, holding about ``most`` rows."""

    def merged(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        *keys, n = held[0].schema.names
        table = pa.Table.from_batches(held).group_by(keys).aggregate([(n, "sum")]).rename_columns([*keys, n])
        return table.to_batches(1 << 16)

    held: list[pa.RecordBatch] = []
    for part in parts:
        held.append(part)
        if sum(map(len, held)) >= most:
            held = merged(held)
            if sum(map(len, held)) >= most // 2:
                yield from held
                held = []
    if held:
        yield from merged(held)


def frequent_phrases(docs: DataFrame, support: int = 100, longest: int = 5, text: str = "text", group: str = "lang",
                     shard_bytes: int = 32 << 20) -> DataFrame:
    """Count per ``group`` all runs of up to ``longest`` words that stand
    ``support`` times or more: ``(grp, words, phrase, n)``.

    A-Z count as a-z.  Runs do not reach over stops; overlapping ones all
    count.  A row of length 0 holds each group's number of words.  Null texts
    count as empty, a null group as ``und``.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grp"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Few large shards ask for more occurrences each, so tasks read several files.
    shards = docs.coalesce(max(spark.sparkContext.defaultParallelism, math.ceil(total / shard_bytes)))

    def mine(batches):
        for shard in _in_shards(batches, shard_bytes):
            names, groups = _word_hashes(shard)
            missed = max(support * shard.size - 1, 0) // total  # the most that a phrase not sent on can have
            yield pa.record_batch([pa.array([None], pa.int64()), pa.array([missed])], ["hash", "over"])
            for length, first, counts in _runs(shard, longest, lambda length, first, counts: counts > missed):
                hashes = _hashes(shard, length, first, names, groups).view(np.int64)
                yield pa.record_batch([pa.array(hashes), pa.array(counts.astype(np.int64) - missed)], ["hash", "over"])

    found = cut_lineage(shards.mapInArrow(mine, "hash long, over long").groupBy("hash").agg(F.sum("over").alias("over")))
    all_missed = (found.where("hash is null").first() or [None, 0])[1]
    found = found.where((F.col("over") >= support - all_missed) & F.col("hash").isNotNull())
    # Sixteen bits for each phrase found, up to 128 MB; a fuller filter only
    # lets more rare phrases through to the exact counts.
    bits = min(30, max(20, math.ceil(math.log2(16 * max(found.count(), 1)))))
    mask = (1 << bits) - 1
    slots = F.array(F.col("hash").bitwiseAND(F.lit(mask)), F.shiftrightunsigned("hash", 32).bitwiseAND(F.lit(mask)))
    filled = spark.sparkContext.broadcast(collect_slots(found.select(F.explode(slots).alias("slot")), bits))

    def counts(batches):
        for shard in _in_shards(batches, shard_bytes):
            names, groups = _word_hashes(shard)

            def known(length, first, counts):
                hashes = _hashes(shard, length, first, names, groups)
                return (holds(filled.value, (hashes & np.uint64(mask)).astype(np.int64))
                        & holds(filled.value, ((hashes >> np.uint64(32)) & np.uint64(mask)).astype(np.int64)))

            def rows(length, group, phrases, counts):
                return pa.record_batch([pa.array(shard.groups, pa.string()).take(pa.array(group)),
                                        pa.array(np.full(len(counts), length, np.int32)),
                                        phrases.cast(pa.string()), pa.array(counts.astype(np.int64))], ["grp", "words", "phrase", "n"])

            sizes = np.bincount(shard.group, minlength=len(shard.groups))
            yield rows(0, np.arange(len(sizes)), pa.array([""] * len(sizes)), sizes)
            for length, first, counts in _runs(shard, longest, known):
                for at in range(0, len(first), 1 << 16):
                    here = first[at:at + (1 << 16)]
                    parts = [shard.names.take(pa.array(shard.words[here + step])) for step in range(length)]
                    phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
                    yield rows(length, shard.group[here], phrases, counts[at:at + (1 << 16)])

    # Few tasks: each adds up its counts before they are shuffled.
    return (docs.coalesce(2 * spark.sparkContext.defaultParallelism)
            .mapInArrow(lambda batches: _added_up(counts(batches)), "grp string, words int, phrase string, n long")
            .groupBy("grp", "words", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= support) | (F.col("words") == 0)))


def find_collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000, absorbed_percent: int = 100,
                      text: str = "text", group: str = "lang", shard_bytes: int = 32 << 20) -> DataFrame:
    """The ``top`` phrases of two words or more of each group, best first:
    ``(<group>, rank, phrase, a, l, r, n, score)``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    ``n`` all words of the group.  The score is ``1000 * a * n / (l * r)``,
    rounded down: how much more often the parts meet than if they were strewn
    at random.  Of cuts with the same score the first counts.  A phrase is
    left out if a longer frequent one holds it and stands at least
    ``absorbed_percent`` % as often.  Ties go to the more frequent phrase,
    then to the one first in byte order.  Without frequent phrases the result
    is empty.
    """
    counted = cut_lineage(frequent_phrases(docs, support, longest, text, group, shard_bytes))
    known = counted.where("words > 0").select("grp", "phrase", "n")
    phrases = counted.where("words > 1").select("grp", "phrase", "words", F.col("n").alias("a"))
    parts = F.split("phrase", " ")
    piece = lambda begin, length: F.array_join(F.slice(parts, begin, length), " ")
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .select("grp", "phrase", "a", "cut", piece(F.lit(1), F.col("cut")).alias("left"),
                    piece(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
            .join(known.select("grp", F.col("phrase").alias("left"), F.col("n").alias("l")), ["grp", "left"])
            .join(known.select("grp", F.col("phrase").alias("right"), F.col("n").alias("r")), ["grp", "right"])
            .join(counted.where("words = 0").select("grp", F.col("n").alias("n")), "grp"))
    whole = lambda column: column.cast("decimal(19,0)")
    cuts = cuts.withColumn("over", whole(1000 * F.col("a")) * whole(F.col("n"))).withColumn("under", whole(F.col("l")) * whole(F.col("r")))
    weakest = cuts.groupBy("grp", "phrase", "a", "n").agg(F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("at"))
    # A longer phrase that holds this one also holds one that is a word longer.
    longer = (phrases.where("words > 2")
              .select("grp", "a", F.explode(F.array(piece(F.lit(1), F.col("words") - 1), piece(F.lit(2), F.col("words") - 1))).alias("phrase"))
              .groupBy("grp", "phrase").agg(F.max("a").alias("held")))
    best = Window.partitionBy("grp").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.join(longer, ["grp", "phrase"], "left")
            .where((F.col("held") * 100 < F.col("a") * absorbed_percent) | F.col("held").isNull())
            .select("grp", "phrase", "a", "at.l", "at.r", "n", "at.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .select(F.col("grp").alias(group), "rank", "phrase", "a", "l", "r", "n", "score"))
