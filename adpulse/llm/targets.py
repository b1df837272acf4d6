"""Resample documents towards the words of a target collection.

Each run of words falls into one of a fixed number of buckets by its CRC-32.
How much more often a bucket occurs in the target than in the corpus is the
gain of its runs; a document weighs the sum of its gains.  Gumbel noise turns
the highest scores into a random sample that favours high weights.

Each text is scanned once, with one blank between its words; the CRC of every
run of words follows from the running CRCs at its ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.checksums import RunningCrc
from adpulse.llm.tally import tally
from adpulse.llm.words import WORD, WORDS_ONLY, row_of, text_blocks
from adpulse.session import cut_lineage

BUCKETS = 10_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[tuple[int, int], np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: its rows, their numbers of words, the buckets of all
    runs of 1 to ``longest`` words, and the runs' rows."""
    for block in text_blocks(texts):
        data = _LOWER[block.data]
        is_word = WORDS_ONLY[data] == WORD
        edge = np.zeros(len(data) + 1, bool)
        edge[1:-1] = is_word[1:] != is_word[:-1]
        edge[block.offsets] = True
        edges = np.flatnonzero(edge)
        begin, end = edges[:-1], edges[1:]
        real = is_word[begin] if len(data) else np.empty(0, bool)
        begin, end = begin[real], end[real]
        first = np.searchsorted(begin, block.offsets)
        # The words side by side, a blank after each.
        size = end - begin + 1
        after = np.cumsum(size)
        plain = np.full(after[-1] if len(after) else 0, 32, np.uint8)
        blank = np.zeros(len(plain), bool)
        blank[after - 1] = True
        plain[~blank] = data[is_word]
        crcs = RunningCrc(plain)
        rows = row_of(first)
        found, owners = [], []
        for more in range(min(longest, len(rows))):
            whole = np.flatnonzero(rows[more:] == rows[:len(rows) - more])
            found.append(crcs.of((after - size)[whole], after[whole + more] - 1) % buckets)
            owners.append(rows[whole])
        none = np.empty(0, np.int64)
        yield (block.rows, np.diff(first), np.concatenate([none, *found]).astype(np.int64), np.concatenate([none, *owners]))


def count_buckets(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words of the one column of ``texts`` fall into each bucket."""

    def add(batch: pa.RecordBatch, totals: np.ndarray) -> None:
        for _, _, found, _ in _features(batch.column(0), longest, buckets):
            totals += np.bincount(found, minlength=buckets)

    return tally(texts, add, buckets)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the
    target, rounded down.  Every bucket counts once more than it was seen."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.astype(float).tolist(), target.astype(float).tolist())], np.int64)


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths that follows from seed and key."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def resample_to_target(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, min_words: int = 20,
                       key: str = "doc_id", text: str = "text", target_text: str = "text", seed: int = 2024,
                       buckets: int = BUCKETS) -> DataFrame:
    """Every row's key with ``n_features``, ``weight``, ``score`` and ``rank``.

    Ranked from 1 are the ``percent`` % of the documents of at least
    ``min_words`` words that score highest, ties going to the smaller key; the
    others' rank is null.  Words are runs of ASCII letters, digits and other
    characters beyond ASCII, A-Z counting as a-z.  Null counts as empty; a text
    without words weighs 0.  Repeated rows are ranked one by one.
    """
    texts = docs.select(F.col(text).cast("string").alias("text"))
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        count_buckets(texts, longest, buckets),
        count_buckets(target.select(F.col(target_text).cast("string")), longest, buckets)))

    @F.arrow_udf("struct<words long, features long, weight long>")
    def weigh(texts: pa.Array) -> pa.Array:
        words, features, weight = (np.zeros(len(texts), np.int64) for _ in range(3))
        for (first, after), n, found, rows in _features(texts, longest, buckets):
            words[first:after] = n
            features[first:after] = np.bincount(rows, minlength=after - first)
            np.add.at(weight[first:after], rows, gains.value[found])
        return pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(weight)], ["words", "features", "weight"])

    scored = (docs.select(F.col(key), weigh(F.col(text).cast("string")).alias("at"))
              .select(key, F.col("at.features").alias("n_features"), "at.weight", "at.words")
              .withColumn("score", F.col("weight") + _noise(F.col(key), seed)))
    # Sorted once over all tasks and saved, every row knows its place in its
    # part; only the parts' sizes are added up.  Sorting reads its rows twice.
    ordered = cut_lineage(cut_lineage(scored).orderBy((F.col("words") < min_words), F.desc("score"), key))
    place = F.monotonically_increasing_id()
    placed = ordered.withColumns({"part": F.shiftright(place, 33), "place": place.bitwiseAND(F.lit((1 << 33) - 1))})
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"), F.count_if(F.col("words") >= min_words).alias("long")).collect()
    drawn = percent * sum(r["long"] for r in sizes) // 100
    before, total = {}, 0
    for row in sorted(sizes):
        before[row["part"]], total = total, total + row["n"]
    starts = docs.sparkSession.createDataFrame(list(before.items()), "part long, before long")
    rank = F.col("before") + F.col("place") + 1
    return (placed.join(F.broadcast(starts), "part")
            .select(key, "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")))
