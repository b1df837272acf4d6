"""Importance resampling towards good text.

Two generative models of hashed word and symbol n-grams, one of documents
known to be good and one of the whole corpus, give every document a log
ratio.  Adding Gumbel noise and keeping the k highest draws k documents
without replacement, in proportion to the ratio.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.ranking import kth_largest
from adpulse.llm.tally import tally
from adpulse.llm.words import WORDS_AND_SYMBOLS, find_words, mix, row_of, text_blocks

SLOTS = 10_000
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def _ngrams(texts: pa.Array):
    """Per block of texts: slots of its one- and two-token n-grams, and their rows.

    A token that repeats one of the two before it counts as one shared mark,
    so that stuttering text looks alike whatever it repeats.
    """
    for block in text_blocks(texts):
        words = find_words(block, WORDS_AND_SYMBOLS)
        tokens, rows = words.hashes.copy(), row_of(words.first)
        for back in (1, 2):
            same = (words.hashes[back:] == words.hashes[:-back]) & (rows[back:] == rows[:-back])
            tokens[back:][same] = _REPEAT
        pairs = mix(tokens[:-1] * np.uint64(3) + tokens[1:])[rows[1:] == rows[:-1]]
        slots = np.concatenate([tokens, pairs]) % np.uint64(SLOTS)
        yield block.rows, slots.astype(np.int64), np.concatenate([rows, rows[1:][rows[1:] == rows[:-1]]])


def _add(batch: pa.RecordBatch, totals: np.ndarray) -> None:
    for _, slots, _ in _ngrams(batch.column(0)):
        totals += np.bincount(slots, minlength=SLOTS)


def fit_ratio(docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text",
              max_labels: int = 100_000) -> np.ndarray:
    """Log ratio of each n-gram slot: text known to be good against all of ``docs``.

    ``good`` names good documents by key; at most ``max_labels`` of them are
    used (those whose keys hash lowest), the corpus model reads everything.
    The good model is held towards the corpus model as by as many n-grams as
    it has seen itself.
    """
    chosen = (good.select(F.col(key).alias("__key")).where("__key is not null").distinct()
              .orderBy(F.xxhash64("__key"), "__key").limit(max_labels))
    texts = docs.select(F.col(text).cast("string").alias("text"), F.col(key).alias("__key"))
    raw = tally(texts.select("text"), _add, SLOTS) + 1.0
    target = tally(texts.join(F.broadcast(chosen), "__key", "left_semi").select("text"), _add, SLOTS)
    raw /= raw.sum()
    n = max(target.sum(), 1)
    return np.log((target + n * raw) / (2 * n) / raw)


def importance(text: Column, ratio: np.ndarray) -> Column:
    """A document's log ratio: the sum over its n-grams.  0 for empty texts."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts))
        for (first, after), slots, rows in _ngrams(texts):
            out[first:after] = np.bincount(rows, ratio[slots], after - first)
        return pa.array(out)

    return weigh(text.cast("string"))


def resample(docs: DataFrame, ratio: np.ndarray, share: float, key: str = "doc_id",
             text: str = "text", seed: int = 0) -> DataFrame:
    """Add ``log_ratio``, ``draw`` (with Gumbel noise) and ``selected`` to every row.

    Selected are the ``share`` of all rows with the highest draws; rows that
    tie with the last of them are selected too.  The noise follows from seed
    and key, so repeated runs and retried tasks agree.  Columns of these
    names are replaced.
    """
    weighed = docs.withColumn("log_ratio", importance(F.col(text), ratio))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    weighed = weighed.withColumn("draw", F.col("log_ratio") - F.log(-F.log(uniform)))
    cut = kth_largest(weighed, "draw", share)
    return weighed.withColumn("selected", F.col("draw") >= F.lit(cut))
