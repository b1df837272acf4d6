"""Closest indexed words for searches that found nothing.

Two words at most two edits apart become equal when up to two letters are
deleted from each.  Joining words and terms on what is left of them therefore
finds every close pair without comparing all pairs.  Long words have too many
such remainders: of three parts of a long term, two edits leave one whole, so
these are found by a part that stands at nearly the same place in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2
#: Terms up to this length are found by deletion, longer ones by their parts.
SHORT = 16
PARTS = MAX_EDITS + 1


def _without_one(word: Column) -> Column:
    """All ways to delete one letter."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(word), F.lit(1))),
                       lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))


def _remainders(word: Column) -> Column:
    once = _without_one(word)
    left = F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, _without_one))))
    return F.transform(left, lambda w: F.xxhash64(F.lit(0), F.lit(0), w))


def _part(term_length: Column, number: int) -> tuple[Column, Column]:
    """Where part ``number`` of a term of some length begins, and its length."""
    first = F.floor(term_length * number / PARTS).cast("int")
    return first + 1, F.floor(term_length * (number + 1) / PARTS).cast("int") - first


def _term_parts(term: Column) -> Column:
    keys = []
    for number in range(PARTS):
        begin, length = _part(F.length(term), number)
        keys.append(F.xxhash64(F.length(term), F.lit(number), F.substring(term, begin, length)))
    return F.array(*keys)


def _word_parts(word: Column) -> Column:
    """What the parts of terms of nearly the same length can be in ``word``."""
    keys = []
    for more in range(-MAX_EDITS, MAX_EDITS + 1):
        for number in range(PARTS):
            size = F.length(word) + more
            begin, length = _part(size, number)
            keys += [F.when((size > SHORT) & (begin + shift > 0), F.xxhash64(size, F.lit(number), F.substring(word, begin + shift, length)))
                     for shift in range(-MAX_EDITS, MAX_EDITS + 1)]
    return F.array_distinct(F.array_compact(F.array(*keys)))


def closest_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """(word, suggestion, distance) for every different ``word`` that has a
    close term among ``terms`` (term, df).

    Case and outer blanks of the word do not count.  A term is close when at
    most two letters, and less than half of the word's, have to be inserted,
    deleted or replaced.  The closest wins, then the one in most documents,
    then the first in code point order.
    """
    typed = words.select("word").distinct().withColumn("plain", F.lower(F.trim("word"))).where(F.length("plain") > 0)
    wanted = typed.select("plain").distinct()
    none = F.array().cast("array<bigint>")
    short, size = F.col("plain"), F.length("plain")
    word_keys = wanted.select("plain", F.explode(F.concat(
        F.when(size <= SHORT + MAX_EDITS, _remainders(short)).otherwise(none),
        F.when(size > SHORT - MAX_EDITS, _word_parts(short)).otherwise(none))).alias("key"))
    term_keys = terms.select("term", "df", F.explode(
        F.when(F.length("term") <= SHORT, _remainders(F.col("term"))).otherwise(_term_parts(F.col("term")))).alias("key"))
    pairs = (word_keys.join(term_keys, "key").where(F.abs(F.length("plain") - F.length("term")) <= MAX_EDITS)
             .withColumn("distance", F.levenshtein("plain", "term", MAX_EDITS))
             .where((F.col("distance") >= 0) & (2 * F.col("distance") < F.length("plain"))))
    best = pairs.groupBy("plain").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "term")).alias("best"))
    return typed.join(best, "plain").select("word", F.col("best.term").alias("suggestion"), "best.distance")
