"""Suggestions for searches that found nothing, against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from adpulse.operators.suggest import closest_terms
from adpulse.plans import search as P
from tests.conftest import data_dir


def distance(a: str, b: str) -> int:
    if abs(len(a) - len(b)) > 2:
        return 3
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
        if min(row) > 2:
            return 3
    return row[-1]


def closest(word: str, terms: dict[str, int]):
    plain = word.strip(" ").lower()
    found = [(d, -df, term) for term, df in terms.items() if (d := distance(plain, term)) <= 2 and 2 * d < len(plain)]
    return min(found, default=None)


def test_every_close_pair_is_found(spark):
    """Made-up terms of all lengths, and words one to three edits away."""
    draw = random.Random(5)
    letters = "abcé搜😀1"
    terms = {"".join(draw.choices(letters, k=draw.choice([1, 2, 3, 4, 5, 8, 14, 15, 16, 17, 18, 19, 30, 400]))): draw.randint(1, 4)
             for _ in range(300)}
    words = {"", "  ", "A", "ab", "x" * 3000}
    for term in list(terms):
        word = list(term)
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(word))
            word[at:at + draw.randint(0, 1)] = draw.choices(letters, k=draw.randint(0, 1))
        words.add(draw.choice(["", " "]) + draw.choice([str.upper, str])("".join(word)))
    got = closest_terms(spark.createDataFrame([(w,) for w in words], "word string"),
                        spark.createDataFrame(list(terms.items()), "term string, df long"))
    want = {w: (best[2], best[0]) for w in words if (best := closest(w, terms))}
    assert {r.word: (r.suggestion, r.distance) for r in got.collect()} == want
    assert len(want) > 150


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_for_logged_searches(spark, folder):
    base = data_dir(folder)
    rows = P.suggest_search_words(spark, base).collect()
    misses = {r.word: r.misses for r in P.search_miss_words(spark, base).collect()}
    assert {r.word: r.misses for r in rows} == misses and len(rows) == len(misses)
    index = P.read_index(spark, P.ensure_index(spark, base))
    terms = {r.term: r.df for r in index["term_stats"].collect()}
    for row in random.Random(1).sample(sorted(rows, key=lambda r: r.word), min(60, len(rows))):
        best = closest(row.word, terms)
        assert (row.suggestion, row.distance) == ((best[2], best[0]) if best else (None, None)), row
        assert best or row.url is None
    searches = spark.createDataFrame([(i, r.suggestion) for i, r in enumerate(rows) if r.suggestion], "query_id long, word string")
    top = P.S.top_docs_per_term(searches.selectExpr("word AS term"), index["postings"], index["documents"], index["corpus"], 1)
    urls = {r.term: r.url for r in top.collect()}
    assert all(r.url == urls[r.suggestion] for r in rows if r.suggestion)
