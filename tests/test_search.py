"""Keyword parsing, tokenizers, the saved index and BM25 search."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter

from adpulse.operators import search as S
from adpulse.plans import search as P
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("parse_keyword_lines", P.KEYWORD_ROWS_SQL),
    ("keyword_documents", P.KEYWORD_DOCUMENTS_SQL),
    ("tokenize_words", P.WORD_TERMS_SQL),
    ("tokenize_fine", P.FINE_TERMS_SQL),
    ("build_inverted_index", P.CELL_POSTINGS_SQL),
    ("term_document_frequency", P.TERM_DOCUMENT_FREQUENCY_SQL),
    ("document_lengths", P.DOCUMENT_LENGTHS_SQL),
    ("corpus_summary", P.CORPUS_SUMMARY_SQL),
    ("index_corpus", P.INDEX_POSTINGS_SQL),
    ("append_to_index", P.INDEX_POSTINGS_SQL),
    ("match_terms", P.MATCHED_TERMS_SQL),
    ("search_top_k", P.SEARCH_TOP_K_SQL),
    ("search_best_url", P.SEARCH_BEST_URL_SQL),
    ("popular_search_words", P.POPULAR_SEARCH_WORDS_SQL),
    ("search_miss_words", P.SEARCH_MISS_WORDS_SQL),
    ("search_hit_rate_daily", P.SEARCH_HIT_RATE_DAILY_SQL),
    ("duplicate_keyword_urls", P.DUPLICATE_KEYWORD_URLS_SQL),
    ("related_keywords", P.RELATED_KEYWORDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    base = data_dir(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), sql)


# Made-up keyword rows in the shape of a keyword file: a URL, then keywords.
ROWS = [
    "a.example.com,alpha,搜索,地图,搜,ABC,搜索引擎",
    "b.example.com,beta,邮箱,mail,浏览器",
    "c.example.com,视频,浏览器,游戏,音乐",
    "d.example.com,购物,618,商店,支付,快递,衣服",
]


def _lines(spark, rows, path="/kw/one.csv"):
    return spark.createDataFrame([(path, i + 1, r) for i, r in enumerate(rows)],
                                 "path string, line_no bigint, line string")


def test_cells_and_bm25_by_hand(spark):
    rows = S.parse_keyword_lines(_lines(spark, ROWS))
    postings = S.cell_postings(rows)
    summary = S.corpus_summary(postings).first()
    assert (summary.n_docs, summary.avgdl) == (4, 6.0)
    docs = S.keyword_documents(rows).join(S.document_lengths(postings), S.DOC_KEY)
    stats = S.corpus_summary(postings)
    words = spark.createDataFrame([("搜索",), ("618",), ("浏览器",), ("abc",)], "term string")
    top = {(r.term, r.rank): (r.url, r.score)
           for r in S.top_docs_per_term(words, postings, docs, stats).collect()}
    assert top[("搜索", 1)] == ("a.example.com", 0.512329)
    assert top[("abc", 1)] == ("a.example.com", 0.512329)
    assert top[("618", 1)] == ("d.example.com", 0.512329)
    assert top[("浏览器", 1)] == ("b.example.com", 0.338121)
    assert top[("浏览器", 2)] == ("c.example.com", 0.338121)


def test_fine_tokens_with_dictionary(spark):
    rows = S.parse_keyword_lines(_lines(spark, ROWS + ["e.example.com,浏览,x-y.z@w"]))
    docs = S.keyword_documents(rows)
    got = {(r.term, r.line_no): r.tf for r in S.tokenize_fine(docs, S.han_dictionary(rows)).collect()}
    assert got[("浏览", 2)] == 1 and got[("浏览", 3)] == 1
    assert got[("搜索", 1)] == 2
    assert got[("搜索引擎", 1)] == 1
    assert ("搜", 1) in got
    assert got[("example", 1)] == 1 and got[("a.example.com", 1)] == 1
    assert got[("x-y.z@w", 5)] == 1


def test_csv_quotes_bom_and_carriage_return(spark):
    # Made-up lines exercising quoting and file-edge bytes.
    lines = ["﻿u1,\"a, b\",c\r", "u2,\"say \"\"hi\"\"\",,x", "", "u3,\"open, end", "u4"]
    got = {r.line_no: r.cells for r in S.parse_keyword_lines(_lines(spark, lines)).collect()}
    assert got == {1: ["u1", "a, b", "c"], 2: ["u2", 'say "hi"', "", "x"],
                   4: ["u3", "open, end"], 5: ["u4"]}


def test_append_keeps_scores(spark, scratch):
    lines = _lines(spark, ROWS)
    index_dir = os.path.join(scratch, "index")
    P.index_keyword_lines(spark, lines, index_dir)
    before = {name: sorted(map(tuple, df.collect())) for name, df in P.read_index(spark, index_dir).items()}
    P.index_keyword_lines(spark, lines, index_dir, mode="append")
    after = {name: sorted(map(tuple, df.collect())) for name, df in P.read_index(spark, index_dir).items()}
    assert before == after
    P.index_keyword_lines(spark, _lines(spark, ROWS[:2], path="/kw/two.csv"), index_dir, mode="append")
    grown = P.read_index(spark, index_dir)
    assert grown["corpus"].first().n_docs == 6


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_distinct_search_words_within_bound(spark, folder):
    base = data_dir(folder)
    exact = dict(duck(base).execute(
        "SELECT strftime(search_ts, '%Y-%m-%d'), count(DISTINCT word) FROM search_log GROUP BY 1").fetchall())
    got = {r.day: r.words_est for r in P.approx_distinct_search_words(spark, base).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_keyword_files_from_a_folder(spark, scratch):
    from adpulse.sources.files import read_keyword_files
    folder = os.path.join(scratch, "kw")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("\ufeff" + "\n".join(ROWS[:2]) + "\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write(ROWS[2] + "\r\n\n" + ROWS[3])
    lines = read_keyword_files(spark, folder)
    got = {(os.path.basename(r.path), r.line_no): r.cells
           for r in S.parse_keyword_lines(lines).collect()}
    assert got == {("a.csv", 1): ROWS[0].split(","), ("a.csv", 2): ROWS[1].split(","),
                   ("b.csv", 1): ROWS[2].split(","), ("b.csv", 3): ROWS[3].split(",")}
    docs = S.keyword_documents(S.parse_keyword_lines(lines))
    assert S.tokenize_corpus(docs, "words").where("term = 'alpha'").count() == 1


@pytest.mark.parametrize("table", ["documents", "term_stats", "corpus", "commits"])
def test_failed_append_is_completed_by_the_next(spark, scratch, monkeypatch, table):
    """Stopped before any of its writes, an append leaves the index as it was."""
    index_dir = os.path.join(scratch, "index")
    P.index_keyword_lines(spark, _lines(spark, ROWS[:2]), index_dir)
    tables = lambda folder: {name: sorted(map(tuple, df.collect())) for name, df in P.read_index(spark, folder).items()}
    before = tables(index_dir)
    write = DataFrameWriter.parquet

    def stop(self, path, *args, **kwargs):
        if path.endswith(table):
            raise RuntimeError("stopped for the test")
        write(self, path, *args, **kwargs)

    def no_marker(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as broken:
        if table == "commits":
            broken.setattr(P.Markers, "add", no_marker)
        else:
            broken.setattr(DataFrameWriter, "parquet", stop)
        with pytest.raises(RuntimeError):
            P.index_keyword_lines(spark, _lines(spark, ROWS), index_dir, mode="append")
    assert tables(index_dir) == before
    P.index_keyword_lines(spark, _lines(spark, ROWS), index_dir, mode="append")
    at_once = os.path.join(scratch, "at_once")
    P.index_keyword_lines(spark, _lines(spark, ROWS), at_once)
    assert tables(index_dir) == tables(at_once)


def test_index_is_shared_while_its_input_is_unchanged(spark, scratch):
    path = os.path.join(scratch, "keyword_lines.parquet")
    _lines(spark, ROWS).write.parquet(path)
    first = P.ensure_index(spark, scratch)
    assert P.ensure_index(spark, scratch) == first
    _lines(spark, ROWS[:1], "/kw/new.csv").write.mode("append").parquet(path)
    second = P.ensure_index(spark, scratch)
    assert second != first and P.read_index(spark, second)["documents"].count() == 5
