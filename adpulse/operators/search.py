"""Keyword index: documents, tokens, postings, statistics and BM25 search.

The index is three tables: documents (path, line_no, url, dl), postings
(term, path, line_no, tf) stored range-partitioned and sorted by term, and
per-term document frequencies, with the corpus figures (n_docs, avgdl).

Search rewrite: a document's BM25 score for a word does not depend on who
searched, so ranking runs once per distinct searched word, and searches
join the per-word top-k.  A word searched a million times is ranked once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import text as X
from adpulse.session import cut_lineage

K1 = 1.2
B = 0.75
DOC_KEY = ["path", "line_no"]


def parse_keyword_lines(lines: DataFrame) -> DataFrame:
    """(path, line_no, cells) for every non-empty line."""
    cleaned = lines.select("path", "line_no", X.clean_line(F.col("line")).alias("line"))
    return (cleaned.where(F.length("line") > 0)
            .select("path", "line_no", X.csv_cells(F.col("line")).alias("cells")))


def keyword_documents(rows: DataFrame) -> DataFrame:
    """(path, line_no, url, text): the first cell and the whole row."""
    return rows.select("path", "line_no", F.get("cells", 0).alias("url"),
                       F.array_join("cells", ",").alias("text"))


def _count(occurrences: DataFrame) -> DataFrame:
    # Rows of one document sit in one task, so the map-side partial
    # aggregate already yields its term frequencies; one row per posting
    # crosses the shuffle.
    return (occurrences.where(F.col("term").isNotNull() & (F.length("term") > 0))
            .groupBy("term", *DOC_KEY).agg(F.count(F.lit(1)).alias("tf")))


def _occurrences(docs: DataFrame, pattern: str) -> DataFrame:
    return docs.select(*DOC_KEY, F.explode(X.terms(F.lower("text"), pattern)).alias("term"))


def tokenize_words(docs: DataFrame) -> DataFrame:
    """(term, path, line_no, tf): lower-case words and numbers."""
    return _count(_occurrences(docs, X.WORD_PATTERN))


def han_dictionary(rows: DataFrame) -> DataFrame:
    """(word): distinct lower-cased cells of 2 to 4 Han characters."""
    return (rows.select(F.explode(F.transform("cells", F.lower)).alias("word"))
            .where(F.col("word").rlike(X.HAN_WORD_PATTERN)).distinct())


def fine_occurrences(docs: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """(path, line_no, term) occurrences of the fine analyzer: words and
    numbers, compounds, whole Han runs and, inside each run, every
    occurrence of a shorter dictionary word."""
    lowered = docs.select(*DOC_KEY, F.lower("text").alias("t"))
    words = lowered.select(*DOC_KEY, F.explode(X.terms(F.col("t"), X.WORD_PATTERN)).alias("term"))
    compounds = lowered.select(*DOC_KEY, F.explode(X.terms(F.col("t"), X.COMPOUND_PATTERN)).alias("term"))
    runs = lowered.select(*DOC_KEY, F.explode(X.terms(F.col("t"), X.HAN_RUN_PATTERN)).alias("term"))
    out = words.unionByName(compounds).unionByName(runs)
    if dictionary is not None:
        subs = runs.select(*DOC_KEY, F.explode(X.han_substrings(F.col("term"))).alias("term"))
        known = dictionary.select(F.col("word").alias("term"))
        out = out.unionByName(subs.join(known, "term", "left_semi"))
    return out


def tokenize_fine(docs: DataFrame, dictionary: DataFrame | None = None) -> DataFrame:
    """(term, path, line_no, tf) of the fine analyzer."""
    return _count(fine_occurrences(docs, dictionary))


def cell_postings(rows: DataFrame) -> DataFrame:
    """(term, path, line_no, tf): every non-empty cell lower-cased is a term."""
    cells = rows.select(*DOC_KEY, F.explode(F.transform("cells", F.lower)).alias("term"))
    return _count(cells)


def tokenize_corpus(docs: DataFrame, mode: str = "fine", rows: DataFrame | None = None,
                    dictionary: DataFrame | None = None) -> DataFrame:
    """(term, path, line_no, tf) in one of three modes.

    ``cells``: every non-empty cell lower-cased (needs the parsed ``rows``);
    ``words``: Latin words and numbers; ``fine``: words, numbers, compounds,
    Han runs and, with a ``dictionary`` (word), the dictionary words inside
    each Han run.
    """
    if mode == "cells":
        if rows is None:
            raise ValueError("cells mode needs the parsed rows")
        return cell_postings(rows)
    if mode == "words":
        return tokenize_words(docs)
    if mode == "fine":
        return tokenize_fine(docs, dictionary)
    raise ValueError(f"unknown mode {mode!r}")


def term_document_frequency(postings: DataFrame) -> DataFrame:
    """(term, df, cf)."""
    return postings.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("cf"))


def document_lengths(postings: DataFrame) -> DataFrame:
    """(path, line_no, dl) for documents with at least one term."""
    return postings.groupBy(*DOC_KEY).agg(F.sum("tf").alias("dl"))


def corpus_summary(postings: DataFrame) -> DataFrame:
    """One row: n_docs, avgdl, n_terms, n_postings."""
    docs = document_lengths(postings).agg(
        F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))
    terms = term_document_frequency(postings).agg(
        F.count(F.lit(1)).alias("n_terms"), F.sum("df").alias("n_postings"))
    none_l, none_d = F.lit(None).cast("bigint"), F.lit(None).cast("double")
    both = (docs.select("n_docs", "avgdl", none_l.alias("n_terms"), none_l.alias("n_postings"))
            .unionByName(terms.select(none_l.alias("n_docs"), none_d.alias("avgdl"),
                                      "n_terms", "n_postings")))
    return both.agg(F.coalesce(F.max("n_docs"), F.lit(0)).alias("n_docs"),
                    F.max("avgdl").alias("avgdl"),
                    F.coalesce(F.max("n_terms"), F.lit(0)).alias("n_terms"),
                    F.coalesce(F.max("n_postings"), F.lit(0)).alias("n_postings"))


def match_terms(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """(query_id, path, line_no, tf): postings whose term equals the word
    exactly (not trimmed, split or lower-cased)."""
    return (searches.select("query_id", F.col("word").alias("term"))
            .join(postings, "term").select("query_id", *DOC_KEY, "tf"))


def bm25(tf, df, dl, n_docs, avgdl, k1: float = K1, b: float = B):
    """BM25 (Robertson and Zaragoza, 2009) with the non-negative idf
    ln(1 + (N - df + 0.5) / (df + 0.5))."""
    idf = F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))
    return idf * tf / (tf + F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * dl / avgdl))


def top_docs_per_term(words: DataFrame, postings: DataFrame, docs: DataFrame,
                      stats: DataFrame, k: int = 10,
                      term_stats: DataFrame | None = None) -> DataFrame:
    """(term, rank, path, line_no, url, score): the k best documents for
    every term in ``words`` (one column ``term``), scores rounded to six
    places; ties by path then line_no.  ``term_stats`` (term, df) are the
    index's saved document frequencies; without them df is counted from
    the matching postings."""
    wanted = words.select("term").distinct()
    hits = postings.join(wanted, "term", "left_semi")
    if term_stats is None:
        df = term_document_frequency(hits).select("term", "df")
    else:
        df = term_stats.join(wanted, "term", "left_semi").select("term", "df")
    # The corpus figures are one row: read them as scalar subqueries.
    n_docs = stats.select("n_docs").scalar()
    avgdl = stats.select("avgdl").scalar()
    scored = hits.join(df, "term").join(docs.select(*DOC_KEY, "url", "dl"), DOC_KEY)
    score = F.round(bm25(F.col("tf"), F.col("df"), F.col("dl"), n_docs, avgdl), 6)
    order = Window.partitionBy("term").orderBy(F.desc("score"), "path", "line_no")
    return (scored.withColumn("score", score)
            .withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("term", "rank", *DOC_KEY, "url", "score"))


def search_top_k(searches: DataFrame, top: DataFrame) -> DataFrame:
    """(query_id, rank, path, line_no, url, score) from the per-term top-k."""
    return (searches.select("query_id", F.col("word").alias("term")).join(top, "term")
            .select("query_id", "rank", *DOC_KEY, "url", "score"))


def search_best_url(searches: DataFrame, top: DataFrame) -> DataFrame:
    """(query_id, status, url): the rank-1 URL, or 'not_found'."""
    best = top.where(F.col("rank") == 1).select("term", "url", F.lit(True).alias("hit"))
    joined = searches.select("query_id", F.col("word").alias("term")).join(best, "term", "left")
    return joined.select("query_id",
                         F.when(F.col("hit"), "ok").otherwise("not_found").alias("status"),
                         F.when(F.col("hit"), F.col("url")).alias("url"))


def related_keywords(rows: DataFrame, k: int = 5, least: int = 2) -> DataFrame:
    """(keyword, rank, related, together, strength): the ``k`` keywords that
    most often stand in the same rows as each keyword.

    Strength is the share of the rows with either keyword that hold both.
    Only pairs found in ``least`` or more rows count, so keywords of fewer
    rows are dropped before pairs are made.  Pairs are made row by row and
    added up in each task first; a row is one line of a file.
    """
    cells = F.slice("cells", F.lit(2), F.greatest(F.size("cells") - 1, F.lit(0)))
    words = F.array_distinct(F.transform(cells, lambda c: F.trim(F.lower(c))))
    numbered = rows.select("cells").distinct().select(F.monotonically_increasing_id().alias("row"), words.alias("words"))
    # Saved, so that the row numbers stay what they are.
    held = cut_lineage(numbered.select("row", F.explode("words").alias("word")).where(F.col("word") != ""))
    known = held.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    by_row = held.join(known, "word").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("words"))
    first = by_row.select("words", F.posexplode("words").alias("at", "a"))
    pairs = (first.select("a", F.explode(F.slice("words", F.col("at") + 2, F.size("words"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")).where(F.col("together") >= least))
    strength = F.col("together") / (F.col("a.n") + F.col("b.n") - F.col("together"))
    both = pairs.select("together", strength.alias("strength"), F.explode(F.array(
        F.struct(F.col("a.word").alias("keyword"), F.col("b.word").alias("related")),
        F.struct(F.col("b.word").alias("keyword"), F.col("a.word").alias("related")))).alias("p"))
    order = Window.partitionBy("keyword").orderBy(F.desc("strength"), F.desc("together"), "related")
    return (both.select("p.*", "together", "strength").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("keyword", "rank", "related", "together", "strength"))
