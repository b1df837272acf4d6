"""Keyword indexing and search jobs."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.clicks import epoch_ms, utc_day
from adpulse.operators import search as S
from adpulse.operators.reports import approx_distinct
from adpulse.operators.suggest import closest_terms
from adpulse.session import checkpoint_root, cut_lineage, run_path
from adpulse.sources.commits import Markers, file_system, new_name
from adpulse.sources.files import read_keyword_files
from adpulse.sources.tables import read_table, table_path

APPEND = "append"
INDEX_COLUMNS = {
    "documents": ["path", "line_no", "url", "dl"],
    "postings": ["term", "path", "line_no", "tf"],
    "term_stats": ["term", "df", "cf"],
    "corpus": ["n_docs", "avgdl"],
}


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return S.parse_keyword_lines(read_table(spark, base, "keyword_lines"))


def parse_keyword_lines(spark: SparkSession, base: str) -> DataFrame:
    """Cells of every non-empty keyword CSV line."""
    return _rows(spark, base)


def keyword_documents(spark: SparkSession, base: str) -> DataFrame:
    """One document per keyword row: its URL and the whole row as text."""
    return S.keyword_documents(_rows(spark, base))


def tokenize_words(spark: SparkSession, base: str) -> DataFrame:
    """Word and number terms of every keyword document."""
    return S.tokenize_words(keyword_documents(spark, base))


def tokenize_fine(spark: SparkSession, base: str) -> DataFrame:
    """Fine terms with a dictionary of the corpus's 2-4 character Han cells."""
    rows = _rows(spark, base)
    return S.tokenize_fine(S.keyword_documents(rows), S.han_dictionary(rows))


def build_inverted_index(spark: SparkSession, base: str) -> DataFrame:
    """Postings with one term per non-empty keyword cell."""
    return S.cell_postings(_rows(spark, base))


def term_document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Documents and occurrences per cell term."""
    return S.term_document_frequency(build_inverted_index(spark, base))


def document_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Length in cell terms of every document."""
    return S.document_lengths(build_inverted_index(spark, base))


def corpus_summary(spark: SparkSession, base: str) -> DataFrame:
    """Document count, mean length, distinct terms and postings."""
    return S.corpus_summary(build_inverted_index(spark, base))


# ---------------------------------------------------------------- the index

def _generations(spark: SparkSession, index_dir: str) -> tuple[int, list[str]]:
    """The next generation's number, and the folders of those that make up
    the index: the last complete one and what was appended since."""
    committed = Markers(spark, os.path.join(index_dir, "commits")).read()
    current: list[str] = []
    for key, name in sorted(committed.items()):
        current = [*(current if key.endswith(APPEND) else []), os.path.join(index_dir, "generations", name)]
    return len({key.split("-")[0] for key in committed}), current


def write_index(spark: SparkSession, docs: DataFrame, postings: DataFrame, index_dir: str,
                mode: str = "overwrite") -> None:
    """Save an index built from ``docs`` (path, line_no, url) and their
    ``postings`` (term, path, line_no, tf).

    ``mode="overwrite"`` replaces any earlier index.  ``mode="append"``
    adds only documents whose (path, line_no) is not indexed yet.

    Each call writes a generation of its own, which counts once its marker
    exists.  A call that fails on the way leaves the index as it was, and
    repeating it indexes everything that is missing.
    """
    if mode not in ("overwrite", APPEND):
        raise ValueError(f"unknown mode {mode!r}")
    number, earlier = _generations(spark, index_dir)
    earlier = earlier if mode == APPEND else []
    if earlier:
        postings = postings.join(_read_generations(spark, earlier, "documents").select(*S.DOC_KEY), S.DOC_KEY, "left_anti")
    name = new_name()
    folder = os.path.join(index_dir, "generations", name)
    # Range-partitioned and sorted by term: a literal term lookup reads
    # only the row groups whose min/max statistics can hold it.
    (postings.select(*INDEX_COLUMNS["postings"]).repartitionByRange("term").sortWithinPartitions("term")
     .write.parquet(os.path.join(folder, "postings")))
    # All else follows from the saved postings, so texts are tokenized once.
    saved = spark.read.parquet(os.path.join(folder, "postings"))
    (docs.join(S.document_lengths(saved), S.DOC_KEY).select(*INDEX_COLUMNS["documents"])
     .write.parquet(os.path.join(folder, "documents")))
    term_stats = S.term_document_frequency(saved)
    if earlier:
        term_stats = (term_stats.unionByName(_read_generations(spark, earlier[-1:], "term_stats"))
                      .groupBy("term").agg(F.sum("df").alias("df"), F.sum("cf").alias("cf")))
    term_stats.write.parquet(os.path.join(folder, "term_stats"))
    (_read_generations(spark, [*earlier, folder], "documents").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))
     .write.parquet(os.path.join(folder, "corpus")))
    key = f"{number:08d}-{mode}"
    markers = Markers(spark, os.path.join(index_dir, "commits"))
    markers.add(key, name)
    if mode == APPEND and markers.read()[key] != name:
        raise RuntimeError(f"another run appended to {index_dir} at the same time; repeat this one")


def _read_generations(spark: SparkSession, folders: list[str], table: str) -> DataFrame:
    return spark.read.parquet(*(os.path.join(folder, table) for folder in folders)).select(*INDEX_COLUMNS[table])


def read_index(spark: SparkSession, index_dir: str) -> dict[str, DataFrame]:
    """The tables of a saved keyword index.  Statistics are those of the last
    generation, which cover the whole index."""
    _, folders = _generations(spark, index_dir)
    if not folders:
        raise FileNotFoundError(f"{index_dir} holds no complete index")
    return {name: _read_generations(spark, folders if name in ("documents", "postings") else folders[-1:], name)
            for name in INDEX_COLUMNS}


def index_keyword_lines(spark: SparkSession, lines: DataFrame, index_dir: str,
                        mode: str = "overwrite", dictionary: DataFrame | None = None) -> None:
    """The indexing job over a table of keyword CSV lines."""
    docs = S.keyword_documents(S.parse_keyword_lines(lines))
    postings = S.tokenize_fine(docs, dictionary)
    write_index(spark, docs, postings, index_dir, mode)


def index_keyword_files(spark: SparkSession, folder: str, index_dir: str,
                        mode: str = "overwrite", dictionary: DataFrame | None = None) -> None:
    """The indexing job over a folder of keyword CSV files."""
    index_keyword_lines(spark, read_keyword_files(spark, folder), index_dir, mode, dictionary)


def ensure_index(spark: SparkSession, base: str) -> str:
    """The folder of the index of ``base``'s keyword lines, which all searches
    share.  It is built anew when the files of the table have changed."""
    fs, path = file_system(spark, table_path(base, "keyword_lines"))
    files, seen = fs.listFiles(path, True), []
    while files.hasNext():
        file = files.next()
        seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    version = hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()
    index_dir = os.path.join(checkpoint_root(spark), "adpulse", "keyword_indexes", version)
    if not _generations(spark, index_dir)[1]:
        index_keyword_lines(spark, read_table(spark, base, "keyword_lines"), index_dir)
    return index_dir


def index_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Runs the indexing job and returns the saved postings."""
    index_dir = run_path(spark, "keyword_index")
    index_keyword_lines(spark, read_table(spark, base, "keyword_lines"), index_dir)
    return read_index(spark, index_dir)["postings"]


def append_to_index(spark: SparkSession, base: str) -> DataFrame:
    """Indexes the keyword lines, appends them again, returns the postings."""
    index_dir = run_path(spark, "keyword_index")
    lines = read_table(spark, base, "keyword_lines")
    index_keyword_lines(spark, lines, index_dir)
    index_keyword_lines(spark, lines, index_dir, mode="append")
    return read_index(spark, index_dir)["postings"]


# ------------------------------------------------------------------- search

def _searches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "search_log")


def _top(spark: SparkSession, base: str, searches: DataFrame, k: int = 10) -> DataFrame:
    index = read_index(spark, ensure_index(spark, base))
    words = searches.select(F.col("word").alias("term"))
    return S.top_docs_per_term(words, index["postings"], index["documents"], index["corpus"], k,
                               index["term_stats"])


def match_terms(spark: SparkSession, base: str) -> DataFrame:
    """Documents holding exactly each logged search word."""
    index = read_index(spark, ensure_index(spark, base))
    return S.match_terms(_searches(spark, base), index["postings"])


def search_top_k(spark: SparkSession, base: str) -> DataFrame:
    """The ten best documents per logged search by BM25."""
    searches = _searches(spark, base)
    return S.search_top_k(searches, _top(spark, base, searches))


def search_best_url(spark: SparkSession, base: str) -> DataFrame:
    """The best URL per logged search, or not_found."""
    searches = _searches(spark, base)
    return S.search_best_url(searches, _top(spark, base, searches, k=1))


def popular_search_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The twenty most frequent search words per day."""
    from pyspark.sql import Window
    counts = (_searches(spark, base).where(F.col("word").isNotNull())
              .groupBy(utc_day(epoch_ms(F.col("search_ts"))).alias("day"), "word")
              .agg(F.count(F.lit(1)).alias("searches")))
    order = Window.partitionBy("day").orderBy(F.desc("searches"), "word")
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("day", "rank", "word", "searches"))


def search_miss_words(spark: SparkSession, base: str) -> DataFrame:
    """Searched words that found nothing, with their counts."""
    searches = _searches(spark, base)
    answers = search_best_url(spark, base).where(F.col("status") == "not_found")
    return (searches.where(F.col("word").isNotNull()).join(answers, "query_id")
            .groupBy("word").agg(F.count(F.lit(1)).alias("misses")))


def suggest_search_words(spark: SparkSession, base: str) -> DataFrame:
    """The closest indexed term for every searched word that found nothing,
    and the page that a search for it finds."""
    index = read_index(spark, ensure_index(spark, base))
    misses = cut_lineage(search_miss_words(spark, base))
    close = cut_lineage(closest_terms(misses, index["term_stats"]))
    pages = S.top_docs_per_term(close.select(F.col("suggestion").alias("term")), index["postings"], index["documents"],
                                index["corpus"], 1, index["term_stats"])
    return (misses.join(close, "word", "left")
            .join(pages.select(F.col("term").alias("suggestion"), "url"), "suggestion", "left")
            .select("word", "misses", "suggestion", "distance", "url"))


def search_hit_rate_daily(spark: SparkSession, base: str) -> DataFrame:
    """Share of searches per day that found a URL."""
    searches = _searches(spark, base)
    answers = search_best_url(spark, base)
    return (searches.join(answers, "query_id")
            .groupBy(utc_day(epoch_ms(F.col("search_ts"))).alias("day"))
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.count(F.when(F.col("status") == "ok", True)).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("searches")))


def duplicate_keyword_urls(spark: SparkSession, base: str) -> DataFrame:
    """URLs heading two or more keyword rows."""
    rows = _rows(spark, base).select(F.get("cells", 0).alias("url"), "path")
    return (rows.groupBy("url").agg(F.count(F.lit(1)).alias("line_rows"),
                                    F.countDistinct("path").alias("files"))
            .where(F.col("line_rows") >= 2))


def related_keywords(spark: SparkSession, base: str) -> DataFrame:
    """For each keyword, the five that most often stand in the same rows."""
    return S.related_keywords(_rows(spark, base))


def approx_distinct_search_words(spark: SparkSession, base: str) -> DataFrame:
    """Sketch estimate of distinct search words per day."""
    return (_searches(spark, base)
            .groupBy(utc_day(epoch_ms(F.col("search_ts"))).alias("day"))
            .agg(approx_distinct("word").alias("words_est")))


# Reference SQL (DuckDB).

KEYWORD_ROWS_SQL = r"""
SELECT path, line_no,
       list_transform(regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*(?:"|$))?[^,]*)', 1),
         lambda c: CASE WHEN starts_with(c, '"')
                   THEN replace(regexp_extract(c, '^"((?:[^"]|"")*)"?', 1), '""', '"')
                        || regexp_extract(c, '^"(?:[^"]|"")*"?(.*)$', 1)
                   ELSE c END) AS cells
FROM (SELECT path, line_no,
             regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS line
      FROM keyword_lines)
WHERE line <> ''
"""

KEYWORD_DOCUMENTS_SQL = f"""
SELECT path, line_no, cells[1] AS url, array_to_string(cells, ',') AS text
FROM ({KEYWORD_ROWS_SQL})
"""

WORD_TERMS_SQL = f"""
SELECT term, path, line_no, count(*) AS tf FROM (
  SELECT path, line_no, unnest(regexp_extract_all(lower(text), '\\p{{Latin}}+|[0-9]+')) AS term
  FROM ({KEYWORD_DOCUMENTS_SQL})) GROUP BY ALL
"""


def _fine_terms_sql(with_dictionary: bool) -> str:
    dictionary = f"""
  UNION ALL
  SELECT path, line_no, s AS term FROM (
    SELECT path, line_no, run, len(run) AS n FROM runs) r,
    LATERAL (SELECT substr(r.run, st, k) AS s
             FROM range(2, least(4, r.n - 1) + 1) AS a(k), range(1, r.n - k + 2) AS b(st)) x
  WHERE s IN (SELECT DISTINCT lower(c) FROM ({KEYWORD_ROWS_SQL}), unnest(cells) AS u(c)
              WHERE regexp_full_match(lower(c), '\\p{{Han}}{{2,4}}'))""" if with_dictionary else ""
    return f"""
WITH d AS (SELECT path, line_no, lower(text) AS t FROM ({KEYWORD_DOCUMENTS_SQL})),
runs AS (SELECT path, line_no, unnest(regexp_extract_all(t, '\\p{{Han}}+')) AS run FROM d),
occ AS (
  SELECT path, line_no, unnest(regexp_extract_all(t, '\\p{{Latin}}+|[0-9]+')) AS term FROM d
  UNION ALL
  SELECT path, line_no, unnest(regexp_extract_all(t, '[a-z0-9]+(?:[#&+.@_-][a-z0-9]+)+')) FROM d
  UNION ALL
  SELECT path, line_no, run FROM runs{dictionary}
)
SELECT term, path, line_no, count(*) AS tf FROM occ GROUP BY ALL
"""


FINE_TERMS_SQL = _fine_terms_sql(True)
INDEX_POSTINGS_SQL = _fine_terms_sql(False)

CELL_POSTINGS_SQL = f"""
SELECT lower(c) AS term, path, line_no, count(*) AS tf
FROM ({KEYWORD_ROWS_SQL}), unnest(cells) AS u(c) WHERE c <> '' GROUP BY ALL
"""

TERM_DOCUMENT_FREQUENCY_SQL = f"""
SELECT term, count(*) AS df, sum(tf) AS cf FROM ({CELL_POSTINGS_SQL}) GROUP BY term
"""

DOCUMENT_LENGTHS_SQL = f"""
SELECT path, line_no, sum(tf) AS dl FROM ({CELL_POSTINGS_SQL}) GROUP BY ALL
"""

CORPUS_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({DOCUMENT_LENGTHS_SQL})) AS n_docs,
       (SELECT avg(dl) FROM ({DOCUMENT_LENGTHS_SQL})) AS avgdl,
       (SELECT count(DISTINCT term) FROM ({CELL_POSTINGS_SQL})) AS n_terms,
       (SELECT count(*) FROM ({CELL_POSTINGS_SQL})) AS n_postings
"""

MATCHED_TERMS_SQL = f"""
SELECT s.query_id, p.path, p.line_no, p.tf
FROM search_log s JOIN ({INDEX_POSTINGS_SQL}) p ON p.term = s.word
"""

SEARCH_TOP_K_SQL = f"""
WITH p AS ({INDEX_POSTINGS_SQL}),
docs AS (SELECT path, line_no, sum(tf) AS dl FROM p GROUP BY ALL),
stats AS (SELECT count(*) AS n_docs, avg(dl) AS avgdl FROM docs),
df AS (SELECT term, count(*) AS df FROM p GROUP BY term),
scored AS (
  SELECT s.query_id, p.path, p.line_no,
         round(ln(1 + (n_docs - df + 0.5) / (df + 0.5)) * tf
               / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl)), 6) AS score
  FROM search_log s JOIN p ON p.term = s.word JOIN df USING (term)
  JOIN docs USING (path, line_no), stats
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_id
                  ORDER BY score DESC, path, line_no) AS INTEGER) AS rank FROM scored)
SELECT query_id, rank, path, line_no, d.url, score
FROM ranked JOIN ({KEYWORD_DOCUMENTS_SQL}) d USING (path, line_no) WHERE rank <= 10
"""

SEARCH_BEST_URL_SQL = f"""
SELECT s.query_id, CASE WHEN t.url IS NULL AND t.query_id IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       t.url
FROM search_log s LEFT JOIN (SELECT query_id, url FROM ({SEARCH_TOP_K_SQL}) WHERE rank = 1) t
USING (query_id)
"""

POPULAR_SEARCH_WORDS_SQL = """
SELECT day, rank, word, searches FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY searches DESC, word) AS INTEGER) AS rank
  FROM (SELECT strftime(timezone('UTC', search_ts), '%Y-%m-%d') AS day, word, count(*) AS searches
        FROM search_log WHERE word IS NOT NULL GROUP BY ALL))
WHERE rank <= 20
"""

SEARCH_MISS_WORDS_SQL = f"""
SELECT s.word, count(*) AS misses FROM search_log s
JOIN ({SEARCH_BEST_URL_SQL}) b USING (query_id)
WHERE b.status = 'not_found' AND s.word IS NOT NULL GROUP BY s.word
"""

SEARCH_HIT_RATE_DAILY_SQL = f"""
SELECT strftime(timezone('UTC', search_ts), '%Y-%m-%d') AS day, count(*) AS searches,
       count(*) FILTER (WHERE status = 'ok') AS hits,
       count(*) FILTER (WHERE status = 'ok') / count(*) AS hit_rate
FROM search_log JOIN ({SEARCH_BEST_URL_SQL}) USING (query_id) GROUP BY 1
"""

DUPLICATE_KEYWORD_URLS_SQL = f"""
SELECT cells[1] AS url, count(*) AS line_rows, count(DISTINCT path) AS files
FROM ({KEYWORD_ROWS_SQL}) GROUP BY 1 HAVING count(*) >= 2
"""

RELATED_KEYWORDS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS id, cells FROM (SELECT DISTINCT cells FROM ({KEYWORD_ROWS_SQL}))),
w AS (SELECT DISTINCT id, word FROM (SELECT id, trim(lower(unnest(cells[2:])), ' ') AS word FROM r) WHERE word <> ''),
n AS (SELECT word, count(*) AS n FROM w GROUP BY word),
p AS (SELECT a.word AS keyword, b.word AS related, count(*) AS together
      FROM w a JOIN w b ON a.id = b.id AND a.word <> b.word GROUP BY ALL HAVING count(*) >= 2),
s AS (SELECT keyword, related, together, together / (a.n + b.n - together) AS strength
      FROM p JOIN n a ON a.word = keyword JOIN n b ON b.word = related)
SELECT keyword, row_number() OVER (PARTITION BY keyword ORDER BY strength DESC, together DESC, related) AS rank,
       related, together, strength
FROM s QUALIFY rank <= 5
"""
