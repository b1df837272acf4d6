"""Keyword searches answered with ads: find ads by the searched word, then
rank them by score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.operators import search as S
from adpulse.plans import serving
from adpulse.session import run_path
from adpulse.sources.tables import read_table


def ad_terms(catalog: DataFrame) -> DataFrame:
    """(term, ad_id): the fine terms of each ad's name and of each label."""
    texts = catalog.select(F.lit("ads").alias("path"), F.col("ad_id").alias("line_no"),
                           F.explode(F.array("name", "label")).alias("text"))
    return S.tokenize_fine(texts).select("term", F.col("line_no").alias("ad_id"))


def search_ads(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` best-scoring ads for each search whose word, as typed, is a
    term of an ad.  The catalog's term index is saved first; each term is
    ranked once, so a frequent word meets at most ``k`` ads a search."""
    catalog = serving.label_catalog(spark, base)
    index = run_path(spark, "ad-terms")
    ad_terms(catalog).write.parquet(index)
    scored = (serving.score_ads(spark, base).select("ad_id", "score")
              .join(catalog.select("ad_id", "url").distinct(), "ad_id"))
    best_first = Window.partitionBy("term").orderBy(F.desc("score"), "ad_id")
    best = (spark.read.parquet(index).join(scored, "ad_id")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k))
    return (read_table(spark, base, "search_log").select("query_id", F.col("word").alias("term"))
            .join(best, "term").select("query_id", "rank", "ad_id", "url", "score"))


SEARCHED_ADS_SQL = f"""
WITH texts AS (
  SELECT ad_id, lower(name) AS t FROM ({serving.LABEL_CATALOG_SQL})
  UNION SELECT ad_id, lower(label) FROM ({serving.LABEL_CATALOG_SQL})),
terms AS (
  SELECT ad_id, unnest(regexp_extract_all(t, '\\p{{Latin}}+|[0-9]+')) AS term FROM texts
  UNION SELECT ad_id, unnest(regexp_extract_all(t, '[a-z0-9]+(?:[#&+.@_-][a-z0-9]+)+')) FROM texts
  UNION SELECT ad_id, unnest(regexp_extract_all(t, '\\p{{Han}}+')) FROM texts)
SELECT q.query_id, row_number() OVER (PARTITION BY q.query_id ORDER BY s.score DESC, s.ad_id) AS rank,
       s.ad_id, a.url, s.score
FROM search_log q JOIN terms ON terms.term = q.word
JOIN ({serving.SCORED_ADS_SQL}) s ON s.ad_id = terms.ad_id JOIN advertisement a ON a.id = s.ad_id
QUALIFY rank <= 10
"""
