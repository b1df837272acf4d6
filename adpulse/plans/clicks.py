"""Click monitoring jobs over the stored click log (batch form)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import blacklist as B
from adpulse.operators import clicks as K
from adpulse.session import cut_lineage, run_path
from adpulse.sources.sinks import write_table
from adpulse.sources.tables import read_table


def _clicks(spark: SparkSession, base: str) -> DataFrame:
    return K.parse_clicks(read_table(spark, base, "click_log"))


def parse_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Typed clicks, one per distinct record with a valid line."""
    return _clicks(spark, base).select(
        "seq", "arrival_ms", "ts_ms", "area", "city", "userid", "adid")


def reject_click_lines(spark: SparkSession, base: str) -> DataFrame:
    """Writes the unparsable records to a quarantine table and returns it."""
    quarantine = os.path.join(run_path(spark, "click_quarantine"), "rejects")
    write_table(K.reject_click_lines(read_table(spark, base, "click_log")), quarantine)
    return spark.read.parquet(quarantine)


def dedup_click_records(spark: SparkSession, base: str) -> DataFrame:
    """One row per record seq with its number of copies."""
    return K.dedup_click_records(read_table(spark, base, "click_log"))


def click_time_keys(spark: SparkSession, base: str) -> DataFrame:
    """UTC event day and minute label of every valid click."""
    return K.click_time_keys(_clicks(spark, base))


def user_ad_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid clicks per event day, user and ad."""
    return K.user_ad_daily_counts(_clicks(spark, base))


def geo_ad_daily_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid clicks per event day, area, city and ad."""
    return K.geo_ad_daily_counts(_clicks(spark, base))


def ad_minute_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid clicks per ad and minute-of-day label."""
    return K.ad_minute_counts(_clicks(spark, base))


def ad_minute_series(spark: SparkSession, base: str) -> DataFrame:
    """Each ad's minute counts as one list sorted by label."""
    return K.ad_minute_series(K.ad_minute_counts(_clicks(spark, base)))


def drop_blacklisted(spark: SparkSession, base: str) -> DataFrame:
    """Valid clicks of users not on the stored click blacklist."""
    return K.drop_blacklisted(_clicks(spark, base), read_table(spark, base, "black_list")).select(
        "seq", "ts_ms", "area", "city", "userid", "adid")


def detect_click_fraud(spark: SparkSession, base: str,
                       threshold: int = B.DEFAULT_THRESHOLD) -> DataFrame:
    """Users whose stored counter for any single (day, ad) is >= threshold."""
    counts = read_table(spark, base, "user_ad_count")
    return counts.where(F.col("clicks") >= threshold).select("userid").distinct()


def monitor_clicks_input(spark: SparkSession, base: str) -> DataFrame:
    """Parsed, de-duplicated clicks, saved once: the ban loop and the
    accepted-click filter both read them."""
    return cut_lineage(_clicks(spark, base))


def dynamic_blacklist(spark: SparkSession, base: str,
                      threshold: int = B.DEFAULT_THRESHOLD,
                      batch_ms: int = B.DEFAULT_BATCH_MS) -> DataFrame:
    """Users the monitor bans over the log, with the batch of the ban."""
    return B.dynamic_blacklist(monitor_clicks_input(spark, base),
                               read_table(spark, base, "black_list"),
                               read_table(spark, base, "user_ad_count"), threshold, batch_ms)


def monitored(spark: SparkSession, base: str, threshold: int = B.DEFAULT_THRESHOLD,
              batch_ms: int = B.DEFAULT_BATCH_MS, clicks: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All valid clicks and the monitor's bans over them, for jobs that need
    both.  The bans are saved, so that Spark knows how few they are and need
    not shuffle the clicks to meet them.  ``clicks`` are the log's valid
    clicks, each once, where a job has them already."""
    clicks = monitor_clicks_input(spark, base) if clicks is None else cut_lineage(clicks)
    path = os.path.join(run_path(spark, "click_bans"), "bans")
    write_table(B.dynamic_blacklist(clicks, read_table(spark, base, "black_list"),
                                    read_table(spark, base, "user_ad_count"), threshold, batch_ms), path)
    return clicks, spark.read.parquet(path)


def accepted(spark: SparkSession, base: str, threshold: int = B.DEFAULT_THRESHOLD,
             batch_ms: int = B.DEFAULT_BATCH_MS, clicks: DataFrame | None = None) -> DataFrame:
    """Accepted clicks (with batch) of the monitor over the whole log;
    ``clicks`` as for :func:`monitored`."""
    clicks, bans = monitored(spark, base, threshold, batch_ms, clicks)
    return B.accepted_clicks(clicks, read_table(spark, base, "black_list"), bans, batch_ms)


def accepted_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Valid clicks the monitor accepts, with their arrival batch."""
    return accepted(spark, base).select(
        "seq", "batch", "ts_ms", "area", "city", "userid", "adid")


def user_ad_totals(spark: SparkSession, base: str) -> DataFrame:
    """The user counter table after the monitor has run over the log."""
    delta = B.count_by(accepted(spark, base), B.USER_KEY)
    return B.add_counts(read_table(spark, base, "user_ad_count"), delta, B.USER_KEY)


def monitor_clicks_batch(spark: SparkSession, base: str) -> DataFrame:
    """The regional counter table after the monitor has run over the log."""
    delta = B.count_by(accepted(spark, base), B.GEO_KEY)
    return B.add_counts(read_table(spark, base, "area_city_ad_count"), delta, B.GEO_KEY)


def final_click_blacklist(spark: SparkSession, base: str) -> DataFrame:
    """Stored click blacklist plus the users banned over the log."""
    blacklist = read_table(spark, base, "black_list")
    return B.final_click_blacklist(blacklist, dynamic_blacklist(spark, base))


# Reference SQL (DuckDB dialect) over the input tables registered as views
# under their names.  Tests run it against the same files and compare.

# Valid click records, one per seq.
PARSED_CLICKS_SQL = """
SELECT seq, arrival_ms, CAST(f[1] AS BIGINT) AS ts_ms,
       f[2] AS area, f[3] AS city, f[4] AS userid, f[5] AS adid
FROM (SELECT DISTINCT seq, epoch_us(arrival_ts) // 1000 AS arrival_ms,
             string_split(rtrim(value, ' '), ' ') AS f
      FROM click_log WHERE value IS NOT NULL)
WHERE len(f) >= 5 AND regexp_full_match(f[1], '-?[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
"""

# Valid clicks with the UTC event day and minute labels.
TIMED_CLICKS_SQL = f"""
SELECT *, strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS dt,
       strftime(epoch_ms(ts_ms), '%H:%M') AS hm
FROM ({PARSED_CLICKS_SQL})
"""

REJECTED_CLICK_LINES_SQL = """
SELECT DISTINCT seq, value,
  CASE WHEN value IS NULL THEN 'null'
       WHEN len(string_split(rtrim(value, ' '), ' ')) < 5 THEN 'short'
       ELSE 'bad_time' END AS reason
FROM click_log
WHERE value IS NULL OR len(string_split(rtrim(value, ' '), ' ')) < 5
   OR NOT regexp_full_match(string_split(rtrim(value, ' '), ' ')[1], '-?[0-9]+')
   OR TRY_CAST(string_split(rtrim(value, ' '), ' ')[1] AS BIGINT) IS NULL
"""

DEDUPED_CLICK_RECORDS_SQL = """
SELECT seq, timezone('UTC', arrival_ts) AS arrival_ts, value, count(*) AS copies
FROM click_log GROUP BY seq, arrival_ts, value
"""

CLICK_TIME_KEYS_SQL = f"SELECT seq, ts_ms, dt, hm FROM ({TIMED_CLICKS_SQL})"

USER_AD_DAILY_COUNTS_SQL = f"""
SELECT dt, userid, adid, count(*) AS clicks FROM ({TIMED_CLICKS_SQL}) GROUP BY ALL
"""

GEO_AD_DAILY_COUNTS_SQL = f"""
SELECT dt, area, city, adid, count(*) AS clicks FROM ({TIMED_CLICKS_SQL}) GROUP BY ALL
"""

AD_MINUTE_COUNTS_SQL = f"""
SELECT adid, hm, count(*) AS clicks FROM ({TIMED_CLICKS_SQL}) GROUP BY ALL
"""

AD_MINUTE_SERIES_SQL = f"""
SELECT adid, list({{'hm': hm, 'clicks': clicks}} ORDER BY hm) AS series
FROM ({AD_MINUTE_COUNTS_SQL}) GROUP BY adid
"""

STORED_COUNTER_OFFENDERS_SQL = """
SELECT DISTINCT userid FROM user_ad_count WHERE clicks >= 30
"""

UNLISTED_CLICKS_SQL = f"""
SELECT seq, ts_ms, area, city, userid, adid FROM ({PARSED_CLICKS_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM black_list b WHERE b.userid = c.userid)
"""

# The monitor's bans: running per-key counters over 3-second arrival
# batches, starting from the stored counters.
MONITOR_BANS_SQL = f"""
WITH kept AS (
  SELECT c.*, arrival_ms // 3000 AS batch FROM ({TIMED_CLICKS_SQL}) c
  WHERE NOT EXISTS (SELECT 1 FROM black_list b WHERE b.userid = c.userid)
), per_batch AS (
  SELECT dt, userid, adid, batch, count(*) AS n FROM kept GROUP BY ALL
), counters AS (
  SELECT p.userid, p.batch,
         coalesce(s.clicks, 0) + sum(p.n) OVER (
           PARTITION BY p.dt, p.userid, p.adid ORDER BY p.batch
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS counter
  FROM per_batch p LEFT JOIN user_ad_count s USING (dt, userid, adid)
)
SELECT userid, min(batch) AS ban_batch FROM counters WHERE counter >= 30 GROUP BY userid
"""

ACCEPTED_CLICKS_SQL = f"""
SELECT c.seq, c.arrival_ms // 3000 AS batch, c.ts_ms, c.area, c.city, c.userid, c.adid
FROM ({PARSED_CLICKS_SQL}) c LEFT JOIN ({MONITOR_BANS_SQL}) b USING (userid)
WHERE NOT EXISTS (SELECT 1 FROM black_list l WHERE l.userid = c.userid)
  AND (b.ban_batch IS NULL OR c.arrival_ms // 3000 <= b.ban_batch)
"""

ACCEPTED_TIMED_CLICKS_SQL = f"""
SELECT *, strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS dt,
       strftime(epoch_ms(ts_ms), '%H:%M') AS hm
FROM ({ACCEPTED_CLICKS_SQL})
"""

USER_AD_TOTALS_SQL = f"""
SELECT dt, userid, adid,
       CASE WHEN a.n IS NULL THEN s.clicks ELSE coalesce(s.clicks, 0) + a.n END AS clicks
FROM user_ad_count s
FULL JOIN (SELECT dt, userid, adid, count(*) AS n FROM ({ACCEPTED_TIMED_CLICKS_SQL}) GROUP BY ALL) a
USING (dt, userid, adid)
"""

REGIONAL_TOTALS_SQL = f"""
SELECT dt, area, city, adid,
       CASE WHEN a.n IS NULL THEN s.clicks ELSE coalesce(s.clicks, 0) + a.n END AS clicks
FROM area_city_ad_count s
FULL JOIN (SELECT dt, area, city, adid, count(*) AS n FROM ({ACCEPTED_TIMED_CLICKS_SQL}) GROUP BY ALL) a
USING (dt, area, city, adid)
"""

FINAL_CLICK_BLACKLIST_SQL = f"""
SELECT DISTINCT userid, 'stored' AS source FROM black_list
UNION ALL
SELECT userid, 'banned' AS source FROM ({MONITOR_BANS_SQL})
WHERE userid NOT IN (SELECT userid FROM black_list)
"""
