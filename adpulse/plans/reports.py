"""Trend and report jobs over the stored click log."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import clicks as C
from adpulse.operators import blacklist as B
from adpulse.operators import clicks as K
from adpulse.operators import reports as R
from adpulse.operators import trends as T
from adpulse.plans.clicks import (ACCEPTED_TIMED_CLICKS_SQL, PARSED_CLICKS_SQL,
                                  TIMED_CLICKS_SQL, accepted)
from adpulse.session import cut_lineage, run_path
from adpulse.sources.sinks import write_lines
from adpulse.sources.tables import read_table

# End of the log's arrival span; the default "now" of the trend reports.
LOG_END = datetime(2026, 3, 5, tzinfo=timezone.utc)
LOG_START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _ms(ts: datetime) -> int:
    return int(ts.timestamp() * 1000)


def _clicks(spark: SparkSession, base: str, arrival_from: int | None = None,
            arrival_to: int | None = None) -> DataFrame:
    log = read_table(spark, base, "click_log")
    if arrival_from is not None:
        # A literal bound on the stored column reaches the Parquet scan.
        log = log.where(F.col("arrival_ts") >= F.lit(datetime.fromtimestamp(
            arrival_from / 1000, timezone.utc)))
    if arrival_to is not None:
        log = log.where(F.col("arrival_ts") < F.lit(datetime.fromtimestamp(
            arrival_to / 1000, timezone.utc)))
    return K.parse_clicks(log)


def recent_ad_trend(spark: SparkSession, base: str, as_of: datetime = LOG_END,
                    length_ms: int = T.TREND_LENGTH_MS) -> DataFrame:
    """Per-ad minute counts of clicks that arrived in the window before as_of."""
    end = _ms(as_of)
    return T.trend_series(_clicks(spark, base, end - length_ms, end), end - length_ms, end)


def sliding_ad_trend(spark: SparkSession, base: str, first: datetime = LOG_START,
                     last: datetime = LOG_END) -> DataFrame:
    """The two-minute trend at every whole minute of the log span."""
    return T.sliding_trend_counts(_clicks(spark, base), _ms(first) + C.MS_PER_MINUTE, _ms(last))


def last_hour_ad_trend(spark: SparkSession, base: str, as_of: datetime = LOG_END,
                       length_ms: int = 60 * C.MS_PER_MINUTE) -> DataFrame:
    """Per-ad minute counts over the last hour of event time."""
    end = _ms(as_of)
    return T.trend_series(_clicks(spark, base), end - length_ms, end, time_col="ts_ms")


def late_clicks_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per event day: clicks, late arrivals and the largest delay."""
    return R.late_clicks_by_day(_clicks(spark, base))


def ad_daily_billing(spark: SparkSession, base: str) -> DataFrame:
    """Accepted clicks per day and ad, charged at the ad's price."""
    return R.ad_daily_billing(accepted(spark, base), read_table(spark, base, "advertisement"))


def top_ads_per_city_day(spark: SparkSession, base: str) -> DataFrame:
    """The three most-clicked ads per day, area and city (accepted clicks)."""
    return R.top_ads_per_city_day(accepted(spark, base))


def hourly_click_volume(spark: SparkSession, base: str) -> DataFrame:
    """Valid, accepted and blocked clicks per UTC event hour."""
    clicks = cut_lineage(_clicks(spark, base))
    blacklist = read_table(spark, base, "black_list")
    bans = B.dynamic_blacklist(clicks, blacklist, read_table(spark, base, "user_ad_count"))
    return R.hourly_click_volume(B.flag_accepted(clicks, blacklist, bans))


def blocked_click_savings(spark: SparkSession, base: str) -> DataFrame:
    """Refused clicks per day and ad and the charge they would have cost."""
    clicks = cut_lineage(_clicks(spark, base))
    blacklist = read_table(spark, base, "black_list")
    bans = B.dynamic_blacklist(clicks, blacklist, read_table(spark, base, "user_ad_count"))
    return R.blocked_click_savings(B.flag_accepted(clicks, blacklist, bans),
                                   read_table(spark, base, "advertisement"))


def distinct_users_per_ad_day(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct users and clicks per day and ad."""
    return R.distinct_users_per_ad_day(_clicks(spark, base))


def approx_distinct_users_per_ad_day(spark: SparkSession, base: str) -> DataFrame:
    """Sketch estimate of distinct users per day and ad."""
    return R.approx_distinct_users_per_ad_day(_clicks(spark, base))


def approx_click_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 50/90/99th percentile arrival delays per day."""
    return R.approx_click_delay_quantiles(_clicks(spark, base))


def frequent_ads_approx(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Ads holding at least ``share`` of valid clicks, counted in bounded memory."""
    return R.frequent_ads(_clicks(spark, base), share)


def label_daily_clicks(spark: SparkSession, base: str) -> DataFrame:
    """Accepted clicks per day and ad label name."""
    labels = R.ad_label_names(read_table(spark, base, "advertisement"),
                              read_table(spark, base, "advertisement_label"),
                              read_table(spark, base, "label_name"))
    return R.label_daily_clicks(accepted(spark, base), labels)


def city_area_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Cities reported under two or more areas, with clicks per pair."""
    return R.city_area_conflicts(_clicks(spark, base))


def publish_clicks(spark: SparkSession, base: str, target: str | None = None,
                   fmt: str = "text", options: dict[str, str] | None = None) -> DataFrame:
    """Publishes the wire lines of the valid clicks (to a text folder by
    default, or a topic with ``fmt="kafka"``) and returns (seq, value)."""
    lines = cut_lineage(R.publish_lines(_clicks(spark, base)))
    write_lines(lines, target or os.path.join(run_path(spark, "published_clicks"), "lines"),
                fmt, options)
    return lines


# Reference SQL (DuckDB).

RECENT_AD_TREND_SQL = f"""
SELECT adid, list({{'hm': hm, 'clicks': n}} ORDER BY hm) AS series FROM (
  SELECT adid, hm, count(*) AS n FROM ({TIMED_CLICKS_SQL})
  WHERE arrival_ms >= 1772668800000 - 120000 AND arrival_ms < 1772668800000
  GROUP BY ALL) GROUP BY adid
"""

SLIDING_AD_TREND_SQL = f"""
WITH c AS (SELECT arrival_ms // 60000 AS slot, adid, hm FROM ({TIMED_CLICKS_SQL})),
w AS (SELECT (slot + k) * 60000 AS as_of_ms, adid, hm
      FROM c, (VALUES (1), (2)) AS t(k))
SELECT make_timestamp(as_of_ms * 1000) AS as_of, adid, hm, count(*) AS clicks FROM w
WHERE as_of_ms BETWEEN 1772409660000 AND 1772668800000
GROUP BY ALL
"""

LAST_HOUR_AD_TREND_SQL = f"""
SELECT adid, list({{'hm': hm, 'clicks': n}} ORDER BY hm) AS series FROM (
  SELECT adid, hm, count(*) AS n FROM ({TIMED_CLICKS_SQL})
  WHERE ts_ms >= 1772668800000 - 3600000 AND ts_ms < 1772668800000
  GROUP BY ALL) GROUP BY adid
"""

LATE_CLICKS_BY_DAY_SQL = f"""
SELECT dt, count(*) AS clicks,
       count(*) FILTER (WHERE strftime(epoch_ms(arrival_ms), '%Y-%m-%d') > dt) AS late_clicks,
       max(arrival_ms - ts_ms) AS max_delay_ms
FROM ({TIMED_CLICKS_SQL}) GROUP BY dt
"""

AD_DAILY_BILLING_SQL = f"""
SELECT dt, adid, clicks, a.id AS ad_id, a.price, clicks * a.price AS charge
FROM (SELECT dt, adid, count(*) AS clicks FROM ({ACCEPTED_TIMED_CLICKS_SQL}) GROUP BY ALL) c
LEFT JOIN advertisement a ON CAST(a.id AS VARCHAR) = c.adid
"""

TOP_ADS_PER_CITY_DAY_SQL = f"""
SELECT dt, area, city, rank, adid, clicks FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY dt, area, city
                                    ORDER BY clicks DESC, adid) AS INTEGER) AS rank
  FROM (SELECT dt, area, city, adid, count(*) AS clicks
        FROM ({ACCEPTED_TIMED_CLICKS_SQL}) GROUP BY ALL))
WHERE rank <= 3
"""

HOURLY_CLICK_VOLUME_SQL = f"""
SELECT make_timestamp((ts_ms // 3600000) * 3600000 * 1000) AS hour,
       count(*) AS clicks, count(a.seq) AS accepted, count(*) - count(a.seq) AS blocked
FROM ({PARSED_CLICKS_SQL}) c LEFT JOIN (SELECT seq FROM ({ACCEPTED_TIMED_CLICKS_SQL})) a USING (seq)
GROUP BY 1
"""

DISTINCT_USERS_PER_AD_DAY_SQL = f"""
SELECT dt, adid, count(DISTINCT userid) AS users, count(*) AS clicks
FROM ({TIMED_CLICKS_SQL}) GROUP BY ALL
"""

LABEL_DAILY_CLICKS_SQL = f"""
WITH labels AS (
  SELECT DISTINCT CAST(a.id AS VARCHAR) AS adid, n.name AS label
  FROM advertisement a JOIN advertisement_label l ON l.advertisement_id = a.id
  JOIN label_name n ON n.id = l.label_id WHERE n.name IS NOT NULL
)
SELECT dt, label, count(*) AS clicks
FROM ({ACCEPTED_TIMED_CLICKS_SQL}) c LEFT JOIN labels USING (adid) GROUP BY ALL
"""

CITY_AREA_CONFLICTS_SQL = f"""
SELECT city, area, count(*) AS clicks FROM ({PARSED_CLICKS_SQL})
WHERE city IN (SELECT city FROM ({PARSED_CLICKS_SQL}) GROUP BY city
               HAVING count(DISTINCT area) >= 2)
GROUP BY ALL
"""

PUBLISHED_LINES_SQL = f"""
SELECT seq, concat_ws(' ', CAST(ts_ms AS VARCHAR), area, city, userid, adid) AS value
FROM ({PARSED_CLICKS_SQL})
WHERE area <> '' AND city <> '' AND userid <> '' AND adid <> ''
"""

BLOCKED_CLICK_SAVINGS_SQL = f"""
SELECT c.dt, c.adid, count(*) AS blocked_clicks, count(*) * any_value(a.price) AS saved_charge
FROM ({TIMED_CLICKS_SQL}) c
LEFT JOIN advertisement a ON CAST(a.id AS VARCHAR) = c.adid
WHERE c.seq NOT IN (SELECT seq FROM ({ACCEPTED_TIMED_CLICKS_SQL}))
GROUP BY c.dt, c.adid
"""
