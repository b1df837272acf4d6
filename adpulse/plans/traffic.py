"""Jobs over requests, impressions and their clicks: what sites earn, who
clicks like an abuser, and how many requests a label will bring."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.clicks import epoch_ms, utc_day
from adpulse.operators import feedback as Fb
from adpulse.operators import forecast as Fc
from adpulse.operators import spam as Sp
from adpulse.plans import serving
from adpulse.plans.clicks import FINAL_CLICK_BLACKLIST_SQL, final_click_blacklist
from adpulse.session import cut_lineage, run_path
from adpulse.sources.sinks import write_table
from adpulse.sources.tables import read_table


def site_revenue_daily(spark: SparkSession, base: str) -> DataFrame:
    """(day, site, impressions, clicks, revenue): what each site earned a day.
    A clicked impression earns its ad's price once.  Impressions of users on
    the click monitor's final blacklist do not count."""
    shown = Fb.clicked_impressions(read_table(spark, base, "impression_log"), read_table(spark, base, "click_callbacks"))
    requests = read_table(spark, base, "ad_requests").select("request_id", "userid", "page")
    prices = read_table(spark, base, "advertisement").select(F.col("id").alias("ad_id"), "price")
    fair = (shown.join(requests, "request_id", "left")
            .join(final_click_blacklist(spark, base).select("userid").distinct(), "userid", "left_anti"))
    site = F.regexp_extract(F.lower("page"), r"\A(?:https?://)?([^/?#]*)", 1)
    per_ad = fair.groupBy(utc_day(epoch_ms(F.col("shown_ts"))).alias("day"), site.alias("site"), "ad_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_if("clicked").alias("clicks"))
    return (per_ad.join(prices, "ad_id", "left").groupBy("day", "site")
            .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                 F.sum(F.col("clicks") * F.coalesce("price", F.lit(0.0))).alias("revenue")))


def score_click_spam(spark: SparkSession, base: str) -> DataFrame:
    """(userid, impressions, clicks, listed, score): how much each user clicks
    like those on the blacklist, to find abusers below the ban threshold.
    Saved with the share of pairs that the scores put in the right order."""
    users = cut_lineage(Sp.user_outcomes(*(read_table(spark, base, t) for t in (
        "impression_log", "click_callbacks", "ad_requests", "black_list"))))
    path = run_path(spark, "click_spam")
    clicks = F.col("clicked_once") + F.col("clicked_again")
    write_table(Sp.score_users(users).select("userid", (F.col("ignored") + clicks).alias("impressions"), clicks.alias("clicks"),
                                             "listed", "score"), f"{path}/scores")
    scores = spark.read.parquet(f"{path}/scores")
    write_table(spark.createDataFrame([(Sp.separation(scores),)], "separation double"), f"{path}/quality")
    return scores


def forecast_label_requests(spark: SparkSession, base: str, split: str = "2026-03-04 00:00:00") -> DataFrame:
    """(label, hour, requests, forecast) for the 24 hours from ``split`` (UTC)
    on, forecast from earlier requests.  Saved beside it: the squared error,
    with that of each label's mean, and a forecast for the day after the log."""
    requests = read_table(spark, base, "ad_requests").select("request_id", epoch_ms(F.col("req_ts")).alias("ms"))
    hourly = cut_lineage(Fc.hourly_requests(requests, serving.request_labels(spark, base)))
    start = int(datetime.fromisoformat(f"{split}+00:00").timestamp()) // 3600
    last = hourly.agg(F.max("hour")).first()[0]
    as_time = F.timestamp_millis(F.col("hour") * Fc.HOUR_MS)
    path = run_path(spark, "label_forecast")
    compared = (Fc.forecast_day(hourly, start).join(hourly, ["label", "hour"], "left")
                .select("label", as_time.alias("hour"), F.coalesce("requests", F.lit(0)).alias("requests"), "forecast", "level"))
    write_table(compared, f"{path}/compared")
    saved = spark.read.parquet(f"{path}/compared")
    error = lambda guess: F.avg(F.pow(F.col("requests") - F.col(guess), 2))
    write_table(saved.agg(error("forecast").alias("squared_error"), error("level").alias("squared_error_of_mean")), f"{path}/quality")
    next_day = ((start if last is None else last) // Fc.DAY_HOURS + 1) * Fc.DAY_HOURS
    write_table(Fc.forecast_day(hourly, next_day).select("label", as_time.alias("hour"), "forecast"), f"{path}/next_day")
    return saved.drop("level")


# Reference SQL (DuckDB).

SITE_REVENUE_DAILY_SQL = f"""
SELECT strftime(timezone('UTC', shown_ts), '%Y-%m-%d') AS day,
       regexp_extract(lower(page), '^(https?://)?([^/?#]*)', 2) AS site, count(*) AS impressions,
       count(*) FILTER (clicked) AS clicks, coalesce(sum(price) FILTER (clicked), 0) AS revenue
FROM (SELECT DISTINCT *, impression_id IN (SELECT impression_id FROM click_callbacks WHERE impression_id IS NOT NULL) AS clicked
      FROM impression_log) i
LEFT JOIN ad_requests USING (request_id) LEFT JOIN advertisement a ON a.id = i.ad_id
WHERE userid IS NULL OR userid NOT IN (SELECT userid FROM ({FINAL_CLICK_BLACKLIST_SQL}))
GROUP BY ALL
"""

HOURLY_LABEL_REQUESTS_SQL = f"""
WITH r AS (SELECT unnest(labels) AS label, timezone('UTC', req_ts) AS ts FROM ad_requests JOIN ({serving.REQUEST_LABELS_SQL}) USING (request_id)),
h AS (SELECT DISTINCT label, unnest(generate_series(TIMESTAMP '2026-03-04', TIMESTAMP '2026-03-04 23:00', INTERVAL 1 HOUR)) AS hour
      FROM r WHERE ts < TIMESTAMP '2026-03-04')
SELECT h.label, h.hour, count(r.ts) AS requests FROM h LEFT JOIN r ON r.label = h.label AND date_trunc('hour', r.ts) = h.hour
GROUP BY ALL
"""
