"""Streaming jobs run over the stored logs as streams.

Each function replays the whole log table through the job with an
``availableNow`` trigger, waits until it has consumed all input and returns
its result table.  Each run keeps its checkpoint and state in a new folder
under ``spark.checkpoint.dir``; a long-running deployment calls the
``start_*`` functions of ``adpulse.streaming`` with one fixed folder, from
which it resumes after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.clicks import epoch_ms, utc_day
from adpulse.operators import clicks as K
from adpulse.operators import profiles as Pr
from adpulse.plans import clicks as click_plans
from adpulse.plans.clicks import ACCEPTED_TIMED_CLICKS_SQL, TIMED_CLICKS_SQL
from adpulse.plans import search as search_plans
from adpulse.plans import serving as serving_plans
from adpulse.session import cut_lineage, run_path
from adpulse.sources.sinks import write_table
from adpulse.sources.tables import read_table, table_path
from adpulse.streaming import callbacks as SB
from adpulse.streaming import clicks as SC
from adpulse.streaming import compaction as SL
from adpulse.streaming import requests as SR


def _run(query) -> None:
    query.awaitTermination()


def land_click_stream(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct click record landed once, after replaying the log as a stream."""
    source = table_path(base, "click_log")
    state = run_path(spark, "land_click_stream")
    _run(SC.start_land_click_stream(spark, source, state))
    return SC.landed_records(spark, state)


def running_geo_totals(spark: SparkSession, base: str) -> DataFrame:
    """Stored regional totals plus every valid click, kept current by the stream."""
    source = table_path(base, "click_log")
    stored = read_table(spark, base, "area_city_ad_count")
    state = run_path(spark, "running_geo_totals")
    _run(SC.start_running_geo_totals(spark, source, stored, state))
    return SC.geo_counter_log(spark, state, stored).current()


def _monitor(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    source = table_path(base, "click_log")
    blacklist = read_table(spark, base, "black_list")
    stored_user = read_table(spark, base, "user_ad_count")
    stored_geo = read_table(spark, base, "area_city_ad_count")
    state = run_path(spark, "monitor_clicks")
    _run(SC.start_monitor_clicks(spark, source, blacklist, stored_user, stored_geo, state))
    return SC.monitor_outputs(spark, state, blacklist, stored_user, stored_geo)


def monitor_clicks(spark: SparkSession, base: str) -> DataFrame:
    """The regional counter table after the click monitor stream."""
    return _monitor(spark, base)["geo_totals"]


def live_ad_trend(spark: SparkSession, base: str) -> DataFrame:
    """The two-minute per-ad trend shown after the stream's last micro-batch."""
    source = table_path(base, "click_log")
    state = run_path(spark, "live_ad_trend")
    _run(SC.start_live_ad_trend(spark, source, state))
    return SC.latest_trend(spark, state)


def counter_log_compaction(spark: SparkSession, base: str) -> DataFrame:
    """The monitor's regional change log after its closed days were folded
    into one snapshot each, together with the user change log and the landed
    records.  The last day on which records arrived is still open."""
    records = read_table(spark, base, "click_log")
    state = run_path(spark, "counter_logs")
    regional, users, landed = (make(spark, f"{state}/{name}") for make, name in (
        (SL.geo_change_log, "regional"), (SL.user_change_log, "users"), (SL.record_log, "landed")))
    SL.log_records(landed, records)
    # Landed records are there once, so their clicks need no further look for copies.
    clicks = cut_lineage(click_plans.accepted(spark, base, clicks=K.typed_clicks(landed.read())))
    SL.log_changes(regional, clicks)
    SL.log_changes(users, clicks)
    open_day = records.agg(utc_day(epoch_ms(F.max("arrival_ts")))).first()[0] or ""
    for log in (regional, users, landed):
        log.compact(open_day)
    return regional.read()


def _request_blacklist(spark: SparkSession, base: str) -> DataFrame:
    return Pr.request_blacklist_users(read_table(spark, base, "kv_dump"))


def limit_requests_stream(spark: SparkSession, base: str) -> DataFrame:
    """Request outcomes from the stateful request limit over the request stream."""
    source = table_path(base, "ad_requests")
    state = run_path(spark, "limit_requests_stream")
    _run(SR.start_limit_requests_stream(spark, source, _request_blacklist(spark, base), state))
    return SR.limited_outcomes(spark, state)


def serve_ads_stream(spark: SparkSession, base: str) -> DataFrame:
    """One decision per request from the ad serving stream."""
    source = table_path(base, "ad_requests")
    state = run_path(spark, "serve_ads_stream")
    kv = read_table(spark, base, "kv_dump")
    _run(SR.start_serve_ads_stream(
        spark, source, Pr.request_blacklist_users(kv), Pr.user_label_profiles(kv),
        Pr.page_label_profiles(kv), serving_plans.best_ad_per_label(spark, base), state))
    return SR.served_decisions(spark, state)


def match_click_callbacks(spark: SparkSession, base: str) -> DataFrame:
    """Each impression with its clicks, matched while the impression log and
    the click callbacks were read as streams.  Callbacks that count for no
    impression are written to a table of their own."""
    state = run_path(spark, "match_click_callbacks")
    _run(SB.start_match_click_callbacks(spark, table_path(base, "impression_log"), table_path(base, "click_callbacks"), state))
    tables = SB.CallbackTables(spark, state)
    write_table(tables.unmatched(), f"{state}/unmatched")
    return tables.clicks_per_impression()


def search_stream(spark: SparkSession, base: str) -> DataFrame:
    """Answers of the search stream against a freshly built index."""
    source = table_path(base, "search_log")
    index = search_plans.read_index(spark, search_plans.ensure_index(spark, base))
    state = run_path(spark, "search_stream")
    _run(SR.start_search_stream(spark, source, index, state))
    return SR.search_answers(spark, state)


# Reference SQL (DuckDB).

LANDED_RECORDS_SQL = """
SELECT DISTINCT seq, timezone('UTC', arrival_ts) AS arrival_ts, value FROM click_log
"""

RUNNING_GEO_TOTALS_SQL = f"""
SELECT dt, area, city, adid,
       CASE WHEN a.n IS NULL THEN s.clicks ELSE coalesce(s.clicks, 0) + a.n END AS clicks
FROM area_city_ad_count s
FULL JOIN (SELECT dt, area, city, adid, count(*) AS n FROM ({TIMED_CLICKS_SQL}) GROUP BY ALL) a
USING (dt, area, city, adid)
"""

LIVE_AD_TREND_SQL = f"""
WITH c AS ({TIMED_CLICKS_SQL}),
e AS (SELECT (max((epoch_us(arrival_ts) // 1000) // 3000) + 1) * 3000 AS as_of FROM click_log)
SELECT adid, list({{'hm': hm, 'clicks': n}} ORDER BY hm) AS series FROM (
  SELECT adid, hm, count(*) AS n FROM c, e
  WHERE arrival_ms >= as_of - 120000 AND arrival_ms < as_of GROUP BY ALL)
GROUP BY adid
"""

COMPACTED_COUNTER_LOG_SQL = f"""
WITH l AS (SELECT strftime(epoch_ms(batch * 3000), '%Y-%m-%d') AS day, * FROM ({ACCEPTED_TIMED_CLICKS_SQL})),
o AS (SELECT strftime(timezone('UTC', max(arrival_ts)), '%Y-%m-%d') AS open_day FROM click_log)
SELECT day, CASE WHEN day >= open_day THEN batch END AS batch, dt, area, city, adid, count(*) AS clicks
FROM l, o GROUP BY ALL
"""

MATCHED_CALLBACKS_SQL = """
SELECT DISTINCT callback_id, impression_id, click_ts FROM click_callbacks JOIN impression_log USING (impression_id)
WHERE click_ts BETWEEN shown_ts - INTERVAL 1 MINUTE AND shown_ts + INTERVAL 24 HOUR
"""

CLICKS_PER_IMPRESSION_SQL = f"""
SELECT i.impression_id, i.ad_id, count(m.callback_id) AS clicks, timezone('UTC', min(m.click_ts)) AS first_click_ts
FROM (SELECT DISTINCT impression_id, ad_id FROM impression_log) i LEFT JOIN ({MATCHED_CALLBACKS_SQL}) m USING (impression_id)
GROUP BY ALL
"""

UNMATCHED_CALLBACKS_SQL = f"""
SELECT callback_id, timezone('UTC', click_ts) AS click_ts, impression_id FROM click_callbacks
WHERE callback_id NOT IN (SELECT callback_id FROM ({MATCHED_CALLBACKS_SQL}))
"""
