"""Click log parsing, time keys and the plain click counters.

Duplicates: the message bus may deliver a record twice (same ``seq``, same
row).  Every counter counts a record once, so parsing drops repeated seqs
with one shuffle on ``seq``; identical lines under different seqs stay
separate clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import clicks as C


def typed_clicks(records: DataFrame) -> DataFrame:
    """Typed clicks of ``records`` whose line is valid, copies included; for
    landed records, which are there once.

    Columns: seq, arrival_ms, ts_ms, area, city, userid, adid.
    """
    return records.where(C.is_valid(F.col("value"))).select(
        "seq",
        C.epoch_ms(F.col("arrival_ts")).alias("arrival_ms"),
        *C.parsed_columns(F.col("value")),
    )


def parse_clicks(click_log: DataFrame) -> DataFrame:
    """Typed clicks, one per distinct seq whose line is valid."""
    # Copies of a record are equal in every column, so a distinct over the
    # whole row keeps one; it plans as a hash aggregate with map-side
    # combine (first() over strings would force a sort aggregate).
    return typed_clicks(click_log).distinct()


def reject_click_lines(click_log: DataFrame) -> DataFrame:
    """Records whose line cannot be parsed, once per seq, with the reason
    ('null', 'short' or 'bad_time') and the line unchanged."""
    rejected = (click_log
                .select("seq", "value", C.reject_reason(F.col("value")).alias("reason"))
                .where(F.col("reason").isNotNull()))
    return rejected.distinct()


def dedup_click_records(click_log: DataFrame) -> DataFrame:
    """One row per seq with its arrival time, line and number of copies."""
    return (click_log.groupBy("seq", "arrival_ts", "value")
            .agg(F.count(F.lit(1)).alias("copies")))


def with_time_keys(clicks: DataFrame) -> DataFrame:
    """Add dt (UTC event day, yyyy-MM-dd) and hm (UTC event minute, HH:mm)."""
    return clicks.withColumns({
        "dt": C.utc_day(F.col("ts_ms")),
        "hm": C.utc_minute_label(F.col("ts_ms")),
    })


def click_time_keys(clicks: DataFrame) -> DataFrame:
    """seq, ts_ms and the event day and minute labels of every click."""
    return with_time_keys(clicks).select("seq", "ts_ms", "dt", "hm")


def user_ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (dt, userid, adid)."""
    return (with_time_keys(clicks).groupBy("dt", "userid", "adid")
            .agg(F.count(F.lit(1)).alias("clicks")))


def geo_ad_daily_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (dt, area, city, adid); keys compare exactly."""
    return (with_time_keys(clicks).groupBy("dt", "area", "city", "adid")
            .agg(F.count(F.lit(1)).alias("clicks")))


def ad_minute_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (adid, hm); the same minute of different days merges."""
    return (clicks.select("adid", C.utc_minute_label(F.col("ts_ms")).alias("hm"))
            .groupBy("adid", "hm").agg(F.count(F.lit(1)).alias("clicks")))


def ad_minute_series(minute_counts: DataFrame) -> DataFrame:
    """Each ad's (hm, clicks) pairs as one list sorted by the label.

    A list holds at most 1440 elements (minutes of a day), whatever the
    volume of clicks, so the per-ad collect is bounded.
    """
    return (minute_counts.groupBy("adid")
            .agg(F.sort_array(F.collect_list(F.struct("hm", "clicks"))).alias("series")))


def drop_blacklisted(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Clicks whose userid equals no blacklist entry exactly."""
    listed = blacklist.select("userid").where(F.col("userid").isNotNull())
    return clicks.join(listed, "userid", "left_anti")
