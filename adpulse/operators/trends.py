"""Per-ad minute trends over a recent window.

Window membership and the minute label use different clocks: a click is in
the window by its arrival time, but shows under the minute of its event
time, so a late click appears under its old minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions import clicks as C
from adpulse.operators.clicks import ad_minute_series

TREND_LENGTH_MS = 2 * C.MS_PER_MINUTE


def trend_series(clicks: DataFrame, start_ms: int, end_ms: int,
                 time_col: str = "arrival_ms") -> DataFrame:
    """(adid, series) over clicks with start_ms <= time_col < end_ms."""
    window = clicks.where((F.col(time_col) >= start_ms) & (F.col(time_col) < end_ms))
    counts = (window.select("adid", C.utc_minute_label(F.col("ts_ms")).alias("hm"))
              .groupBy("adid", "hm").agg(F.count(F.lit(1)).alias("clicks")))
    return ad_minute_series(counts)


def sliding_trend_counts(clicks: DataFrame, first_as_of_ms: int, last_as_of_ms: int,
                         length_ms: int = TREND_LENGTH_MS,
                         slide_ms: int = C.MS_PER_MINUTE) -> DataFrame:
    """(as_of, adid, hm, clicks) for every window end on the slide grid.

    Clicks are first counted per (arrival slide, adid, hm); each of those
    rows then fans out to the length/slide windows that contain its slide.
    The fan-out multiplies pre-aggregated rows, never raw clicks.
    """
    if length_ms % slide_ms:
        raise ValueError("length_ms must be a multiple of slide_ms")
    span = length_ms // slide_ms
    per_slide = (clicks.select(
        F.floor(F.col("arrival_ms") / F.lit(slide_ms)).alias("slot"), "adid",
        C.utc_minute_label(F.col("ts_ms")).alias("hm"))
        .groupBy("slot", "adid", "hm").agg(F.count(F.lit(1)).alias("n")))
    fanned = per_slide.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(span))))
    as_of_ms = (F.col("slot") + F.col("k")) * F.lit(slide_ms)
    return (fanned.withColumn("as_of_ms", as_of_ms)
            .where(F.col("as_of_ms").between(first_as_of_ms, last_as_of_ms))
            .groupBy("as_of_ms", "adid", "hm").agg(F.sum("n").alias("clicks"))
            .select(F.timestamp_millis(F.col("as_of_ms")).alias("as_of"),
                    "adid", "hm", "clicks"))
