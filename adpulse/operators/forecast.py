"""Forecast requests per targeting label and hour.

A label's level is its mean number of requests an hour over the last two
days; the hour of day scales it by how busy that hour was for all labels
together.  Single labels are too thin to tell their own daily course.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_HOURS = 24


def hourly_requests(requests: DataFrame, labels: DataFrame) -> DataFrame:
    """(label, hour, requests) from ``requests`` (request_id, ms) and their
    ``labels`` (request_id, labels); hours since 1970."""
    hour = F.floor(F.col("ms") / HOUR_MS).cast("bigint")
    return (requests.select("request_id", hour.alias("hour")).join(labels, "request_id")
            .select("hour", F.explode("labels").alias("label"))
            .groupBy("label", "hour").agg(F.count(F.lit(1)).alias("requests")))


def forecast_day(hourly: DataFrame, start: int, days: int = 2) -> DataFrame:
    """(label, hour, level, forecast) for the 24 hours from hour ``start`` on
    and every label requested before; only earlier hours are used."""
    known = hourly.where(F.col("hour") < start)
    recent = F.col("hour") >= start - days * DAY_HOURS
    levels = known.groupBy("label").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("requests"))), F.lit(0)) / (days * DAY_HOURS)).alias("level"))
    busy = known.where(recent).groupBy((F.col("hour") % DAY_HOURS).alias("of_day")).agg(F.sum("requests").alias("n"))
    total = known.where(recent).agg(F.sum("requests")).first()[0] or 0
    ahead = levels.withColumn("hour", F.explode(F.sequence(F.lit(start), F.lit(start + DAY_HOURS - 1)).cast("array<bigint>")))
    factor = F.coalesce("n", F.lit(0)) * DAY_HOURS / F.lit(max(total, 1))
    return (ahead.withColumn("of_day", F.col("hour") % DAY_HOURS).join(busy, "of_day", "left")
            .select("label", "hour", "level", (F.col("level") * factor).alias("forecast")))
