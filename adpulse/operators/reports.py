"""Reports over parsed and accepted clicks.

All of them aggregate before they join: clicks are first counted per
(day, ad) or finer key, so a hot ad contributes one row per key to the join
with the catalog instead of all its clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import clicks as C
from adpulse.operators.clicks import with_time_keys


def delay_ms():
    """Arrival minus event time; null where an extreme event time would
    overflow 64 bits."""
    return F.try_subtract(F.col("arrival_ms"), F.col("ts_ms"))


def late_clicks_by_day(clicks: DataFrame) -> DataFrame:
    """Per event day: clicks, those that arrived after the day ended, and
    the largest arrival delay."""
    timed = with_time_keys(clicks)
    late = C.utc_day(F.col("arrival_ms")) > F.col("dt")
    return (timed.groupBy("dt").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(late, True)).alias("late_clicks"),
        F.max(delay_ms()).alias("max_delay_ms")))


def ad_daily_billing(accepted: DataFrame, ads: DataFrame) -> DataFrame:
    """Charge per (day, ad): accepted clicks times the ad's bid price."""
    per_ad = (with_time_keys(accepted).groupBy("dt", "adid")
              .agg(F.count(F.lit(1)).alias("clicks")))
    catalog = ads.select(F.col("id").alias("ad_id"), F.col("id").cast("string").alias("adid"),
                         "price")
    return (per_ad.join(catalog, "adid", "left")
            .select("dt", "adid", "clicks", "ad_id", "price",
                    (F.col("clicks") * F.col("price")).alias("charge")))


def top_ads_per_city_day(accepted: DataFrame, k: int = 3) -> DataFrame:
    """The k most-clicked ads per (day, area, city); ties by adid."""
    counts = (with_time_keys(accepted).groupBy("dt", "area", "city", "adid")
              .agg(F.count(F.lit(1)).alias("clicks")))
    order = Window.partitionBy("dt", "area", "city").orderBy(F.desc("clicks"), "adid")
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("dt", "area", "city", "rank", "adid", "clicks"))


def hourly_click_volume(flagged: DataFrame) -> DataFrame:
    """Per UTC event hour: valid clicks, accepted and blocked."""
    hour = C.period_start(F.col("ts_ms"), C.MS_PER_HOUR)
    return (flagged.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count(F.when(F.col("accepted"), True)).alias("accepted"))
        .withColumn("blocked", F.col("clicks") - F.col("accepted")))


def distinct_users_per_ad_day(clicks: DataFrame) -> DataFrame:
    """Exact distinct users and clicks per (day, ad).

    The distinct count is planned as an aggregate on (day, ad, user) first,
    so a hot ad's users spread over many tasks.
    """
    return (with_time_keys(clicks).groupBy("dt", "adid").agg(
        F.countDistinct("userid").alias("users"), F.count(F.lit(1)).alias("clicks")))


def approx_distinct(col: str, lg_nom_entries: int = 14):
    """Theta-sketch distinct count: exact up to 2^lg_nom_entries values,
    relative standard error 1/sqrt(2^lg_nom_entries) above, in bounded
    memory per group.  Sketches merge across partial aggregates.  A prefix
    makes empty strings count, which the sketch would skip."""
    value = F.concat(F.lit("="), F.col(col))
    return F.theta_sketch_estimate(F.theta_sketch_agg(value, lg_nom_entries)).cast("double")


def approx_distinct_users_per_ad_day(clicks: DataFrame) -> DataFrame:
    """Estimated distinct users per (day, ad)."""
    return (with_time_keys(clicks).groupBy("dt", "adid")
            .agg(approx_distinct("userid").alias("users_est")))


def approx_click_delay_quantiles(clicks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event day: clicks and approximate 50/90/99th percentile delays."""
    q = F.percentile_approx(delay_ms(), [0.5, 0.9, 0.99], accuracy)
    return (with_time_keys(clicks).groupBy("dt")
            .agg(F.count(F.lit(1)).alias("clicks"), q.alias("q"))
            .select("dt", "clicks", F.col("q")[0].alias("p50_ms"),
                    F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms")))


def frequent_ads(clicks: DataFrame, share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """(adid, clicks_est): ads with about ``share`` of the clicks or more.

    One pass with a sketch of ``tracked`` counters, whose counts are off by
    far less than a thousandth of all clicks.
    """
    most = int(1 / share) + 20
    found = clicks.agg(F.expr(f"approx_top_k(adid, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select("n", F.explode("top").alias("ad")).where(F.col("ad.count") >= F.lit(share * 0.95) * F.col("n"))
            .select(F.col("ad.item").alias("adid"), F.col("ad.count").alias("clicks_est")))


def ad_label_names(ads: DataFrame, ad_labels: DataFrame, label_names: DataFrame) -> DataFrame:
    """(adid text, label): distinct non-null label names of each catalog ad."""
    names = label_names.where(F.col("name").isNotNull()).select(
        F.col("id").alias("label_id"), F.col("name").alias("label"))
    links = ad_labels.select(F.col("advertisement_id").alias("id"), "label_id")
    return (ads.select("id").join(links, "id").join(names, "label_id")
            .select(F.col("id").cast("string").alias("adid"), "label").distinct())


def label_daily_clicks(accepted: DataFrame, labels_by_ad: DataFrame) -> DataFrame:
    """Accepted clicks per (day, label name); unlabelled or unknown ads
    count under a null label."""
    per_ad = (with_time_keys(accepted).groupBy("dt", "adid")
              .agg(F.count(F.lit(1)).alias("clicks")))
    return (per_ad.join(labels_by_ad, "adid", "left")
            .groupBy("dt", "label").agg(F.sum("clicks").alias("clicks")))


def city_area_conflicts(clicks: DataFrame) -> DataFrame:
    """Cities seen under two or more areas, with clicks per (city, area)."""
    pairs = clicks.groupBy("city", "area").agg(F.count(F.lit(1)).alias("clicks"))
    areas = F.count(F.lit(1)).over(Window.partitionBy("city"))
    return pairs.withColumn("areas", areas).where(F.col("areas") >= 2).drop("areas")


def publish_lines(clicks: DataFrame) -> DataFrame:
    """Wire lines (seq, value) of clicks whose four text fields are all
    non-empty, so that every line parses back to the same fields."""
    fields = ["area", "city", "userid", "adid"]
    ok = None
    for name in fields:
        cond = F.col(name).isNotNull() & (F.length(name) > 0)
        ok = cond if ok is None else ok & cond
    value = F.concat_ws(" ", F.col("ts_ms").cast("string"), *[F.col(n) for n in fields])
    return clicks.where(ok).select("seq", value.alias("value"))


def blocked_click_savings(flagged: DataFrame, ads: DataFrame) -> DataFrame:
    """Per (day, ad): valid clicks the monitor refused (listed or banned
    users) and the charge they would have cost at the ad's bid price."""
    blocked = (with_time_keys(flagged.where(~F.col("accepted")))
               .groupBy("dt", "adid").agg(F.count(F.lit(1)).alias("blocked_clicks")))
    catalog = ads.select(F.col("id").cast("string").alias("adid"), "price")
    return (blocked.join(catalog, "adid", "left")
            .select("dt", "adid", "blocked_clicks",
                    (F.col("blocked_clicks") * F.col("price")).alias("saved_charge")))
