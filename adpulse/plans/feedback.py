"""Feedback jobs: CTR refresh and audience labels from recent clicks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.clicks import epoch_ms, utc_day
from adpulse.operators import blacklist as B
from adpulse.operators import click_model as CM
from adpulse.operators import feedback as Fb
from adpulse.operators import profiles as Pr
from adpulse.operators import targeting as T
from adpulse.plans import clicks as click_plans
from adpulse.plans import serving
from adpulse.session import cut_lineage, run_path
from adpulse.sources.sinks import write_table
from adpulse.sources.tables import read_table

HOUR_MS = 3_600_000


def _impressions(spark: SparkSession, base: str) -> DataFrame:
    return Fb.clicked_impressions(spark.read.parquet(os.path.join(base, "impression_log.parquet")),
                                  spark.read.parquet(os.path.join(base, "click_callbacks.parquet")))


def ctr_feedback(spark: SparkSession, base: str, prior_weight: float = 100.0, out: str | None = None,
                 bans: DataFrame | None = None) -> DataFrame:
    """Each ad's click-through rate, refreshed from logged impressions and the
    clicks reported on them.  Impressions of users on the click monitor's
    final blacklist do not count.  The rates are saved in ``out``, which must
    not exist yet, for ``serving.score_ads`` to read.  ``bans`` are the click
    monitor's, if they are known already."""
    if bans is None:
        bans = click_plans.dynamic_blacklist(spark, base)
    banned = B.final_click_blacklist(read_table(spark, base, "black_list"), bans)
    users = read_table(spark, base, "ad_requests").select("request_id", "userid")
    fair = (_impressions(spark, base).join(users, "request_id", "left")
            .join(banned.select("userid").distinct(), "userid", "left_anti"))
    rates = Fb.refreshed_ctr(fair.select("ad_id", "clicked"), Pr.ad_ctr_values(read_table(spark, base, "kv_dump")), prior_weight)
    path = out or os.path.join(run_path(spark, "ctr_feedback"), "rates")
    write_table(rates, path, mode="error")
    return spark.read.parquet(path)


def realtime_user_targeting(spark: SparkSession, base: str, lookback_ms: int = HOUR_MS,
                            monitored: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """(userid, label, clicks, known): the labels of ads that users clicked in
    the last hour of the log, and whether their stored profile has them.
    ``monitored`` are the log's clicks and bans, if they are known already."""
    clicks, bans = monitored or click_plans.monitored(spark, base)
    accepted = B.accepted_clicks(clicks, read_table(spark, base, "black_list"), bans)
    names = read_table(spark, base, "label_name").select(F.col("id").alias("label_id"), F.rtrim("name").alias("label"))
    ad_labels = (read_table(spark, base, "advertisement_label")
                 .select(F.col("advertisement_id").cast("string").alias("adid"), "label_id")
                 .join(names.where("label <> ''"), "label_id").select("adid", "label").distinct())
    latest = clicks.agg(F.max("arrival_ms")).scalar()
    recent = Fb.recent_user_labels(accepted, ad_labels, latest - F.lit(lookback_ms))
    known = Pr.user_label_profiles(read_table(spark, base, "kv_dump")).select("userid", "label").distinct().withColumn("known", F.lit(True))
    return (recent.join(known, ["userid", "label"], "left")
            .select("userid", "label", "clicks", F.coalesce("known", F.lit(False)).alias("known")))


def refresh_profile_store(spark: SparkSession, base: str) -> DataFrame:
    """The key-value profile store rebuilt from the logs: stored labels plus
    those of recent clicks, refreshed click-through rates, and the request
    blacklist with its new bans.  Saves an export for the ad server."""
    kv = read_table(spark, base, "kv_dump")
    # Both feedback loops leave out whom the click monitor bans; it runs once.
    monitored = click_plans.monitored(spark, base)
    users = Pr.user_label_profiles(kv).unionByName(realtime_user_targeting(spark, base, monitored=monitored).select("userid", "label"))
    store = Pr.profile_store(users, Pr.page_label_profiles(kv), ctr_feedback(spark, base, bans=monitored[1]),
                             serving.updated_request_blacklist(spark, base))
    path = run_path(spark, "profile_store")
    write_table(store, f"{path}/store")
    saved = spark.read.parquet(f"{path}/store")
    write_table(Pr.store_export(saved), f"{path}/kv_dump.parquet")
    return saved


def predict_ad_clicks(spark: SparkSession, base: str, split: str = "2026-03-04 00:00:00") -> DataFrame:
    """(impression_id, clicked, p_click): the chance of a click on each
    impression shown from ``split`` (UTC) on, by a model of earlier ones.

    The model is saved, and beside it how well it did: the mean log loss of
    its predictions and that of the earlier share of clicks.
    """
    impressions, callbacks = read_table(spark, base, "impression_log"), read_table(spark, base, "click_callbacks")
    at = F.timestamp_millis(F.unix_millis(F.to_timestamp(F.lit(f"{split}+00:00"))))
    kv = read_table(spark, base, "kv_dump")
    users, pages = T.label_sets(Pr.user_label_profiles(kv), Pr.page_label_profiles(kv))
    catalog = T.label_catalog(*(read_table(spark, base, t) for t in ("advertisement", "advertisement_label", "label_name")))
    ads = catalog.groupBy("ad_id").agg(F.collect_set(F.rtrim("label")).alias("a"))

    def described(shown: DataFrame, clicks: DataFrame) -> DataFrame:
        return CM.describe_impressions(Fb.clicked_impressions(shown, clicks), read_table(spark, base, "ad_requests"), users, pages, ads)

    path = run_path(spark, "click_model")
    earlier = cut_lineage(described(impressions.where(F.col("shown_ts") < at), callbacks.where(F.col("click_ts") < at)))
    CM.train_click_model(earlier, f"{path}/model")
    later = CM.predict_clicks(described(impressions.where(F.col("shown_ts") >= at), callbacks), f"{path}/model")
    write_table(later.select("impression_id", "clicked", "p_click"), f"{path}/predictions")
    predictions = spark.read.parquet(f"{path}/predictions")
    share = earlier.agg(F.avg(F.col("clicked").cast("double"))).first()[0]
    losses = (CM.mean_log_loss(predictions), CM.mean_log_loss(predictions.withColumn("p_click", F.lit(share))))
    write_table(spark.createDataFrame([losses], "log_loss double, share_log_loss double"), f"{path}/quality")
    return predictions


def ad_click_through_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per day and ad: impressions shown, how many of them were clicked, and
    their ratio."""
    day = utc_day(epoch_ms(F.col("shown_ts")))
    return (_impressions(spark, base).where("ad_id is not null").groupBy(day.alias("day"), "ad_id")
            .agg(F.count(F.lit(1)).alias("impressions"), F.sum(F.col("clicked").cast("bigint")).alias("clicks"))
            .withColumn("ctr", F.col("clicks") / F.col("impressions")))


# Reference SQL (DuckDB).

AD_CLICK_THROUGH_DAILY_SQL = """
SELECT strftime(timezone('UTC', shown_ts), '%Y-%m-%d') AS day, ad_id, count(*) AS impressions,
       count(*) FILTER (clicked) AS clicks, count(*) FILTER (clicked) / count(*) AS ctr
FROM (SELECT DISTINCT *, impression_id IN (SELECT impression_id FROM click_callbacks WHERE impression_id IS NOT NULL) AS clicked
      FROM impression_log)
WHERE ad_id IS NOT NULL GROUP BY ALL
"""
