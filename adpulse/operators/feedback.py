"""Feedback loops from clicks back into ranking and targeting.

* CTR refresh: an ad's click-through rate is re-estimated from its logged
  impressions and the callbacks that name them, held towards the stored rate
  as by ``prior_weight`` further impressions, so ads with little traffic keep
  roughly their old rate.
* Audience labels: a user's recent accepted clicks carry the labels of the
  clicked ads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clicked_impressions(impressions: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Each logged impression once, with ``clicked``: whether any callback
    names it, however often or late."""
    clicks = callbacks.select("impression_id").distinct().withColumn("clicked", F.lit(True))
    return (impressions.dropDuplicates(["impression_id"]).join(clicks, "impression_id", "left")
            .withColumn("clicked", F.coalesce("clicked", F.lit(False))))


def refreshed_ctr(impressions: DataFrame, stored: DataFrame, prior_weight: float = 100.0) -> DataFrame:
    """(ad_id, impressions, clicks, old_ctr, ctr) from ``impressions`` (ad_id,
    clicked) and ``stored`` rates (ad_id, ctr).

    ctr = (clicks + w * old) / (impressions + w); ads without a stored rate
    start from the clicked share of all impressions.
    """
    clicks = F.sum(F.col("clicked").cast("bigint"))
    seen = impressions.where("ad_id is not null").groupBy("ad_id").agg(F.count(F.lit(1)).alias("impressions"), clicks.alias("clicks"))
    overall = impressions.agg(F.avg(F.col("clicked").cast("double"))).scalar()
    joined = (seen.join(stored.where("ad_id is not null").select("ad_id", F.col("ctr").alias("old_ctr")), "ad_id", "full")
              .fillna(0, subset=["impressions", "clicks"]))
    weight, start = F.lit(prior_weight), F.coalesce(F.col("old_ctr"), overall)
    new = (F.col("clicks") + weight * start) / (F.col("impressions") + weight)
    return joined.select("ad_id", "impressions", "clicks", "old_ctr",
                         F.when(F.col("impressions") > 0, new).otherwise(F.col("old_ctr")).alias("ctr"))


def recent_user_labels(clicks: DataFrame, ad_labels: DataFrame, after_ms) -> DataFrame:
    """(userid, label, clicks): how many of each user's clicks (userid, adid,
    arrival_ms) that arrived after ``after_ms`` went to ads with the label.

    Clicks are counted per user and ad before they meet the labels, so a hot
    ad meets them once per user.
    """
    per_ad = (clicks.where(F.col("arrival_ms") > after_ms).groupBy("userid", "adid")
              .agg(F.count(F.lit(1)).alias("clicks")))
    return per_ad.join(ad_labels, "adid").groupBy("userid", "label").agg(F.sum("clicks").alias("clicks"))
