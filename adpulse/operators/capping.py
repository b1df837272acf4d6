"""Frequency capping: no user sees one ad more than ``cap`` times a day.

Requests are decided in time order, so each choice depends on the user's
earlier ones of that day.  Two facts keep this small:

* Where no ad wins more than ``cap`` of a user's requests of a day, the plain
  winners already are the answer.  Only the other user days are decided step
  by step.
* Each ad that has reached the cap took ``cap`` requests, so the last of n
  requests looks at no more than (n - 1) / cap + 1 ads of each of its labels.

The request limit bounds n: a user gets at most five ads a minute.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER_DAY = ["userid", "day"]
TURN_COLUMNS = [*USER_DAY, "request_id", "labels", "label", "ad_id", "score"]
ANY_LABEL = ""  # stands for the whole catalog; no profile has an empty label


def crowded_days(served: DataFrame, cap: int) -> DataFrame:
    """(userid, day, depth): user days on which one ad wins more than ``cap``
    requests of ``served`` (userid, day, ad_id), and how many ads of a label
    their requests can get to see."""
    per_ad = served.groupBy(*USER_DAY, "ad_id").agg(F.count(F.lit(1)).alias("n"))
    days = per_ad.groupBy(*USER_DAY).agg(F.max("n").alias("most"), F.sum("n").alias("requests"))
    return days.where(F.col("most") > cap).select(
        *USER_DAY, (F.floor((F.col("requests") - 1) / cap) + 1).cast("int").alias("depth"))


def best_ads_by_label(catalog: DataFrame, scored: DataFrame, depth: int) -> DataFrame:
    """(label, ads): the ``depth`` best scored ads of each label as a list of
    (ad_id, score), best first, and those of the catalog under ANY_LABEL."""
    best_first = [F.desc("score"), F.col("ad_id")]
    scores = scored.select("ad_id", "score")
    named = (catalog.select("ad_id", F.rtrim("label").alias("label")).where(F.col("label") != ANY_LABEL).distinct()
             .join(scores, "ad_id")
             .withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(*best_first)))
             .where(F.col("place") <= depth).select("label", "ad_id", "score"))
    overall = scores.orderBy(*best_first).limit(depth).select(F.lit(ANY_LABEL).alias("label"), "ad_id", "score")
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("ad_id"))))
    return (named.unionByName(overall).groupBy("label").agg(ordered.alias("o"))
            .select("label", F.transform("o", lambda a: F.struct(a["ad_id"].alias("ad_id"), (-a["s"]).alias("score"))).alias("ads")))


def _in_turn(cap: int):
    """Decide user days one after the other: each request takes its best ad
    below the cap.  A user day's ad lists come before its requests."""

    def decide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user_day = None
        for rows in batches:
            requests, chosen = [], []
            for user, day, request, labels, label, ids, scores in zip(*(rows[c] for c in TURN_COLUMNS)):
                if (user, day) != user_day:
                    user_day = user, day
                    ads: dict[str, tuple] = {}
                    start: dict[str, int] = {}  # ads before it have reached the cap
                    shown: dict[int, int] = {}
                if label is not None:
                    ads[label] = ids, scores
                    continue
                best = None
                for wanted in labels:
                    found, score = ads.get(wanted, ((), ()))
                    at = start.get(wanted, 0)
                    while at < len(found) and shown.get(found[at], 0) >= cap:
                        at += 1
                    start[wanted] = at
                    if at < len(found):
                        best = min(best, (-score[at], found[at])) if best else (-score[at], found[at])
                if best:
                    shown[best[1]] = shown.get(best[1], 0) + 1
                requests.append(request)
                chosen.append(best)
            yield pd.DataFrame({
                "request_id": pd.array(requests, dtype="int64"),
                "ad_id": pd.array([int(c[1]) if c else None for c in chosen], dtype="Int64"),
                "score": pd.array([float(-c[0]) if c else None for c in chosen], dtype="Float64")})

    return decide


def choose_in_turn(requests: DataFrame, days: DataFrame, best: DataFrame, cap: int) -> DataFrame:
    """(request_id, ad_id, score) for ``requests`` (request_id, userid, day,
    req_ts, labels), decided in time order within each of ``days``; the ad is
    null if all of a request's ads have reached the cap.

    Each task walks through its sorted user days: there are far more of them
    than could each be handed to Python as a group of its own.
    """
    keyed = requests.withColumn("labels", F.when(F.size("labels") > 0, F.col("labels")).otherwise(F.array(F.lit(ANY_LABEL))))
    wanted = keyed.select(*USER_DAY, F.explode("labels").alias("label")).distinct().join(days, USER_DAY)
    lists = (wanted.join(best, "label").withColumn("ads", F.slice("ads", F.lit(1), F.col("depth")))
             .select(*USER_DAY, F.lit(0).cast("bigint").alias("request_id"), "label", "ads.ad_id", "ads.score"))
    turns = (keyed.select(*USER_DAY, "req_ts", "request_id", "labels").unionByName(lists, allowMissingColumns=True)
             .repartition(*USER_DAY).sortWithinPartitions(*USER_DAY, F.col("label").isNull(), "req_ts", "request_id"))
    return turns.select(*TURN_COLUMNS).mapInPandas(_in_turn(cap), "request_id bigint, ad_id bigint, score double")
