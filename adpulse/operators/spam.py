"""Score users by how much they click like known abusers.

Each impression is ignored, clicked once or clicked repeatedly.  Listed users
and all others differ in how often each happens; a user's score is the
probability of being one of the listed, given what became of the user's
impressions.  What a user did is left out of the totals that the user is
compared with, so being listed does not change one's own score.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = ["ignored", "clicked_once", "clicked_again"]


def user_outcomes(impressions: DataFrame, callbacks: DataFrame, requests: DataFrame, blacklist: DataFrame) -> DataFrame:
    """(userid, ignored, clicked_once, clicked_again, listed): how many of
    each known user's impressions had each outcome."""
    clicks = callbacks.groupBy("impression_id").agg(F.count(F.lit(1)).alias("clicks"))
    shown = (impressions.dropDuplicates(["impression_id"]).join(clicks, "impression_id", "left")
             .join(requests.where("userid is not null").select("request_id", "userid"), "request_id"))
    number = F.coalesce("clicks", F.lit(0))
    counts = [F.count_if(test).alias(name) for name, test in zip(OUTCOMES, (number == 0, number == 1, number > 1))]
    listed = blacklist.select("userid").distinct().withColumn("listed", F.lit(True))
    return (shown.groupBy("userid").agg(*counts).join(listed, "userid", "left")
            .withColumn("listed", F.coalesce("listed", F.lit(False))))


def score_users(users: DataFrame) -> DataFrame:
    """Add ``score`` (0 to 1) to user_outcomes.

    One made-up impression of each outcome and one made-up user on each side
    keep the score defined whatever the tables hold.
    """
    totals = users.agg(*(F.coalesce(F.sum(F.when(F.col("listed") == side, value)), F.lit(0)).alias(f"{name}_{side}")
                         for side in (True, False)
                         for name, value in [*((o, F.col(o)) for o in OUTCOMES), ("users", F.lit(1))])).first()

    def others(name: str, side: bool):
        own = F.lit(1) if name == "users" else F.col(name)
        return F.lit(totals[f"{name}_{side}"]) - F.when(F.col("listed") == side, own).otherwise(0) + 1

    def log_share(name: str, side: bool):
        return F.log(others(name, side) / reduce(add, (others(o, side) for o in OUTCOMES)))

    evidence = [F.col(o) * (log_share(o, True) - log_share(o, False)) for o in OUTCOMES]
    odds = reduce(add, evidence, F.log(others("users", True) / others("users", False)))
    return users.withColumn("score", 1 / (1 + F.exp(-odds)))


def separation(scored: DataFrame) -> float:
    """The share of (listed, unlisted) pairs in which the listed user has the
    higher score, equal scores counting half."""
    rows = scored.select("score", F.col("listed").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", metricName="areaUnderROC").evaluate(rows)
