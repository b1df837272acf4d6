"""A click model: how likely an impression is clicked, given what is known
about its page, user and ad.

Everything known becomes a named feature, such as the ad, the site, the words
of its name and the labels of both.  Logistic regression weighs them, held
towards zero as by a normal prior, so that ads and pages with little history
are judged by what they share with others.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18


def page_host(page: Column) -> Column:
    """Lower-case host of a page URL, with or without a scheme; null if none."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(page)), r"^(?:[a-z][a-z0-9+.-]*://)?([^/?#:]+)", 1), F.lit(""))


def describe_impressions(impressions: DataFrame, requests: DataFrame, user_labels: DataFrame, page_labels: DataFrame,
                         catalog: DataFrame) -> DataFrame:
    """Add ``features`` (an array of strings) to ``impressions`` (request_id, ad_id...).

    Labels are sets: ``user_labels`` (userid, u), ``page_labels`` (page, p) and
    ``catalog`` (ad_id, a).  What is null or unknown adds no feature.
    """
    named = lambda name, value: F.concat(F.lit(f"{name}="), value)
    all_named = lambda name, column: F.coalesce(F.transform(column, lambda v: named(name, v)), F.array().cast("array<string>"))
    host = page_host(F.col("page"))
    shared = F.array_intersect(F.col("a"), F.concat(*(F.coalesce(c, F.array().cast("array<string>")) for c in ("u", "p"))))
    features = F.concat(
        F.array_compact(F.array(named("ad", F.col("ad_id").cast("string")), named("site", host),
                                F.when(F.size(shared) > 0, F.lit("shares a label")))),
        all_named("site word", F.array_distinct(F.regexp_extract_all(host, F.lit("[a-z]+"), 0))),
        all_named("page label", F.col("p")), all_named("ad label", F.col("a")))
    return (impressions.join(requests.select("request_id", "userid", "page"), "request_id", "left")
            .join(user_labels, "userid", "left").join(page_labels, "page", "left").join(catalog, "ad_id", "left")
            .select(*impressions.columns, features.alias("features")))


def _vectors(described: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=SLOTS, binary=True, inputCol="features", outputCol="vector").transform(described)


def train_click_model(described: DataFrame, path: str, prior_variance: float = 0.25) -> None:
    """Learn from ``described`` impressions (features, clicked) and save the
    model at ``path``, a new folder."""
    # One made-up click and one miss without features: defined for any input.
    made_up = described.sparkSession.createDataFrame([([], True), ([], False)], "features array<string>, clicked boolean")
    rows = _vectors(described.select("features", "clicked").unionByName(made_up)).select("vector", F.col("clicked").cast("double").alias("label"))
    rows = rows.persist()
    model = LogisticRegression(featuresCol="vector", maxIter=60, standardization=False, aggregationDepth=3,
                               regParam=1 / (prior_variance * rows.count())).fit(rows)
    rows.unpersist()
    model.save(path)


def predict_clicks(described: DataFrame, path: str) -> DataFrame:
    """Add ``p_click`` by the model saved at ``path``."""
    model = LogisticRegressionModel.load(path).setFeaturesCol("vector")
    scored = model.transform(_vectors(described))
    return scored.select(*described.columns, vector_to_array("probability")[1].alias("p_click"))


def mean_log_loss(predictions: DataFrame) -> float | None:
    """How surprised the predictions are by what was clicked, on average."""
    right = F.when(F.col("clicked"), F.col("p_click")).otherwise(1 - F.col("p_click"))
    return predictions.agg(F.avg(-F.log(right))).first()[0]
