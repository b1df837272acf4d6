"""Ad selection: labels, candidates, scores and the winner per request.

An ad's score (CTR x price) does not depend on the request, so the best ad
for a set of labels is the best of each label's best ad.  The catalog is
therefore reduced to one winner per label, plus one overall winner for
requests without labels, before it meets the requests.  No plan joins
requests with the whole catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.joins import spread_join


def _empty_labels():
    return F.array().cast("array<string>")


def label_catalog(ads: DataFrame, ad_labels: DataFrame, label_names: DataFrame) -> DataFrame:
    """(ad_id, label, name, url, price): one row per distinct named label of
    each ad, or one row with a null label for an ad without named labels."""
    names = (label_names.where(F.col("name").isNotNull())
             .select(F.col("id").alias("label_id"), F.col("name").alias("label")))
    named = (ad_labels.select(F.col("advertisement_id").alias("ad_id"), "label_id")
             .join(names, "label_id").select("ad_id", "label").distinct())
    catalog = ads.select(F.col("id").alias("ad_id"), "name", "url", "price")
    return (catalog.join(named, "ad_id", "left")
            .select("ad_id", "label", "name", "url", "price"))


def score_ads(ads: DataFrame, ctr: DataFrame) -> DataFrame:
    """(ad_id, price, ctr, score): ads with a CTR and a price."""
    priced = ads.where(F.col("price").isNotNull()).select(F.col("id").alias("ad_id"), "price")
    return (priced.join(ctr.select("ad_id", "ctr"), "ad_id")
            .select("ad_id", "price", "ctr", (F.col("ctr") * F.col("price")).alias("score")))


def _best(key_cols: list[str], scored: DataFrame) -> DataFrame:
    """Highest score per key, ties to the lowest ad_id."""
    pick = F.max(F.struct(F.col("score"), (-F.col("ad_id")).alias("neg_id")))
    return (scored.groupBy(*key_cols).agg(pick.alias("best"))
            .select(*key_cols, (-F.col("best.neg_id")).alias("ad_id"),
                    F.col("best.score").alias("score")))


def best_ad_per_label(catalog: DataFrame, scored: DataFrame) -> DataFrame:
    """(label, ad_id, score, url): the best scored ad per label (labels
    trimmed on the right), plus a null-label row with the best of all."""
    labelled = (catalog.where(F.col("label").isNotNull())
                .select("ad_id", F.rtrim("label").alias("label")).distinct()
                .join(scored.select("ad_id", "score"), "ad_id"))
    per_label = _best(["label"], labelled)
    overall = (_best([], scored).where(F.col("ad_id").isNotNull())
               .select(F.lit(None).cast("string").alias("label"), "ad_id", "score"))
    urls = catalog.select("ad_id", "url").distinct()
    return per_label.unionByName(overall).join(urls, "ad_id", "left").select(
        "label", "ad_id", "score", "url")


def label_sets(user_labels: DataFrame, page_labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(userid, u) and (page, p): each profile's labels as one set."""
    return (user_labels.groupBy("userid").agg(F.collect_set("label").alias("u")),
            page_labels.groupBy("page").agg(F.collect_set("label").alias("p")))


def request_labels(requests: DataFrame, user_labels: DataFrame,
                   page_labels: DataFrame) -> DataFrame:
    """(request_id, labels): the sorted distinct union of the user's and the
    page's labels; empty when neither profile has any."""
    return labels_from_sets(requests, *label_sets(user_labels, page_labels))


def labels_from_sets(requests: DataFrame, users: DataFrame, pages: DataFrame) -> DataFrame:
    """request_labels with the profiles already gathered into sets."""
    joined = (requests.select("request_id", "userid", "page")
              .join(users, "userid", "left").join(pages, "page", "left"))
    labels = F.array_sort(F.array_distinct(F.concat(
        F.coalesce("u", _empty_labels()), F.coalesce("p", _empty_labels()))))
    return joined.select("request_id", labels.alias("labels"))


def select_winner(labels: DataFrame, best: DataFrame) -> DataFrame:
    """(request_id, status, ad_id, url, score) for every request.

    A request with labels takes the best of its labels' winners; a request
    without labels takes the overall winner (the null-label row, matched
    with a null-safe join).  No scored candidate gives 'no_candidate'.
    """
    keys = labels.select("request_id", F.explode(
        F.when(F.size("labels") == 0, F.array(F.lit(None).cast("string")))
        .otherwise(F.col("labels"))).alias("label"))
    hits = keys.join(best.withColumnRenamed("label", "best_label"),
                     keys["label"].eqNullSafe(F.col("best_label")))
    pick = F.max(F.struct(F.col("score"), (-F.col("ad_id")).alias("neg_id"), F.col("url")))
    winners = hits.groupBy("request_id").agg(pick.alias("w"))
    found = F.col("w").isNotNull()
    return (labels.select("request_id").join(winners, "request_id", "left")
            .select("request_id",
                    F.when(found, "ok").otherwise("no_candidate").alias("status"),
                    (-F.col("w.neg_id")).alias("ad_id"),
                    F.col("w.url").alias("url"),
                    F.col("w.score").alias("score")))


def top_ads_per_request(labels: DataFrame, catalog: DataFrame, scored: DataFrame, k: int = 10) -> DataFrame:
    """(request_id, rank, ad_id, url, score): the ``k`` best scored ads of
    each request, ties to the lower ad_id.

    The ``k`` best of a set of labels are among the ``k`` best of each label,
    so requests meet at most ``k`` ads per label; requests without labels
    meet the ``k`` best of the catalog.
    """
    best_first = [F.desc("score"), F.col("ad_id")]
    named = (catalog.where(F.col("label").isNotNull()).select("ad_id", F.rtrim("label").alias("label")).distinct()
             .join(scored.select("ad_id", "score"), "ad_id").select("ad_id", "score", "label"))
    any_label = scored.select("ad_id", "score").orderBy(*best_first).limit(k).withColumn("label", F.lit(None).cast("string"))
    per_label = (named.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(*best_first)))
                 .where(F.col("place") <= k).drop("place").unionByName(any_label).withColumnRenamed("label", "ad_label"))
    wanted = labels.select("request_id", F.explode(
        F.when(F.size("labels") == 0, F.array(F.lit(None).cast("string"))).otherwise(F.col("labels"))).alias("label"))
    lists = (per_label.groupBy("ad_label").agg(F.collect_list(F.struct("ad_id", "score")).alias("top"))
             .select("ad_label", F.col("top.ad_id").alias("ads"), F.col("top.score").alias("scores")))
    # Whole lists move to their request once; repeats and ranks are settled there.
    met = (wanted.join(lists, F.col("label").eqNullSafe(F.col("ad_label")))
           .select("request_id", "ads", "scores").repartition("request_id")
           .select("request_id", F.inline(F.arrays_zip("ads", "scores")).alias("ad_id", "score")).distinct())
    ranked = met.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*best_first)))
    return (ranked.where(F.col("rank") <= k).join(catalog.select("ad_id", "url").distinct(), "ad_id", "left")
            .select("request_id", "rank", "ad_id", "url", "score"))


def labelled_candidates(labels: DataFrame, catalog: DataFrame) -> DataFrame:
    """(request_id, ad_id): for requests with labels, every ad carrying one
    of them (catalog labels trimmed on the right, case kept).

    A request meets an ad once for each label they share; only the first of
    these counts, so the pairs need not be gathered to drop repeats.
    """
    ads = (catalog.where(F.col("label").isNotNull())
           .groupBy("ad_id").agg(F.array_sort(F.collect_set(F.rtrim("label"))).alias("own"))
           .select("ad_id", "own", F.posexplode("own").alias("place", "label"))
           .select("ad_id", "label", F.slice("own", F.lit(1), F.col("place")).alias("before")))
    wanted = (labels.select("request_id", F.explode("labels").alias("label"))
              .groupBy("request_id").agg(F.collect_set("label").alias("labels"))
              .select("request_id", "labels", F.explode("labels").alias("label")))
    return (spread_join(wanted, ads, "label", ["request_id"])
            .where((F.size("before") == 0) | ~F.arrays_overlap("before", "labels")).select("request_id", "ad_id"))


def catalog_wide_requests(labels: DataFrame) -> DataFrame:
    """(request_id): requests without labels, for which every ad is a
    candidate.  Kept as a list of requests rather than expanded against
    the catalog, which would multiply the two tables."""
    return labels.where(F.size("labels") == 0).select("request_id")


def rank_scored(candidates: DataFrame, scored: DataFrame) -> DataFrame:
    """(request_id, ad_id, score, rank): scored candidates ranked per
    request by score descending, ties to the lower ad_id."""
    order = Window.partitionBy("request_id").orderBy(F.desc("score"), "ad_id")
    return (candidates.join(scored.select("ad_id", "score"), "ad_id")
            .withColumn("rank", F.row_number().over(order))
            .select("request_id", "ad_id", "score", "rank"))

