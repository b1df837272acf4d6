"""Profile tables from the key-value store export.

Keys: ``label:userId:<userid>`` and ``label:page:<url>`` hold label lists,
``ctr:<ad id>`` one click-through rate as text, ``black:userId:list`` the
request blacklist (possibly split over several rows).  Prefixes are removed
by length because page URLs contain ':'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_PREFIX = "label:userId:"
PAGE_PREFIX = "label:page:"
CTR_KEY = r"\Actr:[0-9]+\z"
BLACKLIST_KEY = "black:userId:list"

# Plain or exponent decimal notation, nothing else (no hex, no suffixes).
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _labels(kv: DataFrame, prefix: str, subject: str) -> DataFrame:
    rows = kv.where(F.col("store_key").startswith(prefix))
    return (rows.select(F.substring("store_key", len(prefix) + 1, 1 << 30).alias(subject),
                        F.explode("store_values").alias("raw"))
            .select(subject, F.rtrim("raw").alias("label"))
            .where(F.col("label").isNotNull() & (F.length("label") > 0))
            .distinct())


def user_label_profiles(kv: DataFrame) -> DataFrame:
    """(userid, label): labels trimmed on the right, case kept."""
    return _labels(kv, USER_PREFIX, "userid")


def page_label_profiles(kv: DataFrame) -> DataFrame:
    """(page, label) from page keys; the URL keeps its colons."""
    return _labels(kv, PAGE_PREFIX, "page")


def ad_ctr_values(kv: DataFrame) -> DataFrame:
    """(ad_id, ctr): the first list element read as a finite decimal.

    One row per ad: when an export repeats a key with different valid
    rates, the lowest is kept.
    """
    rows = kv.where(F.col("store_key").rlike(CTR_KEY))
    text = F.regexp_replace(F.get("store_values", 0), r"^\s+|\s+$", "")
    ctr = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    out = rows.select(F.substring("store_key", 5, 1 << 30).try_cast("bigint").alias("ad_id"),
                      ctr.alias("ctr"))
    finite = ~F.isnan("ctr") & (F.abs("ctr") != F.lit(float("inf")))
    return (out.where(F.col("ad_id").isNotNull() & F.col("ctr").isNotNull() & finite)
            .groupBy("ad_id").agg(F.min("ctr").alias("ctr")))


def request_blacklist_users(kv: DataFrame) -> DataFrame:
    """(userid): every element of every blacklist row, exactly as stored."""
    return (kv.where(F.col("store_key") == BLACKLIST_KEY)
            .select(F.explode("store_values").alias("userid"))
            .where(F.col("userid").isNotNull()).distinct())


def profile_store(user_labels: DataFrame, page_labels: DataFrame, rates: DataFrame, blacklist: DataFrame) -> DataFrame:
    """(store_key, store_values, ctr): the profile tables as store keys, the
    reverse of the readers above.

    Lists are sorted and without repeats.  A rate stands in ``ctr``, with null
    in ``store_values``.  The store wants the whole blacklist under one key.
    """
    def lists(rows: DataFrame, key, value: str) -> DataFrame:
        return (rows.where(F.col(value).isNotNull()).groupBy(key.alias("store_key"))
                .agg(F.array_sort(F.collect_set(value)).alias("store_values")).withColumn("ctr", F.lit(None).cast("double")))

    saved_rates = rates.where("ad_id is not null and ctr is not null").select(
        F.concat(F.lit("ctr:"), F.col("ad_id").cast("string")).alias("store_key"),
        F.lit(None).cast("array<string>").alias("store_values"), "ctr")
    return (lists(user_labels, F.concat(F.lit(USER_PREFIX), "userid"), "label")
            .unionByName(lists(page_labels, F.concat(F.lit(PAGE_PREFIX), "page"), "label"))
            .unionByName(lists(blacklist, F.lit(BLACKLIST_KEY), "userid")).unionByName(saved_rates))


def store_export(store: DataFrame) -> DataFrame:
    """(store_key, store_values) of ``profile_store``, each rate as text."""
    # Rates too small for 25 places keep their exponent, which readers take too.
    plain = F.regexp_replace(F.format_string("%.25f", "ctr"), r"(\.[0-9]+?)0+$", "$1")
    text = F.when(plain.cast("double") == F.col("ctr"), plain).otherwise(F.col("ctr").cast("string"))
    return store.select("store_key", F.coalesce("store_values", F.array(text)).alias("store_values"))
