"""Ad serving jobs over the logged requests, the store export and the
catalog."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.clicks import epoch_ms, utc_day
from adpulse.operators import capping as Cp
from adpulse.operators import limits as L
from adpulse.operators import profiles as Pr
from adpulse.operators import targeting as T
from adpulse.plans import clicks as click_plans
from adpulse.session import cut_lineage, run_path
from adpulse.sources.sinks import write_table
from adpulse.sources.tables import read_table


def _kv(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "kv_dump")


def user_label_profiles(spark: SparkSession, base: str) -> DataFrame:
    """User labels from the store export."""
    return Pr.user_label_profiles(_kv(spark, base))


def page_label_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Page labels from the store export."""
    return Pr.page_label_profiles(_kv(spark, base))


def ad_ctr_values(spark: SparkSession, base: str) -> DataFrame:
    """Click-through rates from the store export."""
    return Pr.ad_ctr_values(_kv(spark, base))


def request_blacklist_users(spark: SparkSession, base: str) -> DataFrame:
    """The request blacklist from the store export."""
    return Pr.request_blacklist_users(_kv(spark, base))


def save_profiles(spark: SparkSession, base: str, out: str) -> None:
    """Write the four profile tables extracted from the store export."""
    kv = _kv(spark, base)
    write_table(Pr.user_label_profiles(kv), os.path.join(out, "user_labels"))
    write_table(Pr.page_label_profiles(kv), os.path.join(out, "page_labels"))
    write_table(Pr.ad_ctr_values(kv), os.path.join(out, "ad_ctr"))
    write_table(Pr.request_blacklist_users(kv), os.path.join(out, "request_blacklist"))


def load_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Writes the profile tables, then returns them as one long table."""
    out = run_path(spark, "profiles")
    save_profiles(spark, base, out)
    null_s, null_d = F.lit(None).cast("string"), F.lit(None).cast("double")
    read = spark.read.parquet
    return (read(os.path.join(out, "user_labels")).select(
                F.lit("user_label").alias("kind"), F.col("userid").alias("subject"), "label",
                null_d.alias("ctr"))
            .unionByName(read(os.path.join(out, "page_labels")).select(
                F.lit("page_label").alias("kind"), F.col("page").alias("subject"), "label",
                null_d.alias("ctr")))
            .unionByName(read(os.path.join(out, "ad_ctr")).select(
                F.lit("ctr").alias("kind"), F.col("ad_id").cast("string").alias("subject"),
                null_s.alias("label"), "ctr"))
            .unionByName(read(os.path.join(out, "request_blacklist")).select(
                F.lit("request_blacklist").alias("kind"), F.col("userid").alias("subject"),
                null_s.alias("label"), null_d.alias("ctr"))))


def label_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Every ad with its label names (null for unlabelled ads)."""
    return T.label_catalog(read_table(spark, base, "advertisement"),
                           read_table(spark, base, "advertisement_label"),
                           read_table(spark, base, "label_name"))


def score_ads(spark: SparkSession, base: str, rates: str | None = None) -> DataFrame:
    """CTR x price of every priced ad with a rate.  ``rates`` names the folder
    of refreshed rates that click feedback saved; without it the rates of the
    store export count."""
    ctr = spark.read.parquet(rates).where("ctr is not null") if rates else ad_ctr_values(spark, base)
    return T.score_ads(read_table(spark, base, "advertisement"), ctr)


def best_ad_per_label(spark: SparkSession, base: str) -> DataFrame:
    """The best-scoring ad per label, plus the overall best."""
    return T.best_ad_per_label(label_catalog(spark, base), score_ads(spark, base))


def unknown_profile_labels(spark: SparkSession, base: str) -> DataFrame:
    """Profile labels that equal no label name (names trimmed on the right)."""
    names = read_table(spark, base, "label_name").where(F.col("name").isNotNull()).select(
        F.rtrim("name").alias("label"))
    users = user_label_profiles(spark, base).select(
        "label", F.col("userid"), F.lit(None).cast("string").alias("page"))
    pages = page_label_profiles(spark, base).select(
        "label", F.lit(None).cast("string").alias("userid"), F.col("page"))
    return (users.unionByName(pages).join(names, "label", "left_anti")
            .groupBy("label").agg(F.countDistinct("userid").alias("users"),
                                  F.countDistinct("page").alias("pages")))


def gate_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every request flagged when its user is on the request blacklist."""
    return L.gate_requests(read_table(spark, base, "ad_requests"),
                           request_blacklist_users(spark, base))


def limit_requests(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of the per-user request limit for every request."""
    return L.limit_requests(read_table(spark, base, "ad_requests"),
                            request_blacklist_users(spark, base))


def updated_request_blacklist(spark: SparkSession, base: str) -> DataFrame:
    """The request blacklist after the limit's new bans."""
    listed = request_blacklist_users(spark, base)
    triggers = L.ban_triggers(read_table(spark, base, "ad_requests"), listed)
    return L.updated_request_blacklist(listed, triggers)


def request_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each request's sorted targeting labels."""
    return T.request_labels(read_table(spark, base, "ad_requests"),
                            user_label_profiles(spark, base), page_label_profiles(spark, base))


def select_winner(spark: SparkSession, base: str) -> DataFrame:
    """The best scored ad per request, before blacklist and limits."""
    return T.select_winner(request_labels(spark, base), best_ad_per_label(spark, base))


def top_ads_per_request(spark: SparkSession, base: str) -> DataFrame:
    """The ten best scored ads for each request, as alternatives to the winner."""
    return T.top_ads_per_request(request_labels(spark, base), label_catalog(spark, base), score_ads(spark, base))


def candidate_ads_compact(spark: SparkSession, base: str) -> DataFrame:
    """Each request's eligible ads.  A request without labels may take any
    ad, which one row with ``all_ads`` and no ad says."""
    labels = request_labels(spark, base)
    return (T.labelled_candidates(labels, label_catalog(spark, base)).withColumn("all_ads", F.lit(False))
            .unionByName(T.catalog_wide_requests(labels).select(
                "request_id", F.lit(None).cast("long").alias("ad_id"), F.lit(True).alias("all_ads"))))


def decide(spark: SparkSession, base: str) -> DataFrame:
    """One decision per request: invalid, blocked, ok (with the ad) or
    no_candidate."""
    limited = limit_requests(spark, base)
    winners = select_winner(spark, base)
    served = F.col("outcome") == "served"
    status = F.when(served, F.col("status")).otherwise(F.col("outcome"))

    def keep(c: str):
        return F.when(served & (F.col("status") == "ok"), F.col(c))

    return (limited.join(winners, "request_id")
            .select("request_id", status.alias("status"), keep("ad_id").alias("ad_id"),
                    keep("url").alias("url"), keep("score").alias("score")))


def serve_ads_job(spark: SparkSession, base: str, out: str) -> None:
    """The ad request job: writes the profile tables, the request blacklist
    with the limit's new bans, and one decision per request."""
    save_profiles(spark, base, os.path.join(out, "profiles"))
    write_table(updated_request_blacklist(spark, base), os.path.join(out, "request_blacklist"))
    write_table(decide(spark, base), os.path.join(out, "decisions"))


def serve_ads(spark: SparkSession, base: str) -> DataFrame:
    """Runs the ad request job and returns its decisions."""
    out = run_path(spark, "serve_ads")
    serve_ads_job(spark, base, out)
    return spark.read.parquet(os.path.join(out, "decisions"))


def serve_ads_capped(spark: SparkSession, base: str, cap: int = 3) -> DataFrame:
    """The ad request job with a limit on repetition: no user is shown one ad
    more than ``cap`` times a UTC day, so that the next-best ads get their
    turn.  Writes one decision per request and returns them."""
    requests = read_table(spark, base, "ad_requests")
    plain = cut_lineage(_with_day(decide(spark, base), requests))
    served = plain.where(F.col("status") == "ok")
    days = cut_lineage(Cp.crowded_days(served, cap))
    depth = days.agg(F.max("depth")).first()[0] or 1
    again = served.join(days, Cp.USER_DAY, "left_semi").select("request_id", *Cp.USER_DAY)
    asked = cut_lineage(requests.join(again.drop("userid"), "request_id"))
    labels = T.request_labels(asked, user_label_profiles(spark, base), page_label_profiles(spark, base))
    catalog = label_catalog(spark, base)
    chosen = Cp.choose_in_turn(asked.drop("page").join(labels, "request_id"), days,
                               Cp.best_ads_by_label(catalog, score_ads(spark, base), depth), cap)
    urls = read_table(spark, base, "advertisement").select(F.col("id").alias("ad_id"), "url")
    in_turn = chosen.join(urls, "ad_id", "left").select(
        "request_id", F.when(F.col("ad_id").isNull(), "no_candidate").otherwise("ok").alias("status"), "ad_id", "url", "score")
    out = os.path.join(run_path(spark, "serve_ads_capped"), "decisions")
    write_table(plain.join(again, "request_id", "left_anti").select(*in_turn.columns).unionByName(in_turn), out)
    return spark.read.parquet(out)


def _with_day(df: DataFrame, requests: DataFrame) -> DataFrame:
    return df.join(requests.select("request_id", "userid",
                                   utc_day(epoch_ms(F.col("req_ts"))).alias("day")),
                   "request_id")


def request_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily counts of the request job's outcomes."""
    decisions = _with_day(decide(spark, base), read_table(spark, base, "ad_requests"))

    def count(s: str):
        return F.count(F.when(F.col("status") == s, True)).alias(s)

    return decisions.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), count("ok"), count("blocked"),
        count("no_candidate"), count("invalid"))


def ad_impressions_daily(spark: SparkSession, base: str) -> DataFrame:
    """Impressions and distinct users per day and served ad."""
    decisions = _with_day(decide(spark, base).where(F.col("status") == "ok"),
                          read_table(spark, base, "ad_requests"))
    return decisions.groupBy("day", "ad_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.countDistinct("userid").alias("users"))


def label_demand(spark: SparkSession, base: str) -> DataFrame:
    """Per request label: requests carrying it and ads able to answer it."""
    demand = (request_labels(spark, base).select(F.explode("labels").alias("label"))
              .groupBy("label").agg(F.count(F.lit(1)).alias("requests")))
    supply = (label_catalog(spark, base).where(F.col("label").isNotNull())
              .select(F.rtrim("label").alias("label"), "ad_id")
              .groupBy("label").agg(F.countDistinct("ad_id").alias("ads")))
    return (demand.join(supply, "label", "left")
            .select("label", "requests", F.coalesce("ads", F.lit(0)).alias("ads")))


def abusive_users_both_paths(spark: SparkSession, base: str) -> DataFrame:
    """Users banned by the click monitor and by the request limit."""
    requests = read_table(spark, base, "ad_requests")
    triggers = L.ban_triggers(requests, request_blacklist_users(spark, base))
    ban_ts = triggers.join(requests.select(F.col("request_id").alias("trig_id"),
                                           F.col("req_ts").alias("ban_ts")), "trig_id")
    return (click_plans.dynamic_blacklist(spark, base)
            .join(ban_ts.select("userid", "ban_ts"), "userid")
            .select("userid", "ban_batch", "ban_ts"))


# Reference SQL (DuckDB).

USER_LABEL_PROFILES_SQL = """
SELECT DISTINCT substr(store_key, 14) AS userid, rtrim(v, ' ') AS label
FROM (SELECT store_key, unnest(store_values) AS v FROM kv_dump
      WHERE starts_with(store_key, 'label:userId:'))
WHERE rtrim(v, ' ') <> ''
"""

PAGE_LABEL_PROFILES_SQL = """
SELECT DISTINCT substr(store_key, 12) AS page, rtrim(v, ' ') AS label
FROM (SELECT store_key, unnest(store_values) AS v FROM kv_dump
      WHERE starts_with(store_key, 'label:page:'))
WHERE rtrim(v, ' ') <> ''
"""

AD_CTR_VALUES_SQL = r"""
SELECT TRY_CAST(substr(store_key, 5) AS BIGINT) AS ad_id, min(CAST(t AS DOUBLE)) AS ctr
FROM (SELECT store_key, regexp_replace(store_values[1], '^\s+|\s+$', '', 'g') AS t
      FROM kv_dump WHERE regexp_full_match(store_key, 'ctr:[0-9]+'))
WHERE regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND isfinite(CAST(t AS DOUBLE)) AND TRY_CAST(substr(store_key, 5) AS BIGINT) IS NOT NULL
GROUP BY 1
"""

REQUEST_BLACKLIST_USERS_SQL = """
SELECT DISTINCT unnest(store_values) AS userid FROM kv_dump
WHERE store_key = 'black:userId:list'
"""

PROFILE_TABLES_SQL = f"""
SELECT 'user_label' AS kind, userid AS subject, label, NULL::DOUBLE AS ctr
FROM ({USER_LABEL_PROFILES_SQL})
UNION ALL SELECT 'page_label', page, label, NULL FROM ({PAGE_LABEL_PROFILES_SQL})
UNION ALL SELECT 'ctr', CAST(ad_id AS VARCHAR), NULL, ctr FROM ({AD_CTR_VALUES_SQL})
UNION ALL SELECT 'request_blacklist', userid, NULL, NULL FROM ({REQUEST_BLACKLIST_USERS_SQL})
"""

LABEL_CATALOG_SQL = """
SELECT a.id AS ad_id, l.label, a.name, a.url, a.price
FROM advertisement a LEFT JOIN (
  SELECT DISTINCT advertisement_id AS ad_id, n.name AS label
  FROM advertisement_label x JOIN label_name n ON n.id = x.label_id
  WHERE n.name IS NOT NULL) l ON l.ad_id = a.id
"""

SCORED_ADS_SQL = f"""
SELECT a.id AS ad_id, a.price, c.ctr, c.ctr * a.price AS score
FROM advertisement a JOIN ({AD_CTR_VALUES_SQL}) c ON c.ad_id = a.id
WHERE a.price IS NOT NULL
"""

BEST_AD_PER_LABEL_SQL = f"""
WITH s AS ({SCORED_ADS_SQL}),
lab AS (SELECT DISTINCT ad_id, rtrim(label, ' ') AS label FROM ({LABEL_CATALOG_SQL})
        WHERE label IS NOT NULL),
ranked AS (
  SELECT label, ad_id, score,
         row_number() OVER (PARTITION BY label ORDER BY score DESC, ad_id) AS r
  FROM lab JOIN s USING (ad_id)
  UNION ALL
  SELECT NULL, ad_id, score, row_number() OVER (ORDER BY score DESC, ad_id) FROM s
)
SELECT label, ad_id, score, a.url FROM ranked JOIN advertisement a ON a.id = ad_id WHERE r = 1
"""

UNKNOWN_PROFILE_LABELS_SQL = f"""
WITH p AS (SELECT label, userid, NULL AS page FROM ({USER_LABEL_PROFILES_SQL})
           UNION ALL SELECT label, NULL, page FROM ({PAGE_LABEL_PROFILES_SQL}))
SELECT label, count(DISTINCT userid) AS users, count(DISTINCT page) AS pages FROM p
WHERE label NOT IN (SELECT rtrim(name, ' ') FROM label_name WHERE name IS NOT NULL)
GROUP BY label
"""

GATED_REQUESTS_SQL = f"""
SELECT request_id, userid,
       coalesce(userid IN (SELECT userid FROM ({REQUEST_BLACKLIST_USERS_SQL})), false) AS blocked
FROM ad_requests
"""

# The limit as a literal recursive walk over each user's requests.
LIMITED_REQUESTS_SQL = f"""
WITH RECURSIVE listed AS ({REQUEST_BLACKLIST_USERS_SQL}),
r AS (
  SELECT request_id, userid, epoch_us(req_ts) AS t,
         row_number() OVER (PARTITION BY userid ORDER BY epoch_us(req_ts), request_id) AS rn
  FROM ad_requests
  WHERE userid IS NOT NULL AND userid NOT IN (SELECT userid FROM listed)
), s(userid, rn, anchor, n, trig) AS (
  SELECT userid, rn, t, 1, false FROM r WHERE rn = 1
  UNION ALL
  SELECT r.userid, r.rn,
    CASE WHEN r.t >= s.anchor + 60000000 THEN r.t ELSE s.anchor END,
    CASE WHEN r.t >= s.anchor + 60000000 THEN 1 WHEN s.n < 5 THEN s.n + 1 ELSE s.n END,
    r.t < s.anchor + 60000000 AND s.n >= 5
  FROM s JOIN r ON r.userid = s.userid AND r.rn = s.rn + 1
  WHERE NOT s.trig
)
SELECT a.request_id, a.userid,
  CASE WHEN a.userid IS NULL THEN 'invalid'
       WHEN a.userid IN (SELECT userid FROM listed) THEN 'blocked'
       WHEN s.rn IS NULL THEN 'blocked' ELSE 'served' END AS outcome,
  coalesce(s.trig, false) AS triggers_ban
FROM ad_requests a LEFT JOIN r USING (request_id)
LEFT JOIN s ON s.userid = r.userid AND s.rn = r.rn
"""

UPDATED_REQUEST_BLACKLIST_SQL = f"""
SELECT userid, 'stored' AS source FROM ({REQUEST_BLACKLIST_USERS_SQL})
UNION ALL
SELECT DISTINCT userid, 'banned' FROM ({LIMITED_REQUESTS_SQL}) WHERE triggers_ban
"""

REQUEST_LABELS_SQL = f"""
SELECT request_id,
       coalesce(list_sort(list_distinct(list(label) FILTER (WHERE label IS NOT NULL))),
                []::VARCHAR[]) AS labels
FROM ad_requests r LEFT JOIN (
  SELECT r.request_id AS rid, u.label FROM ad_requests r JOIN ({USER_LABEL_PROFILES_SQL}) u USING (userid)
  UNION ALL
  SELECT r.request_id, p.label FROM ad_requests r JOIN ({PAGE_LABEL_PROFILES_SQL}) p USING (page)
) x ON x.rid = r.request_id
GROUP BY request_id
"""

CANDIDATE_ADS_COMPACT_SQL = f"""
WITH rl AS ({REQUEST_LABELS_SQL})
SELECT DISTINCT rl.request_id, c.ad_id, false AS all_ads
FROM rl, unnest(rl.labels) AS u(label) JOIN ({LABEL_CATALOG_SQL}) c ON rtrim(c.label, ' ') = u.label
UNION ALL
SELECT request_id, NULL, true FROM rl WHERE len(labels) = 0
"""

# Winners straight from the definition: every candidate (label match, or
# the whole catalog for a request without labels), ranked by score.
SELECTED_WINNERS_SQL = f"""
WITH rl AS ({REQUEST_LABELS_SQL}),
cat AS (SELECT DISTINCT ad_id, rtrim(label, ' ') AS label FROM ({LABEL_CATALOG_SQL})
        WHERE label IS NOT NULL),
s AS ({SCORED_ADS_SQL}),
cand AS (
  SELECT DISTINCT rl.request_id, cat.ad_id FROM rl, unnest(rl.labels) AS u(label)
  JOIN cat ON cat.label = u.label
  UNION ALL
  SELECT rl.request_id, a.id FROM rl, advertisement a WHERE len(rl.labels) = 0
),
ranked AS (
  SELECT c.request_id, c.ad_id, s.score,
         row_number() OVER (PARTITION BY c.request_id ORDER BY s.score DESC, c.ad_id) AS r
  FROM cand c JOIN s USING (ad_id)
)
SELECT q.request_id, CASE WHEN k.ad_id IS NULL THEN 'no_candidate' ELSE 'ok' END AS status,
       k.ad_id, a.url, k.score
FROM ad_requests q LEFT JOIN (SELECT * FROM ranked WHERE r = 1) k USING (request_id)
LEFT JOIN advertisement a ON a.id = k.ad_id
"""

SERVED_DECISIONS_SQL = f"""
SELECT l.request_id,
       CASE WHEN l.outcome = 'served' THEN w.status ELSE l.outcome END AS status,
       CASE WHEN l.outcome = 'served' THEN w.ad_id END AS ad_id,
       CASE WHEN l.outcome = 'served' THEN w.url END AS url,
       CASE WHEN l.outcome = 'served' THEN w.score END AS score
FROM ({LIMITED_REQUESTS_SQL}) l JOIN ({SELECTED_WINNERS_SQL}) w USING (request_id)
"""

REQUEST_STATUS_DAILY_SQL = f"""
SELECT strftime(timezone('UTC', req_ts), '%Y-%m-%d') AS day, count(*) AS requests,
       count(*) FILTER (WHERE status = 'ok') AS ok,
       count(*) FILTER (WHERE status = 'blocked') AS blocked,
       count(*) FILTER (WHERE status = 'no_candidate') AS no_candidate,
       count(*) FILTER (WHERE status = 'invalid') AS invalid
FROM ad_requests JOIN ({SERVED_DECISIONS_SQL}) USING (request_id) GROUP BY 1
"""

AD_IMPRESSIONS_DAILY_SQL = f"""
SELECT strftime(timezone('UTC', req_ts), '%Y-%m-%d') AS day, ad_id, count(*) AS impressions,
       count(DISTINCT userid) AS users
FROM ad_requests JOIN ({SERVED_DECISIONS_SQL}) USING (request_id)
WHERE status = 'ok' GROUP BY ALL
"""

LABEL_DEMAND_SQL = f"""
SELECT d.label, d.requests, coalesce(s.ads, 0) AS ads
FROM (SELECT label, count(*) AS requests
      FROM ({REQUEST_LABELS_SQL}), unnest(labels) AS u(label) GROUP BY label) d
LEFT JOIN (SELECT rtrim(label, ' ') AS label, count(DISTINCT ad_id) AS ads
           FROM ({LABEL_CATALOG_SQL}) WHERE label IS NOT NULL GROUP BY 1) s USING (label)
"""

ABUSIVE_USERS_BOTH_PATHS_SQL = f"""
SELECT b.userid, b.ban_batch, timezone('UTC', a.req_ts) AS ban_ts
FROM ({click_plans.MONITOR_BANS_SQL}) b
JOIN ({LIMITED_REQUESTS_SQL}) l ON l.userid = b.userid AND l.triggers_ban
JOIN ad_requests a ON a.request_id = l.request_id
"""
