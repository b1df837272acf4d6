"""The click monitor's ban loop, in batch form.

The monitor takes clicks in arrival batches.  Within a batch it drops users
already banned, adds the rest to per-(day, user, ad) counters that start at
the stored values, and bans a user when a counter touched in this batch
reaches the threshold.  The whole crossing batch counts; nothing is taken
back.

Batch form.  Nothing of a user's is dropped before their first ban, so a
key's counter after batch b is the stored value plus the running sum of the
key's clicks up to b.  The ban batch of a user is the earliest batch in
which any of their keys reaches the threshold, and a click is accepted when
its batch is at or before that batch.

Bounded groups.  Every touched batch adds at least one click, so a key with
a non-negative stored value crosses the threshold within its first
``threshold`` touched batches.  The running sum therefore only needs the
first ``threshold`` (key, batch) rows of each key: a ranking window with a
constant limit, which Spark plans as a per-partition top-k before the
shuffle (WindowGroupLimit).  A hot key never sends more than ``threshold``
rows per map task to one reducer.  Keys with a negative stored value (not a
real counter state, but possible in dirty data) take the unbounded path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions import clicks as C
from adpulse.operators.clicks import drop_blacklisted, with_time_keys

DEFAULT_THRESHOLD = 30
DEFAULT_BATCH_MS = 3_000

USER_KEY = ["dt", "userid", "adid"]
GEO_KEY = ["dt", "area", "city", "adid"]


def with_batch(clicks: DataFrame, batch_ms: int = DEFAULT_BATCH_MS) -> DataFrame:
    """Add the arrival batch number."""
    return clicks.withColumn("batch", C.arrival_batch(F.col("arrival_ms"), batch_ms))


def _crossings(key_batches: DataFrame, negative: DataFrame, threshold: int) -> DataFrame:
    """(userid, batch) rows where a key's counter reaches the threshold;
    ``negative`` has the keys whose counter starts below zero."""
    order = Window.partitionBy(*USER_KEY).orderBy("batch")
    running = Window.partitionBy(*USER_KEY).orderBy("batch").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = F.col("base") + F.sum("n").over(running)
    bounded = (key_batches
               .withColumn("rn", F.row_number().over(order))
               .where(F.col("rn") <= threshold)
               .withColumn("counter", total))
    unbounded = negative.withColumn("counter", total)
    # Each branch keeps its key partitioning through both windows; the
    # union comes after, so no second shuffle.
    return (bounded.select("userid", "batch", "counter")
            .unionByName(unbounded.select("userid", "batch", "counter"))
            .where(F.col("counter") >= threshold)
            .select("userid", "batch"))


def _new_bans(kept: DataFrame, base_counts: DataFrame, threshold: int) -> DataFrame:
    """(userid, ban_batch) from clicks (with dt and batch) of users not yet
    banned, with counters starting at ``base_counts`` (dt, userid, adid,
    clicks)."""
    base = (base_counts.groupBy(*USER_KEY)
            .agg(F.sum(F.coalesce(F.col("clicks"), F.lit(0))).alias("base")))
    # Pre-aggregate to one row per (key, batch) before the ranking shuffle.
    per_batch = kept.groupBy(*USER_KEY, "batch").agg(F.count(F.lit(1)).alias("n"))
    with_base = (per_batch.join(base, USER_KEY, "left")
                 .withColumn("base", F.coalesce(F.col("base"), F.lit(0))))
    # Few keys start below zero: their clicks are picked out before counting.
    negative = (kept.join(base.where("base < 0"), USER_KEY).groupBy(*USER_KEY, "batch", "base")
                .agg(F.count(F.lit(1)).alias("n")))
    return (_crossings(with_base.where("base >= 0"), negative, threshold)
            .groupBy("userid").agg(F.min("batch").alias("ban_batch")))


def dynamic_blacklist(clicks: DataFrame, blacklist: DataFrame, stored_counts: DataFrame,
                      threshold: int = DEFAULT_THRESHOLD,
                      batch_ms: int = DEFAULT_BATCH_MS) -> DataFrame:
    """Users the monitor bans, with the batch of the ban: (userid, ban_batch).

    ``clicks`` are parsed clicks (seq, arrival_ms, ts_ms, ..., userid, adid);
    ``stored_counts`` is the counter table (dt, userid, adid, clicks) as
    stored before the log.
    """
    kept = with_batch(with_time_keys(drop_blacklisted(clicks, blacklist)), batch_ms)
    return _new_bans(kept, stored_counts, threshold)


def monitor_step(clicks: DataFrame, blacklist: DataFrame, base_counts: DataFrame,
                 prior_bans: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                 batch_ms: int = DEFAULT_BATCH_MS) -> tuple[DataFrame, DataFrame]:
    """One step of the monitor over a slice of the log.

    ``base_counts`` are the counters before the slice (stored values plus
    earlier accepted clicks, several rows per key allowed) and
    ``prior_bans`` the bans made before it.  Returns (accepted clicks with
    dt, hm and batch; new bans).  Over the whole log with no prior state it
    equals the batch form.
    """
    timed = with_batch(with_time_keys(drop_blacklisted(clicks, blacklist)), batch_ms)
    kept = (timed.join(prior_bans.select("userid", F.col("ban_batch").alias("prior")),
                       "userid", "left")
            .where(F.col("prior").isNull() | (F.col("batch") <= F.col("prior"))))
    bans = _new_bans(kept.where(F.col("prior").isNull()), base_counts, threshold)
    accepted = (kept.join(bans, "userid", "left")
                .where(F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch")))
                .drop("prior", "ban_batch"))
    return accepted, bans


def accepted_clicks(clicks: DataFrame, blacklist: DataFrame, bans: DataFrame,
                    batch_ms: int = DEFAULT_BATCH_MS) -> DataFrame:
    """Clicks the monitor accepts: not stored-blacklisted, and at or before
    the user's ban batch when they are banned.  Adds ``batch``."""
    kept = with_batch(drop_blacklisted(clicks, blacklist), batch_ms)
    joined = kept.join(bans.select("userid", "ban_batch"), "userid", "left")
    return (joined.where(F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch")))
            .drop("ban_batch"))


def add_counts(stored: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert: add ``delta`` counts to a stored counter table.

    Keys present only in ``stored`` keep their value (null included); keys
    in ``delta`` get the stored value (null as 0) plus the delta; new keys
    are inserted.  One shuffle on the key.
    """
    old = stored.select(*keys, F.col("clicks").alias("old"), F.lit(None).cast("bigint").alias("add"))
    new = delta.select(*keys, F.lit(None).cast("bigint").alias("old"), F.col("clicks").alias("add"))
    merged = old.unionByName(new).groupBy(*keys).agg(
        F.sum("old").alias("old"), F.sum("add").alias("add"))
    total = (F.when(F.col("add").isNull(), F.col("old"))
             .otherwise(F.coalesce(F.col("old"), F.lit(0)) + F.col("add")))
    return merged.select(*keys, total.alias("clicks"))


def count_by(clicks: DataFrame, keys: list[str]) -> DataFrame:
    """Clicks per key, with dt from the event time."""
    return (with_time_keys(clicks).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("clicks")))


def final_click_blacklist(blacklist: DataFrame, bans: DataFrame) -> DataFrame:
    """The stored entries ('stored') and the users banned on top ('banned')."""
    stored = blacklist.select("userid").distinct().withColumn("source", F.lit("stored"))
    banned = (bans.join(blacklist.select("userid"), "userid", "left_anti")
              .select("userid", F.lit("banned").alias("source")))
    return stored.unionByName(banned)


def flag_accepted(clicks: DataFrame, blacklist: DataFrame, bans: DataFrame,
                  batch_ms: int = DEFAULT_BATCH_MS) -> DataFrame:
    """Every click with its batch and an ``accepted`` flag, for reports
    that need both the valid and the accepted volume in one pass."""
    listed = (blacklist.select("userid").where(F.col("userid").isNotNull()).distinct()
              .withColumn("listed", F.lit(True)))
    joined = (with_batch(clicks, batch_ms).join(listed, "userid", "left")
              .join(bans.select("userid", "ban_batch"), "userid", "left"))
    accepted = (F.col("listed").isNull()
                & (F.col("ban_batch").isNull() | (F.col("batch") <= F.col("ban_batch"))))
    return joined.withColumn("accepted", accepted).drop("listed", "ban_batch")
