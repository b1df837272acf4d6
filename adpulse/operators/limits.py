"""Request gating and the per-user request limit.

The limit: a user's first request opens a window of ``window_ms``; requests
two to ``limit`` in it are counted; the next one inside the window is still
served but bans the user for good.  A request at or after the window's end
opens a new window; windows are never extended.  Requests of listed users
are refused and not counted.

Batch form.  Only the request that triggers the ban has to be found per
user: requests before it are served, requests after it refused.  Finding it
is a fold over the user's requests in (time, id) order, which is inherently
sequential; the plan bounds what reaches the fold:

* A window holds at most ``limit`` requests without a ban, and an interval
  shorter than ``window_ms`` meets at most two windows.  So once
  ``2 * limit + 1`` requests fall in one aligned ``window_ms`` bucket, the
  trigger lies at or before the last of them.  The first such bucket per
  user (an aggregate, combined map-side) cuts the user's timeline; later
  buckets are refused without further work, and only the first
  ``2 * limit + 1`` requests of the cut bucket are kept (a ranking window
  with a constant limit, planned as a partial top-k before the shuffle).
* Every earlier bucket holds at most ``2 * limit`` requests.  The fold
  runs per (user, chunk of ``chunk_windows`` windows), so a group holds at
  most ``2 * limit * chunk_windows + 2 * limit + 1`` requests.  A chunk's
  entry state is either "no open window" or a window anchored at one of
  the (at most ``2 * limit``) requests of the last ``window_ms`` before it,
  so each chunk folds once per possible entry state, in parallel.
* The per-user walk then chains only the chunk summaries (one per active
  chunk), so nothing that grows with the request volume is gathered per
  user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


DEFAULT_LIMIT = 5
DEFAULT_WINDOW_MS = 60_000


def gate_requests(requests: DataFrame, blacklist: DataFrame) -> DataFrame:
    """(request_id, userid, blocked): blocked when the userid is listed."""
    listed = blacklist.select("userid").distinct().withColumn("listed", F.lit(True))
    return (requests.select("request_id", "userid").join(listed, "userid", "left")
            .select("request_id", "userid",
                    F.coalesce(F.col("listed"), F.lit(False)).alias("blocked")))


def _micros(ts):
    """Request times keep their microseconds: order and windows use them."""
    return F.unix_micros(ts.cast("timestamp"))


def _chunk_transfers(rows: DataFrame, limit: int, window_us: int, chunk_us: int) -> DataFrame:
    """Per (userid, chunk): what the chunk does to every possible entry state.

    The state entering a chunk is 'no open window' or a window anchored at
    one of the requests of the last ``window_us`` before the chunk (they are
    carried into the chunk as ``carry`` rows; the window's count so far is
    the number of carried requests at or after the anchor).  For each entry
    the fold over the chunk's own requests gives the exit anchor and, if
    the limit is hit, the triggering request.
    """
    own = rows.select("userid", "chunk", "ts_us", "request_id", F.lit(False).alias("carry"))
    carried = (rows.where(F.col("ts_us") >= (F.col("chunk") + 1) * chunk_us - window_us)
               .select("userid", (F.col("chunk") + 1).alias("chunk"), "ts_us", "request_id",
                       F.lit(True).alias("carry")))
    grouped = (own.unionByName(carried).groupBy("userid", "chunk")
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.col("ts_us").alias("ts"), F.col("request_id").alias("id"),
                   F.col("carry")))).alias("rows"))
               .where(F.exists("rows", lambda r: ~r["carry"])))
    null_l = F.lit(None).cast("bigint")

    def state(anchor_ts, anchor_id, n, trig_ts, trig_id):
        return F.struct(anchor_ts.alias("a_ts"), anchor_id.alias("a_id"), n.alias("n"),
                        trig_ts.alias("t_ts"), trig_id.alias("t_id"))

    def step(acc, x):
        opens = acc["a_ts"].isNull() | (x["ts"] >= acc["a_ts"] + F.lit(window_us))
        return (F.when(acc["t_ts"].isNotNull() | x["carry"], acc)
                .when(opens, state(x["ts"], x["id"], F.lit(1), null_l, null_l))
                .when(acc["n"] < limit,
                      state(acc["a_ts"], acc["a_id"], acc["n"] + 1, null_l, null_l))
                .otherwise(state(acc["a_ts"], acc["a_id"], acc["n"], x["ts"], x["id"])))

    def start_from(e):
        after = F.filter("rows", lambda r: r["carry"] & (
            (r["ts"] > e["ts"]) | ((r["ts"] == e["ts"]) & (r["id"] >= e["id"]))))
        return (F.when(e["ts"].isNull(), state(null_l, null_l, F.lit(0), null_l, null_l))
                .otherwise(state(e["ts"], e["id"], F.size(after), null_l, null_l)))

    entries = F.concat(
        F.array(F.struct(null_l.alias("ts"), null_l.alias("id"))),
        F.transform(F.filter("rows", lambda r: r["carry"]),
                    lambda r: F.struct(r["ts"].alias("ts"), r["id"].alias("id"))))
    transfers = F.transform(entries, lambda e: F.struct(
        e["id"].alias("entry"), F.aggregate("rows", start_from(e), step).alias("exit")))
    return grouped.select("userid", "chunk", transfers.alias("transfers"))


def _compose(transfers: DataFrame, window_us: int, chunk_us: int) -> DataFrame:
    """Walk each user's chunks in order, applying the chunk transfers.

    The per-user list holds one small summary per active chunk, so it grows
    with the user's active span in chunks, never with the number of
    requests.  Returns (userid, trig_ts, trig_id) for users who are banned.
    """
    null_l = F.lit(None).cast("bigint")
    init = F.struct(F.lit(-1).cast("bigint").alias("chunk"), null_l.alias("a_ts"),
                    null_l.alias("a_id"), null_l.alias("t_ts"), null_l.alias("t_id"))

    def step(acc, c):
        # The open window survives into this chunk only from the chunk just
        # before it and only if it reaches past this chunk's start.
        alive = ((c["chunk"] == acc["chunk"] + 1) & acc["a_ts"].isNotNull()
                 & (acc["a_ts"] + F.lit(window_us) > c["chunk"] * F.lit(chunk_us)))
        entry = F.when(alive, acc["a_id"])
        picked = F.filter(c["transfers"], lambda t: F.coalesce(
            t["entry"] == entry, t["entry"].isNull() & entry.isNull()))[0]["exit"]
        return F.when(acc["t_ts"].isNotNull(), acc).otherwise(F.struct(
            c["chunk"].alias("chunk"), picked["a_ts"].alias("a_ts"),
            picked["a_id"].alias("a_id"), picked["t_ts"].alias("t_ts"),
            picked["t_id"].alias("t_id")))

    walked = (transfers.groupBy("userid")
              .agg(F.array_sort(F.collect_list(F.struct("chunk", "transfers"))).alias("chunks"))
              .select("userid", F.aggregate("chunks", init, step).alias("s")))
    return walked.where(F.col("s.t_ts").isNotNull()).select(
        "userid", F.col("s.t_ts").alias("trig_ts"), F.col("s.t_id").alias("trig_id"))


def fold_input(requests: DataFrame, blacklist: DataFrame, limit: int = DEFAULT_LIMIT,
               window_ms: int = DEFAULT_WINDOW_MS, chunk_windows: int = 60) -> DataFrame:
    """(request_id, userid, ts_us, bucket, chunk): the requests that can
    still matter to the ban, after each user's timeline is cut at the first
    ``window_ms`` bucket holding ``2 * limit + 1`` requests."""
    dense = 2 * limit + 1
    window_us = window_ms * 1000
    chunk_us = window_us * chunk_windows
    timed = (requests.where(F.col("userid").isNotNull())
             .select("request_id", "userid", _micros(F.col("req_ts")).alias("ts_us"))
             .join(blacklist.select("userid"), "userid", "left_anti")
             .withColumn("bucket", F.floor(F.col("ts_us") / F.lit(window_us))))
    cut = (timed.groupBy("userid", "bucket").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") >= dense)
           .groupBy("userid").agg(F.min("bucket").alias("cut")))
    with_cut = timed.join(cut, "userid", "left")
    before = with_cut.where(F.col("cut").isNull() | (F.col("bucket") < F.col("cut")))
    order = Window.partitionBy("userid", "bucket").orderBy("ts_us", "request_id")
    at_cut = (with_cut.where(F.col("bucket") == F.col("cut"))
              .withColumn("rn", F.row_number().over(order))
              .where(F.col("rn") <= dense).drop("rn"))
    return (before.unionByName(at_cut).drop("cut")
            .withColumn("chunk", F.floor(F.col("ts_us") / F.lit(chunk_us)).cast("bigint")))


def ban_triggers(requests: DataFrame, blacklist: DataFrame, limit: int = DEFAULT_LIMIT,
                 window_ms: int = DEFAULT_WINDOW_MS, chunk_windows: int = 60) -> DataFrame:
    """(userid, trig_ts, trig_id) for every user the limit bans (trig_ts in
    epoch microseconds)."""
    window_us = window_ms * 1000
    chunk_us = window_us * chunk_windows
    kept = fold_input(requests, blacklist, limit, window_ms, chunk_windows)
    return _compose(_chunk_transfers(kept, limit, window_us, chunk_us), window_us, chunk_us)


def limit_requests(requests: DataFrame, blacklist: DataFrame, limit: int = DEFAULT_LIMIT,
                   window_ms: int = DEFAULT_WINDOW_MS, chunk_windows: int = 60) -> DataFrame:
    """(request_id, userid, outcome, triggers_ban) for every request.

    outcome is 'invalid' (null userid), 'blocked' (listed, or after the
    user's ban) or 'served'; triggers_ban marks the request that bans.
    """
    listed = blacklist.select("userid").distinct().withColumn("listed", F.lit(True))
    triggers = ban_triggers(requests, blacklist, limit, window_ms, chunk_windows)
    rows = (requests.select("request_id", "userid", _micros(F.col("req_ts")).alias("ts_us"))
            .join(listed, "userid", "left").join(triggers, "userid", "left"))
    after = (F.col("ts_us") > F.col("trig_ts")) | (
        (F.col("ts_us") == F.col("trig_ts")) & (F.col("request_id") > F.col("trig_id")))
    is_trigger = F.coalesce(F.col("request_id") == F.col("trig_id"), F.lit(False))
    outcome = (F.when(F.col("userid").isNull(), "invalid")
               .when(F.col("listed").isNotNull(), "blocked")
               .when(F.coalesce(after, F.lit(False)), "blocked")
               .otherwise("served"))
    return rows.select("request_id", "userid", outcome.alias("outcome"),
                       (is_trigger & F.col("listed").isNull()).alias("triggers_ban"))


def updated_request_blacklist(blacklist: DataFrame, triggers: DataFrame) -> DataFrame:
    """(userid, source): stored entries, then users the limit banned."""
    stored = blacklist.select("userid").distinct().withColumn("source", F.lit("stored"))
    banned = (triggers.select("userid").join(blacklist.select("userid"), "userid", "left_anti")
              .distinct().withColumn("source", F.lit("banned")))
    return stored.unionByName(banned)
