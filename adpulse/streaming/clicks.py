"""Streaming click jobs: landing, running regional totals, the click
monitor and the live trend.

State lives under one folder per job (checkpoint plus the tables below),
all written per micro-batch with partition overwrite so that a replayed
micro-batch leaves every table unchanged.  Counter tables are logs of
changed totals: each micro-batch writes the new totals of the keys it
touched (see ``CounterLog``), and readers take each key's latest row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions import clicks as C
from adpulse.operators import blacklist as B
from adpulse.operators import clicks as K
from adpulse.operators.trends import TREND_LENGTH_MS
from adpulse.schemas import TREND_SERIES
from adpulse.streaming.common import BATCH_ID, BatchTable, SlotTable, land, landed_table, read_stream, with_clock

BANS = T.StructType([T.StructField("userid", T.StringType()),
                     T.StructField("ban_batch", T.LongType())])
LISTED = T.StructType([T.StructField("userid", T.StringType())])
REJECTS = T.StructType([T.StructField("seq", T.LongType()),
                        T.StructField("value", T.StringType()),
                        T.StructField("reason", T.StringType())])
PARTIALS = T.StructType([T.StructField("batch", T.LongType()),
                         T.StructField("adid", T.StringType()),
                         T.StructField("hm", T.StringType()),
                         T.StructField("clicks", T.LongType())])
LATEST = T.StructType([T.StructField("batch", T.LongType())])
TRENDS = T.StructType([T.StructField("as_of", T.TimestampType()),
                       T.StructField("adid", T.StringType()),
                       T.StructField("series", TREND_SERIES)])

def _start(stream: DataFrame, handler, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _days(df: DataFrame) -> list:
    return [r[0] for r in df.select("dt").distinct().collect()]


def _on_days(days: list):
    """Rows of these days, among which may be null."""
    known = F.col("dt").isNotNull() & F.col("dt").isin([d for d in days if d is not None])
    return known | F.col("dt").isNull() if None in days else known


class CounterLog:
    """A counter table kept as a log of changed rows.

    Micro-batch N writes, into its own partition, the new totals of only
    the keys it touched: the key's previous total (its latest logged row
    before N, else the stored value, a null stored value counting as 0)
    plus the micro-batch's count.  The current table is, per key, the
    latest logged row, else the stored row.  Writes grow with the
    micro-batch, not with the table; a replay of N reads only partitions
    before N and rewrites the same rows.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], stored: DataFrame):
        schema = T.StructType([T.StructField(k, T.StringType()) for k in keys]
                              + [T.StructField("clicks", T.LongType())])
        self.table = BatchTable(spark, path, schema, ("dt",))
        self.keys = keys
        self.stored = stored.select(*keys, "clicks")

    def _versions(self, days: list | None, before: int | None) -> DataFrame:
        """Logged rows (version = batch id) and stored rows (version -1)."""
        logged = self.table.read(before=before)
        stored = self.stored
        if days is not None:
            logged = logged.where(_on_days(days))
            stored = stored.where(_on_days(days))
        return (logged.select(*self.keys, "clicks", F.col(BATCH_ID).alias("version"),
                              F.lit(None).cast("bigint").alias("add"))
                .unionByName(stored.select(*self.keys, "clicks",
                                           F.lit(-1).cast("bigint").alias("version"),
                                           F.lit(None).cast("bigint").alias("add"))))

    def _merge(self, rows: DataFrame) -> DataFrame:
        # One aggregation per key: the latest version's value, and the sum
        # of the rows being added (rows without a version).
        return rows.groupBy(*self.keys).agg(
            F.max_by("clicks", "version").alias("clicks"),
            F.max("version").alias("version"),
            F.sum("add").alias("add"))

    def previous(self, touched: DataFrame, days: list, batch_id: int) -> DataFrame:
        """(keys, clicks) before micro-batch ``batch_id`` for the keys of
        ``touched``; clicks is null for keys never seen (or stored null)."""
        marks = touched.select(*self.keys, F.lit(None).cast("bigint").alias("clicks"),
                               F.lit(None).cast("bigint").alias("version"),
                               F.lit(0).cast("bigint").alias("add"))
        merged = self._merge(self._versions(days, batch_id).unionByName(marks))
        return merged.where(F.col("add").isNotNull()).select(*self.keys, "clicks")

    def apply(self, delta: DataFrame, days: list, batch_id: int) -> None:
        """Log the new totals of the keys counted in ``delta``."""
        adds = delta.select(*self.keys, F.lit(None).cast("bigint").alias("clicks"),
                            F.lit(None).cast("bigint").alias("version"),
                            F.col("clicks").alias("add"))
        merged = self._merge(self._versions(days, batch_id).unionByName(adds))
        new = merged.where(F.col("add").isNotNull()).select(
            *self.keys, (F.coalesce(F.col("clicks"), F.lit(0)) + F.col("add")).alias("clicks"))
        self.table.write(new, batch_id)

    def current(self) -> DataFrame:
        """The counter table as it stands."""
        return self._merge(self._versions(None, None)).select(*self.keys, "clicks")


# ------------------------------------------------------------------ landing

def start_land_click_stream(spark: SparkSession, source: str, state: str, *,
                            trigger: dict | None = None,
                            max_files_per_trigger: int | None = None, fmt: str = "parquet",
                            options: dict[str, str] | None = None) -> StreamingQuery:
    """Land every click record once in ``state``/landed."""
    landed = landed_table(spark, os.path.join(state, "landed"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        land(batch, batch_id, landed)

    stream = read_stream(spark, source, "click_log", fmt=fmt, options=options, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, handle, os.path.join(state, "checkpoint"),
                  trigger or {"availableNow": True})


def landed_records(spark: SparkSession, state: str) -> DataFrame:
    return (landed_table(spark, os.path.join(state, "landed")).read()
            .select("seq", "arrival_ts", "value"))


# ---------------------------------------------------------- regional totals

def start_running_geo_totals(spark: SparkSession, source: str, stored: DataFrame, state: str, *,
                             trigger: dict | None = None,
                             max_files_per_trigger: int | None = None, fmt: str = "parquet",
                            options: dict[str, str] | None = None) -> StreamingQuery:
    """Keep (dt, area, city, adid) totals current from the click stream."""
    landed = landed_table(spark, os.path.join(state, "landed"))
    totals = geo_counter_log(spark, state, stored)

    def handle(batch: DataFrame, batch_id: int) -> None:
        clicks = K.typed_clicks(land(batch, batch_id, landed))
        delta = K.geo_ad_daily_counts(clicks).persist()
        totals.apply(delta, _days(delta), batch_id)
        delta.unpersist()

    stream = read_stream(spark, source, "click_log", fmt=fmt, options=options, max_files_per_trigger=max_files_per_trigger)
    return _start(stream, handle, os.path.join(state, "checkpoint"),
                  trigger or {"availableNow": True})


def geo_counter_log(spark: SparkSession, state: str, stored: DataFrame) -> CounterLog:
    return CounterLog(spark, os.path.join(state, "geo_totals"), B.GEO_KEY, stored)


def user_counter_log(spark: SparkSession, state: str, stored: DataFrame) -> CounterLog:
    return CounterLog(spark, os.path.join(state, "user_totals"), B.USER_KEY, stored)


# ------------------------------------------------------------ click monitor

class MonitorState:
    """Tables of the click monitor under one folder."""

    def __init__(self, spark: SparkSession, state: str, stored_user: DataFrame,
                 stored_geo: DataFrame, batch_ms: int = B.DEFAULT_BATCH_MS):
        self.spark = spark
        self.root = state
        self.landed = landed_table(spark, os.path.join(state, "landed"))
        self.rejects = BatchTable(spark, os.path.join(state, "rejects"), REJECTS)
        self.bans = BatchTable(spark, os.path.join(state, "bans"), BANS)
        self.user_totals = user_counter_log(spark, state, stored_user)
        self.geo_totals = geo_counter_log(spark, state, stored_geo)
        self.blacklist = click_blacklist_table(spark, state)
        self.trend = LiveTrend(spark, state, batch_ms)


def click_blacklist_table(spark: SparkSession, state: str) -> BatchTable:
    return BatchTable(spark, os.path.join(state, "click_blacklist"), LISTED)


def live_click_blacklist(spark: SparkSession, state: str) -> DataFrame:
    """(userid): the monitor's click blacklist as it stands, for other jobs:
    the list it started with and every user banned since."""
    return click_blacklist_table(spark, state).read().select("userid").distinct()


def window_batches(batch_ms: int, length_ms: int = TREND_LENGTH_MS) -> int:
    """How many arrival batches a trend window holds."""
    return -(-length_ms // batch_ms)


def trend_changes(counts: DataFrame, after: int | None, last: int, batch_ms: int,
                  length_ms: int = TREND_LENGTH_MS) -> DataFrame:
    """(as_of, adid, series): every change of an ad's trend since arrival batch
    ``after`` (None: since ever), up to ``last``.

    ``counts`` holds clicks per (batch, adid, hm); ``fresh`` marks new ones.
    An ad's trend changes when clicks come and again when they leave the
    window; between changes it stays as it is.  An empty series says that the
    ad has faded.  Clicks that arrive out of order restate their ad's changes.
    """
    span = window_batches(batch_ms, length_ms)
    since = F.lit(True)
    if after is not None:
        restated = counts.where("fresh").groupBy("adid").agg(F.min("batch").alias("restated"))
        counts = counts.join(restated, "adid", "left")
        since = (F.col("at") > after) | (F.col("at") >= F.col("restated"))
    else:
        counts = counts.withColumn("restated", F.lit(None).cast("bigint"))
    # A change needs the counts of its own stretch of batches and of the one
    # before.  They are gathered once; an ad's whole history never is.
    stretch = F.floor(F.col("batch") / span)
    begin = F.col("stretch") * span
    changed = (counts.select("adid", "restated", F.struct("batch", "hm", "clicks").alias("count"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
               .groupBy("adid", "stretch").agg(F.collect_list("count").alias("held"), F.first("restated").alias("restated"))
               .withColumn("at", F.explode(F.array_distinct(F.transform(
                   "held", lambda c: F.when(c["batch"] < begin, c["batch"] + span).otherwise(c["batch"])))))
               .where((F.col("at") <= last) & since))
    shown = changed.select("adid", "at", F.filter("held", lambda c: (c["batch"] <= F.col("at")) & (c["batch"] > F.col("at") - span)).alias("shown"))
    series = F.transform(F.array_sort(F.array_distinct("shown.hm")), lambda hm: F.struct(hm.alias("hm"), F.aggregate(
        "shown", F.lit(0).cast("bigint"), lambda n, c: n + F.when(c["hm"] == hm, c["clicks"]).otherwise(0)).alias("clicks")))
    return shown.select(F.timestamp_millis((F.col("at") + 1) * batch_ms).alias("as_of"), "adid", series.cast(TREND_SERIES).alias("series"))


def trend_at(changes: DataFrame, as_of) -> DataFrame:
    """(adid, series): the trend that was shown at ``as_of``, from all changes."""
    newest = F.max_by("series", F.struct("as_of", BATCH_ID))
    return (changes.where(F.col("as_of") <= F.lit(as_of)).groupBy("adid").agg(newest.alias("series"))
            .where(F.size("series") > 0))


class LiveTrend:
    """The two-minute trend of a click stream.

    State is what still lies in the window, replaced by every micro-batch.
    The table ``trends`` logs how the trend changes with each arrival batch.
    """

    def __init__(self, spark: SparkSession, state: str, batch_ms: int = B.DEFAULT_BATCH_MS):
        self.batch_ms = batch_ms
        self.recent = SlotTable(spark, os.path.join(state, "trend_window"), PARTIALS)
        self.latest = SlotTable(spark, os.path.join(state, "latest_batch"), LATEST)
        self.changes = BatchTable(spark, os.path.join(state, "trends"), TRENDS)

    def update(self, clicks: DataFrame, arrivals: DataFrame, batch_id: int) -> None:
        """Take in a micro-batch: valid ``clicks`` (batch, adid, hm), and the
        ``arrival_ts`` of all that arrived, which moves the window on."""
        spark = clicks.sparkSession
        after = self.latest.read(batch_id - 1).agg(F.max("batch")).first()[0]
        arrived = arrivals.agg(F.max(C.arrival_batch(C.epoch_ms(F.col("arrival_ts")), self.batch_ms))).first()[0]
        last = max((b for b in (after, arrived) if b is not None), default=None)
        if last is None:
            return
        fresh = clicks.select("batch", "adid", "hm", F.lit(1).cast("bigint").alias("clicks"), F.lit(True).alias("fresh"))
        counts = (self.recent.read(batch_id - 1).withColumn("fresh", F.lit(False)).unionByName(fresh)
                  .groupBy("batch", "adid", "hm").agg(F.sum("clicks").alias("clicks"), F.max("fresh").alias("fresh"))).persist()
        self.changes.write(trend_changes(counts, after, last, self.batch_ms), batch_id)
        # One window more than is shown: clicks that leave it are still to be
        # reported, and late files may restate it.
        self.recent.write(counts.where(F.col("batch") > last - 2 * window_batches(self.batch_ms)), batch_id)
        self.latest.write(spark.createDataFrame([(last,)], "batch bigint"), batch_id)
        counts.unpersist()

    def current(self) -> DataFrame:
        """(as_of, adid, series) as of the last arrival batch."""
        last = self.latest.newest().agg(F.max("batch")).first()[0]
        return recent_trend(self.recent.newest(), -1 if last is None else last, self.batch_ms)


def recent_trend(partials: DataFrame, last_batch: int, batch_ms: int,
                 length_ms: int = TREND_LENGTH_MS) -> DataFrame:
    """(as_of, adid, series) from per-batch partial counts, as of the end
    of ``last_batch``."""
    first = last_batch + 1 - window_batches(batch_ms, length_ms)
    window = partials.where((F.col("batch") >= first) & (F.col("batch") <= last_batch))
    counts = window.groupBy("adid", "hm").agg(F.sum("clicks").alias("clicks"))
    return (K.ad_minute_series(counts)
            .select(F.timestamp_millis(F.lit((last_batch + 1) * batch_ms)).alias("as_of"), "adid", "series"))


def _clocked(records: DataFrame, clock: bool) -> DataFrame:
    return with_clock(records) if clock else records


def start_monitor_clicks(spark: SparkSession, source: str, blacklist: DataFrame,
                         stored_user: DataFrame, stored_geo: DataFrame, state: str, *,
                         threshold: int = B.DEFAULT_THRESHOLD, batch_ms: int = B.DEFAULT_BATCH_MS,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None,
                         fmt: str = "parquet", options: dict[str, str] | None = None,
                         clock: bool = False, show_trend: bool = False) -> StreamingQuery:
    """The click monitor: land and parse the stream, quarantine bad lines,
    drop blacklisted users, ban abusers, keep the user and regional
    counters and the click blacklist, and log the two-minute trend of every
    arrival batch.

    ``clock`` (for live runs only) moves the trend's window on by the time of
    day when no clicks arrive, so that it fades.
    """
    st = MonitorState(spark, state, stored_user, stored_geo, batch_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Every intermediate read twice or more is persisted for the
        # micro-batch and released at its end.
        arrived = batch.select("seq", "arrival_ts", "value").persist()
        records = land(arrived.where(F.col("seq").isNotNull()), batch_id, st.landed).drop("arrival_hour").persist()
        st.rejects.write(K.reject_click_lines(records), batch_id)
        clicks = K.typed_clicks(records).persist()
        touched = C.utc_day(F.col("ts_ms"))
        days = [r[0] for r in clicks.select(touched).distinct().collect()]
        timed = K.with_time_keys(clicks)
        base = (st.user_totals.previous(timed, days, batch_id).select(*B.USER_KEY, "clicks")
                .where("clicks is not null").persist())
        prior_bans = st.bans.read(before=batch_id).drop(BATCH_ID)
        accepted, bans = B.monitor_step(clicks, blacklist, base, prior_bans, threshold, batch_ms)
        bans = bans.persist()
        st.bans.write(bans, batch_id)
        # Planned once the bans are there: they are few, the clicks many.
        accepted = accepted.persist()
        # The first micro-batch also lists whom the job started with.
        listed = bans.select("userid") if batch_id else bans.select("userid").union(blacklist.select("userid"))
        st.blacklist.write(listed.distinct(), batch_id)
        st.user_totals.apply(B.count_by(accepted, B.USER_KEY), days, batch_id)
        st.geo_totals.apply(B.count_by(accepted, B.GEO_KEY), days, batch_id)
        st.trend.update(accepted, arrived, batch_id)
        if show_trend:
            st.trend.current().show(10, truncate=False)
        for df in (accepted, bans, base, clicks, records, arrived):
            df.unpersist()

    stream = read_stream(spark, source, "click_log", fmt=fmt, options=options, max_files_per_trigger=max_files_per_trigger)
    return _start(_clocked(stream, clock), handle, os.path.join(state, "checkpoint"),
                  trigger or {"availableNow": True})


def monitor_outputs(spark: SparkSession, state: str, blacklist: DataFrame,
                    stored_user: DataFrame, stored_geo: DataFrame) -> dict[str, DataFrame]:
    """The monitor's tables as they stand: regional and user counters,
    click blacklist, rejects, the latest trend and how it changed."""
    st = MonitorState(spark, state, stored_user, stored_geo)
    bans = st.bans.read().drop(BATCH_ID).groupBy("userid").agg(F.min("ban_batch").alias("ban_batch"))
    return {
        "geo_totals": st.geo_totals.current(),
        "user_totals": st.user_totals.current(),
        "blacklist": B.final_click_blacklist(blacklist, bans),
        "bans": bans,
        "rejects": st.rejects.read().drop(BATCH_ID),
        "trend": st.trend.current(),
        "trend_changes": st.trend.changes.read(),
    }


# --------------------------------------------------------------- live trend

def start_live_ad_trend(spark: SparkSession, source: str, state: str, *,
                        batch_ms: int = B.DEFAULT_BATCH_MS, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, fmt: str = "parquet",
                        options: dict[str, str] | None = None, clock: bool = False,
                        show_trend: bool = False) -> StreamingQuery:
    """The two-minute per-ad trend over all valid clicks, logged for every
    arrival batch.  The only trend state is what still lies in the window.
    ``clock`` as for :func:`start_monitor_clicks`."""
    landed = landed_table(spark, os.path.join(state, "landed"))
    trend = LiveTrend(spark, state, batch_ms)

    def handle(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.select("seq", "arrival_ts", "value").persist()
        records = land(arrived.where(F.col("seq").isNotNull()), batch_id, landed).drop("arrival_hour")
        clicks = B.with_batch(K.typed_clicks(records), batch_ms)
        trend.update(clicks.select("batch", "adid", C.utc_minute_label(F.col("ts_ms")).alias("hm")), arrived, batch_id)
        if show_trend:
            trend.current().show(10, truncate=False)
        arrived.unpersist()

    stream = read_stream(spark, source, "click_log", fmt=fmt, options=options, max_files_per_trigger=max_files_per_trigger)
    return _start(_clocked(stream, clock), handle, os.path.join(state, "checkpoint"),
                  trigger or {"availableNow": True})


def latest_trend(spark: SparkSession, state: str) -> DataFrame:
    """(adid, series) as of the last arrival batch."""
    return LiveTrend(spark, state).current().select("adid", "series")


def logged_trends(spark: SparkSession, state: str) -> DataFrame:
    """How the trend changed with each arrival batch, for :func:`trend_at`."""
    return LiveTrend(spark, state).changes.read()
