"""Streaming request jobs: the per-user request limit with state, ad
serving on top of it, and answering searches against a saved index.

The limit keeps (anchor, n, banned) per user in Spark's state store with no
timeout, so bans never expire.  Handing one group to Python costs far more
than folding its few requests, so users share a fixed number of groups by a
hash.  Within a micro-batch a group's rows are gathered and sorted by
(time, id) before the fold; across micro-batches the order is the arrival
order, so the stream equals the batch form when requests arrive in time order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from adpulse.operators import limits as L
from adpulse.operators import search as S
from adpulse.operators import targeting as Tg
from adpulse.streaming.common import BATCH_ID, BatchTable, read_stream

LIMITED = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("userid", T.StringType()),
    T.StructField("req_ts", T.TimestampType()),
    T.StructField("page", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("triggers_ban", T.BooleanType()),
])
LIMIT_STATE = "userid array<string>, anchor array<long>, n array<int>, banned array<boolean>"
#: Groups of users whose state is kept together.  Must stay the same for the
#: life of a checkpoint.
USER_GROUPS = 4096
DECISIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("score", T.DoubleType()),
])
ANSWERS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("url", T.StringType()),
])
BANNED = T.StructType([T.StructField("userid", T.StringType())])


def _limit_fold(limit: int, window_us: int):
    def fold(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True)
        rows = rows.iloc[np.lexsort((rows["request_id"].to_numpy(), rows["ts_us"].to_numpy()))]
        users = {user: seen for user, *seen in zip(*state.get)} if state.exists else {}
        outcome = np.full(len(rows), "served", dtype=object)
        trig = np.zeros(len(rows), dtype=bool)
        for i, (user, t) in enumerate(zip(rows["userid"].tolist(), rows["ts_us"].tolist())):
            seen = users.get(user)  # anchor, n, banned
            if seen is None:
                users[user] = [t, 1, False]
            elif seen[2]:
                outcome[i] = "blocked"
            elif t >= seen[0] + window_us:
                seen[:2] = t, 1
            elif seen[1] < limit:
                seen[1] += 1
            else:
                seen[2] = trig[i] = True
        state.update((list(users), *(list(column) for column in zip(*users.values()))))
        yield pd.DataFrame({
            "request_id": rows["request_id"].to_numpy(dtype="int64"),
            "userid": rows["userid"].to_numpy(), "req_ts": rows["req_ts"].to_numpy(),
            "page": rows["page"].to_numpy(), "outcome": outcome, "triggers_ban": trig})
    return fold


def limited_stream(requests: DataFrame, blacklist: DataFrame, limit: int = L.DEFAULT_LIMIT,
                   window_ms: int = L.DEFAULT_WINDOW_MS) -> DataFrame:
    """The request stream with outcome and triggers_ban, with state for every user.

    Requests without a user and those of listed users are settled without
    state, so that neither gathers in one task.
    """
    requests = requests.select("request_id", "userid", "req_ts", "page")
    known, listed = requests.where("userid is not null"), blacklist.select("userid")

    def settled(rows: DataFrame, outcome: str) -> DataFrame:
        return rows.select(*requests.columns, F.lit(outcome).alias("outcome"), F.lit(False).alias("triggers_ban"))

    refused = settled(requests.where("userid is null"), "invalid").unionByName(
        settled(known.join(listed, "userid", "left_semi"), "blocked"))
    counted = (known.join(listed, "userid", "left_anti").withColumn("ts_us", F.unix_micros("req_ts"))
               .withColumn("user_group", F.pmod(F.xxhash64("userid"), F.lit(USER_GROUPS)))
               .groupBy("user_group").applyInPandasWithState(
                   _limit_fold(limit, window_ms * 1000), LIMITED, LIMIT_STATE, "append", GroupStateTimeout.NoTimeout))
    return counted.unionByName(refused)


def start_limit_requests_stream(spark: SparkSession, source: str, blacklist: DataFrame,
                                state: str, *, limit: int = L.DEFAULT_LIMIT,
                                window_ms: int = L.DEFAULT_WINDOW_MS,
                                trigger: dict | None = None,
                                max_files_per_trigger: int | None = None, fmt: str = "parquet",
                           options: dict[str, str] | None = None) -> StreamingQuery:
    """Apply the request limit to a stream; outcomes go to ``state``/limited
    and new bans to ``state``/banned."""
    out = BatchTable(spark, os.path.join(state, "limited"), LIMITED)
    banned = BatchTable(spark, os.path.join(state, "banned"), BANNED)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        out.write(batch, batch_id)
        banned.write(batch.where("triggers_ban").select("userid"), batch_id)
        batch.unpersist()

    stream = limited_stream(read_stream(spark, source, "ad_requests", fmt=fmt, options=options,
                                        max_files_per_trigger=max_files_per_trigger),
                            blacklist, limit, window_ms)
    return (stream.writeStream.foreachBatch(handle).outputMode("append")
            .option("checkpointLocation", os.path.join(state, "checkpoint"))
            .trigger(**(trigger or {"availableNow": True})).start())


def limited_outcomes(spark: SparkSession, state: str) -> DataFrame:
    return (BatchTable(spark, os.path.join(state, "limited"), LIMITED).read()
            .select("request_id", "userid", "outcome", "triggers_ban"))


def start_serve_ads_stream(spark: SparkSession, source: str, blacklist: DataFrame,
                           user_labels: DataFrame, page_labels: DataFrame, best: DataFrame,
                           state: str, *, limit: int = L.DEFAULT_LIMIT,
                           window_ms: int = L.DEFAULT_WINDOW_MS, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None, fmt: str = "parquet",
                           options: dict[str, str] | None = None) -> StreamingQuery:
    """Serve ads to a request stream.  The limiter keeps its state in the
    stream; each micro-batch joins the served requests with the profile
    label sets and the per-label winners (``best``), both saved once when
    the job starts, and writes one decision per request, plus the limit's
    new bans."""
    best_path = os.path.join(state, "best_ad_per_label")
    users_path = os.path.join(state, "user_label_sets")
    pages_path = os.path.join(state, "page_label_sets")
    users, pages = Tg.label_sets(user_labels, page_labels)
    best.write.mode("overwrite").parquet(best_path)
    users.write.mode("overwrite").parquet(users_path)
    pages.write.mode("overwrite").parquet(pages_path)
    decisions = BatchTable(spark, os.path.join(state, "decisions"), DECISIONS)
    banned = BatchTable(spark, os.path.join(state, "banned"), BANNED)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        labels = Tg.labels_from_sets(batch.select("request_id", "userid", "page"),
                                     spark.read.parquet(users_path), spark.read.parquet(pages_path))
        winners = Tg.select_winner(labels, spark.read.parquet(best_path))
        served = F.col("outcome") == "served"
        ok = served & (F.col("status") == "ok")
        out = batch.join(winners, "request_id").select(
            "request_id", F.when(served, F.col("status")).otherwise(F.col("outcome")).alias("status"),
            F.when(ok, F.col("ad_id")).alias("ad_id"), F.when(ok, F.col("url")).alias("url"),
            F.when(ok, F.col("score")).alias("score"))
        decisions.write(out, batch_id)
        banned.write(batch.where("triggers_ban").select("userid"), batch_id)
        batch.unpersist()

    stream = limited_stream(read_stream(spark, source, "ad_requests", fmt=fmt, options=options,
                                        max_files_per_trigger=max_files_per_trigger),
                            blacklist, limit, window_ms)
    return (stream.writeStream.foreachBatch(handle).outputMode("append")
            .option("checkpointLocation", os.path.join(state, "checkpoint"))
            .trigger(**(trigger or {"availableNow": True})).start())


def served_decisions(spark: SparkSession, state: str) -> DataFrame:
    return BatchTable(spark, os.path.join(state, "decisions"), DECISIONS).read().drop(BATCH_ID)


def start_search_stream(spark: SparkSession, source: str, index: dict[str, DataFrame],
                        state: str, *, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None, fmt: str = "parquet",
                           options: dict[str, str] | None = None) -> StreamingQuery:
    """Answer a stream of searches against a saved index; each micro-batch
    ranks only the words it contains and writes its answers once."""
    answers = BatchTable(spark, os.path.join(state, "answers"), ANSWERS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        words = batch.select(F.col("word").alias("term"))
        top = S.top_docs_per_term(words, index["postings"], index["documents"], index["corpus"], 1,
                                  index["term_stats"])
        answers.write(S.search_best_url(batch, top), batch_id)
        batch.unpersist()

    stream = read_stream(spark, source, "search_log", fmt=fmt, options=options, max_files_per_trigger=max_files_per_trigger)
    return (stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", os.path.join(state, "checkpoint"))
            .trigger(**(trigger or {"availableNow": True})).start())


def search_answers(spark: SparkSession, state: str) -> DataFrame:
    return BatchTable(spark, os.path.join(state, "answers"), ANSWERS).read().drop(BATCH_ID)
