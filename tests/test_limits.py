"""The request limit against a plain sequential loop."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from adpulse.operators import limits as L
from adpulse.streaming import requests as SR

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def _loop(rows, listed, limit=5, window_us=60_000_000):
    """Reference: walk each user's requests in (time, id) order."""
    out = {}
    by_user = {}
    for rid, user, ts in rows:
        by_user.setdefault(user, []).append((ts, rid))
    for user, reqs in by_user.items():
        anchor, n, banned = None, 0, False
        for ts, rid in sorted(reqs):
            if user is None:
                out[rid] = ("invalid", False)
            elif user in listed or banned:
                out[rid] = ("blocked", False)
            elif anchor is None or ts >= anchor + window_us:
                anchor, n = ts, 1
                out[rid] = ("served", False)
            elif n < limit:
                n += 1
                out[rid] = ("served", False)
            else:
                banned = True
                out[rid] = ("served", True)
    return out


def _frame(spark, rows):
    data = [(rid, user, T0 + timedelta(microseconds=ts)) for rid, user, ts in rows]
    return spark.createDataFrame(data, "request_id bigint, userid string, req_ts timestamp")


def _run(spark, rows, listed, chunk_windows):
    requests = _frame(spark, rows)
    blacklist = spark.createDataFrame([(u,) for u in listed], "userid string")
    triggers = L.ban_triggers(requests, blacklist, chunk_windows=chunk_windows)
    got = L.limit_requests(requests, blacklist, chunk_windows=chunk_windows)
    assert got.count() == len(rows)
    return {r.request_id: (r.outcome, r.triggers_ban) for r in got.collect()}, triggers


@pytest.mark.parametrize("case,times,served,trigger", [
    ("five allowed", [0, 1, 2, 3, 4], 5, None),
    ("sixth bans", [0, 1, 2, 3, 4, 5, 6, 1000], 6, 5),
    ("end exclusive", [0, 1, 2, 3, 4, 60], 6, None),
    ("not sliding", [0, 57, 58, 59, 61, 62, 63], 7, None),
    ("not tumbling", [57, 58, 59, 61, 62, 63, 64], 6, 63),
])
def test_window_cases(spark, case, times, served, trigger):
    rows = [(i, "u", t * 1_000_000) for i, t in enumerate(times)]
    got, _ = _run(spark, rows, [], 60)
    assert sum(1 for o, _ in got.values() if o == "served") == served
    trig = [times[rid] for rid, (_, t) in got.items() if t]
    assert trig == ([] if trigger is None else [trigger])


@pytest.mark.parametrize("seed,chunk_windows", [(1, 1), (2, 2), (3, 60), (4, 1), (5, 3)])
def test_matches_sequential_loop(spark, seed, chunk_windows):
    rnd = random.Random(seed)
    rows, rid = [], 0
    users = [f"u{i}" for i in range(25)] + ["", " u1", None]
    for user in users:
        t = rnd.randrange(0, 3_600_000_000)
        for _ in range(rnd.randrange(1, 70)):
            gap = rnd.choice([0, 1, 500_000, 10_000_000, 59_999_999, 60_000_000,
                              60_000_001, 3_000_000_000, rnd.randrange(0, 120_000_000)])
            t += gap
            rows.append((rid, user, t))
            rid += 1
    rnd.shuffle(rows)
    listed = {"u3", "u7", "nobody"}
    want = _loop(rows, listed)
    got, triggers = _run(spark, rows, listed, chunk_windows)
    assert got == want
    banned = {r.userid for r in triggers.collect()}
    assert banned == {rows_user for rid2, (o, t) in want.items() if t
                      for (r3, rows_user, _) in [next(x for x in rows if x[0] == rid2)]}


def test_hot_user_reaches_the_fold_bounded(spark):
    # Made-up log: one user sends a third of all requests (some slow, then a
    # dense burst); the rest are spread thin.  Groups reaching the fold stay
    # within 2 * limit requests per window, whatever the hot user's volume.
    rnd = random.Random(3)
    rows, rid = [], 0
    t = 0
    for _ in range(600):                      # hot user: slow phase
        t += rnd.choice([13_000_000, 15_000_000, 20_000_000])
        rows.append((rid, "hot", t)); rid += 1
    for _ in range(3000):                     # hot user: burst
        t += rnd.randrange(0, 2000)
        rows.append((rid, "hot", t)); rid += 1
    for _ in range(7200):
        rows.append((rid, f"u{rnd.randrange(400)}", rnd.randrange(0, 4 * 3_600_000_000))); rid += 1
    requests = _frame(spark, rows)
    blacklist = spark.createDataFrame([], "userid string")
    kept = L.fold_input(requests, blacklist, chunk_windows=60)
    per_bucket = kept.groupBy("userid", "bucket").count().agg({"count": "max"}).first()[0]
    per_chunk = kept.groupBy("userid", "chunk").count().agg({"count": "max"}).first()[0]
    assert per_bucket <= 11
    assert per_chunk <= 10 * 60 + 11
    assert kept.where("userid = 'hot'").count() < 3600 - 2900
    got = {r.request_id: (r.outcome, r.triggers_ban)
           for r in L.limit_requests(requests, blacklist).collect()}
    assert got == _loop(rows, set())


def test_streaming_limit_keeps_few_groups_of_users(spark, scratch, monkeypatch):
    """Made-up requests in three micro-batches; all users share three groups of state."""
    monkeypatch.setattr(SR, "USER_GROUPS", 3)
    draw = random.Random(8)
    times = sorted(draw.randrange(0, 400_000_000) for _ in range(900))
    rows = [(i, f"u{draw.randrange(30)}" if i % 50 else None, t) for i, t in enumerate(times)]
    source, state = os.path.join(scratch, "requests"), os.path.join(scratch, "state")
    for at in range(0, 900, 300):
        _frame(spark, rows[at:at + 300]).withColumn("page", F.lit("p")).coalesce(1).write.mode("append").parquet(source)
        query = SR.start_limit_requests_stream(spark, source, spark.createDataFrame([("u3",)], "userid string"), state)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 3
    got = {r.request_id: (r.outcome, r.triggers_ban) for r in SR.limited_outcomes(spark, state).collect()}
    want = _loop(rows, ["u3"])
    assert got == want and any(banned for _, banned in want.values())
