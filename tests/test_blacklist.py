"""The click monitor's ban loop against a literal batch-by-batch loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from adpulse.operators import blacklist as B

DAY0 = 1_772_409_600_000          # 2026-03-02 00:00 UTC in epoch ms
DAY_MS = 86_400_000


def _loop(clicks, listed, stored, threshold=30, batch_ms=3000):
    """Reference: take batches in order, drop banned users, add counts,
    ban when a counter touched in this batch reaches the threshold."""
    counters = dict(stored)
    banned = {}
    by_batch = {}
    for seq, arrival, ts, user, ad in clicks:
        by_batch.setdefault(arrival // batch_ms, []).append((seq, ts, user, ad))
    accepted = set()
    for b in sorted(by_batch):
        touched = set()
        for seq, ts, user, ad in by_batch[b]:
            if user in listed or user in banned:
                continue
            key = (ts // DAY_MS, user, ad)
            counters[key] = (counters.get(key) or 0) + 1
            touched.add(key)
            accepted.add(seq)
        for key in touched:
            if counters[key] >= threshold and key[1] not in banned:
                banned[key[1]] = b
    return banned, accepted


def _frames(spark, clicks, listed, stored):
    rows = [(seq, arr, ts, "a", "c", user, ad) for seq, arr, ts, user, ad in clicks]
    df = spark.createDataFrame(rows, "seq bigint, arrival_ms bigint, ts_ms bigint, area string, "
                                     "city string, userid string, adid string")
    bl = spark.createDataFrame([(u,) for u in listed], "userid string")
    day = F.date_format(F.date_from_unix_date(F.col("d").cast("int")), "yyyy-MM-dd")
    st = (spark.createDataFrame([(d, u, a, c) for (d, u, a), c in stored.items()],
                                "d bigint, userid string, adid string, clicks bigint")
          .select(day.alias("dt"), "userid", "adid", "clicks"))
    return df, bl, st


def _check(spark, clicks, listed, stored, threshold=30):
    df, bl, st = _frames(spark, clicks, listed, stored)
    want_bans, want_acc = _loop(clicks, listed, stored, threshold)
    bans = B.dynamic_blacklist(df, bl, st, threshold)
    got_bans = {r.userid: r.ban_batch for r in bans.collect()}
    assert got_bans == want_bans
    got_acc = {r.seq for r in B.accepted_clicks(df, bl, bans).collect()}
    assert got_acc == want_acc


def test_hand_made_users(spark):
    # Made-up clicks on ad "a" (and "b"), one day unless stated; batch k
    # covers arrival [3000k, 3000k + 3000).
    clicks, seq = [], 0

    def add(user, batch, n, ad="a", day=0):
        nonlocal seq
        for _ in range(n):
            ts = DAY0 + day * DAY_MS + 1000
            clicks.append((seq, DAY0 + batch * 3000 + 10, ts, user, ad))
            seq += 1

    add("under", 0, 29)
    add("exact", 0, 29); add("exact", 1, 1); add("exact", 2, 5)
    add("overshoot", 0, 29); add("overshoot", 1, 10); add("overshoot", 1, 2, ad="b")
    add("overshoot", 2, 3, ad="b")
    add("spread", 0, 20); add("spread", 1, 20, ad="b")
    add("two_days", 0, 20); add("two_days", 1, 20, day=1)
    add("late", 0, 29); add("late", 1, 1, day=1); add("late", 2, 1)
    add("forever", 0, 30); add("forever", 1, 5, day=1)
    add("listed", 0, 3)
    _check(spark, clicks, {"listed"}, {})
    df, bl, st = _frames(spark, clicks, {"listed"}, {})
    bans = B.dynamic_blacklist(df, bl, st)
    accepted = B.accepted_clicks(df, bl, bans).groupBy("userid").count().collect()
    assert {r.userid: r["count"] for r in accepted} == {
        "under": 29, "exact": 30, "overshoot": 41, "spread": 40, "two_days": 40,
        "late": 31, "forever": 30}


@pytest.mark.parametrize("seed,threshold", [(1, 30), (2, 4), (3, 7), (4, 2)])
def test_matches_batch_loop(spark, seed, threshold):
    rnd = random.Random(seed)
    users = [f"u{i}" for i in range(12)] + ["", "u1 "]
    ads = ["a", "b", "c"]
    clicks = []
    for seq in range(1500):
        arrival = DAY0 + rnd.randrange(0, 2 * DAY_MS) if rnd.random() < 0.3 else \
            DAY0 + rnd.randrange(0, 200) * 3000 + rnd.randrange(0, 3000)
        ts = arrival - rnd.choice([0, 10, 5000, DAY_MS])
        clicks.append((seq, arrival, ts, rnd.choice(users), rnd.choice(ads)))
    stored = {}
    for _ in range(20):
        day = rnd.choice([(DAY0 // DAY_MS) - 1, DAY0 // DAY_MS])
        stored[(day, rnd.choice(users), rnd.choice(ads))] = rnd.choice([None, 0, 1, threshold - 1,
                                                                         threshold, -3])
    _check(spark, clicks, {"u5"}, stored, threshold)
