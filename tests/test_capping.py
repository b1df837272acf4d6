"""Frequency capping against a plain loop over all requests in time order."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from adpulse.operators import capping as Cp
from adpulse.plans import serving as P
from tests.conftest import data_dir, duck, rows_of_spark

REQUESTS_IN_ORDER_SQL = f"""
SELECT q.request_id, userid, strftime(timezone('UTC', req_ts), '%Y-%m-%d') AS day, s.status, l.labels
FROM ad_requests q JOIN ({P.SERVED_DECISIONS_SQL}) s USING (request_id) JOIN ({P.REQUEST_LABELS_SQL}) l USING (request_id)
ORDER BY req_ts, q.request_id
"""


def plain_loop(con, cap: int) -> list[tuple]:
    scores = con.execute(f"SELECT ad_id, url, score FROM ({P.SCORED_ADS_SQL}) s JOIN advertisement a ON a.id = ad_id "
                         "ORDER BY score DESC, ad_id").fetchall()
    labels_of = defaultdict(set)
    for ad, label in con.execute(f"SELECT ad_id, rtrim(label, ' ') FROM ({P.LABEL_CATALOG_SQL}) WHERE label IS NOT NULL").fetchall():
        labels_of[ad].add(label)
    shown, decisions = Counter(), []
    for request, user, day, status, labels in con.execute(REQUESTS_IN_ORDER_SQL).fetchall():
        row = (request, status, None, None, None)
        if status in ("ok", "no_candidate"):
            wanted = set(labels)
            best = next((a for a in scores if (not wanted or wanted & labels_of[a[0]]) and shown[user, day, a[0]] < cap), None)
            row = (request, "no_candidate", None, None, None)
            if best:
                shown[user, day, best[0]] += 1
                row = (request, "ok", *best[:2], round(best[2], 6))
        decisions.append(row)
    return sorted(decisions, key=repr)


@pytest.mark.parametrize("folder,cap", [("sf0.001", 3), ("odd", 3), ("sf0.001", 1)])
def test_capped_serving_equals_a_plain_loop(spark, folder, cap):
    base = data_dir(folder)
    got = rows_of_spark(P.serve_ads_capped(spark, base, cap))
    assert got == plain_loop(duck(base), cap)
    assert got != rows_of_spark(P.decide(spark, base))


def test_ads_run_out_in_time_order(spark):
    # Made-up requests: two ads carry label x, one of them also y; the cap is 1.
    requests = spark.createDataFrame(
        [(4, "u", "d", 40, ["x"]), (1, "u", "d", 10, ["x"]), (2, "u", "d", 20, ["y"]), (3, "u", "d", 20, ["x", "z"]), (5, "u", "d", 50, [])],
        "request_id bigint, userid string, day string, req_ts bigint, labels array<string>")
    days = Cp.crowded_days(spark.createDataFrame([("u", "d", 1)] * 5 + [("v", "d", 1)], "userid string, day string, ad_id bigint"), 1)
    assert [tuple(r) for r in days.collect()] == [("u", "d", 5)]
    catalog = spark.createDataFrame([(1, "x"), (1, "y "), (2, "x"), (3, None)], "ad_id bigint, label string")
    scored = spark.createDataFrame([(1, 9.0), (2, 5.0), (3, 0.0)], "ad_id bigint, score double")
    chosen = Cp.choose_in_turn(requests, days, Cp.best_ads_by_label(catalog, scored, 5), cap=1)
    assert {r.request_id: r.ad_id for r in chosen.collect()} == {1: 1, 2: None, 3: 2, 4: None, 5: 3}


def test_user_days_share_tasks_without_groups(spark):
    # Made-up requests of two users, each shown both ads once.
    requests = spark.createDataFrame([(10 * u + i, f"u{u}", "d", i, ["x"]) for u in (1, 2) for i in (1, 2, 3)],
                                     "request_id bigint, userid string, day string, req_ts bigint, labels array<string>")
    days = spark.createDataFrame([("u1", "d", 3), ("u2", "d", 3)], "userid string, day string, depth int")
    best = spark.createDataFrame([("x", [(7, 2.0), (8, 1.0)])], "label string, ads array<struct<ad_id:bigint,score:double>>")
    chosen = Cp.choose_in_turn(requests, days, best, cap=1)
    assert "Group" not in chosen._jdf.queryExecution().executedPlan().toString()
    assert {r.request_id: r.ad_id for r in chosen.collect()} == {11: 7, 12: 8, 13: None, 21: 7, 22: 8, 23: None}
