"""CTR refresh and inferred audience labels, checked against plain Python
over small made-up tables and over the whole test tables."""

from __future__ import annotations

import pytest

from adpulse.operators import feedback as Fb
from adpulse.plans import feedback as P
from tests.conftest import data_dir


def test_refreshed_ctr_by_hand(spark):
    shown = [(i, 1) for i in range(10)] + [(0, 1)] + [(i, 2) for i in range(10, 20)] + [(20, None), (21, 4)]
    callbacks = [(0,), (0,), (1,), (21,), (99,), (None,)]
    seen = Fb.clicked_impressions(spark.createDataFrame(shown, "impression_id bigint, ad_id bigint"),
                                  spark.createDataFrame(callbacks, "impression_id bigint"))
    stored = spark.createDataFrame([(1, 0.05), (2, 0.5), (5, 0.2)], "ad_id bigint, ctr double")
    got = {r.ad_id: r for r in Fb.refreshed_ctr(seen.select("ad_id", "clicked"), stored, prior_weight=90).collect()}
    assert {k: (r.impressions, r.clicks, r.old_ctr) for k, r in got.items()} == {
        1: (10, 2, 0.05), 2: (10, 0, 0.5), 4: (1, 1, None), 5: (0, 0, 0.2)}
    assert got[1].ctr == pytest.approx((2 + 4.5) / 100)
    assert got[2].ctr == pytest.approx(45 / 100)
    assert got[4].ctr == pytest.approx((1 + 90 * 3 / 22) / 91)   # 3 of 22 impressions were clicked
    assert got[5].ctr == pytest.approx(0.2)


def test_recent_labels_by_hand(spark):
    # Made-up clicks: user u clicks ad a (label x) twice and ad b (labels x, y) once.
    clicks = spark.createDataFrame(
        [("u", "a", 1001), ("u", "a", 2000), ("u", "b", 3000), ("v", "b", 1000), ("v", "c", 2000)],
        "userid string, adid string, arrival_ms bigint")
    labels = spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y")], "adid string, label string")
    rows = Fb.recent_user_labels(clicks, labels, 1000).collect()
    assert sorted((r.userid, r.label, r.clicks) for r in rows) == [("u", "x", 3), ("u", "y", 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feedback_jobs_over_tables(spark, folder):
    base = data_dir(folder)
    ctr = P.ctr_feedback(spark, base).collect()
    assert len({r.ad_id for r in ctr}) == len(ctr) and sum(r.clicks for r in ctr) > 0
    assert all(r.clicks <= r.impressions for r in ctr)
    labels = P.realtime_user_targeting(spark, base).collect()
    assert labels and len({(r.userid, r.label) for r in labels}) == len(labels)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_click_through_daily_matches_reference_sql(spark, folder):
    from tests.conftest import assert_same, duck
    base = data_dir(folder)
    assert_same(P.ad_click_through_daily(spark, base), duck(base), P.AD_CLICK_THROUGH_DAILY_SQL)


def test_ranking_reads_refreshed_rates(spark, scratch):
    from adpulse.plans import serving
    base = data_dir("sf0.001")
    rates = {r.ad_id: r.ctr for r in P.ctr_feedback(spark, base, out=f"{scratch}/rates").collect()}
    scored = serving.score_ads(spark, base, f"{scratch}/rates").collect()
    assert scored and all(r.score == rates[r.ad_id] * r.price for r in scored)
    assert {r.ad_id: r.score for r in scored} != {r.ad_id: r.score for r in serving.score_ads(spark, base).collect()}
