"""Trends and click reports against reference SQL, and the sketches
against exact answers."""

from __future__ import annotations

import math

import pytest

from adpulse.plans import reports as P
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("recent_ad_trend", P.RECENT_AD_TREND_SQL),
    ("sliding_ad_trend", P.SLIDING_AD_TREND_SQL),
    ("last_hour_ad_trend", P.LAST_HOUR_AD_TREND_SQL),
    ("late_clicks_by_day", P.LATE_CLICKS_BY_DAY_SQL),
    ("ad_daily_billing", P.AD_DAILY_BILLING_SQL),
    ("top_ads_per_city_day", P.TOP_ADS_PER_CITY_DAY_SQL),
    ("hourly_click_volume", P.HOURLY_CLICK_VOLUME_SQL),
    ("distinct_users_per_ad_day", P.DISTINCT_USERS_PER_AD_DAY_SQL),
    ("label_daily_clicks", P.LABEL_DAILY_CLICKS_SQL),
    ("city_area_conflicts", P.CITY_AREA_CONFLICTS_SQL),
    ("publish_clicks", P.PUBLISHED_LINES_SQL),
    ("blocked_click_savings", P.BLOCKED_CLICK_SAVINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    base = data_dir(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_distinct_users_within_bound(spark, folder):
    base = data_dir(folder)
    exact = {(r.dt, r.adid): r.users for r in P.distinct_users_per_ad_day(spark, base).collect()}
    est = {(r.dt, r.adid): r.users_est
           for r in P.approx_distinct_users_per_ad_day(spark, base).collect()}
    assert exact.keys() == est.keys()
    for key, users in exact.items():
        assert abs(est[key] - users) <= 0.05 * users


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delay_quantiles_within_rank_bound(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    delays = {}
    for dt, d in con.execute(f"SELECT dt, arrival_ms - ts_ms FROM ({P.TIMED_CLICKS_SQL})").fetchall():
        delays.setdefault(dt, []).append(d)
    rows = P.approx_click_delay_quantiles(spark, base).collect()
    assert {r.dt for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r.dt])
        n = len(values)
        assert r.clicks == n
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - want_rank) for k in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_frequent_ads_bounds(spark, folder):
    base = data_dir(folder)
    con = duck(base)
    counts = dict(con.execute(f"SELECT adid, count(*) FROM ({P.PARSED_CLICKS_SQL}) GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.adid: r.clicks_est for r in P.frequent_ads_approx(spark, base).collect()}
    for adid, c in counts.items():
        if c >= 0.01 * n:
            assert adid in got
    for adid, est in got.items():
        assert counts[adid] >= 0.009 * n
        assert abs(est - counts[adid]) <= 0.001 * n


def test_frequent_ads_of_a_skewed_log(spark):
    from adpulse.operators.reports import frequent_ads
    counts = {"a": 5000, "": 1000, **{f"r{i}": 1 for i in range(4000)}, "b": 90}
    rows = [(ad,) for ad, n in counts.items() for _ in range(n)]
    got = frequent_ads(spark.createDataFrame(rows, "adid string").repartition(8), 0.01).collect()
    assert {r.adid: r.clicks_est for r in got} == {"a": 5000, "": 1000}
