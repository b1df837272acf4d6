"""Site revenue, click spam scores and label forecasts."""

from __future__ import annotations

import os

import pytest

from adpulse.operators import forecast as Fc
from adpulse.operators import spam as Sp
from adpulse.plans import traffic as P
from tests.conftest import assert_same, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_site_revenue_matches_reference_sql(spark, folder):
    base = data_dir(folder)
    assert_same(P.site_revenue_daily(spark, base), duck(base), P.SITE_REVENUE_DAILY_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_the_mean(spark, monkeypatch, scratch, folder):
    monkeypatch.setattr(P, "run_path", lambda spark, job: os.path.join(scratch, job))
    base = data_dir(folder)
    got = P.forecast_label_requests(spark, base)
    assert_same(got.drop("forecast"), duck(base), P.HOURLY_LABEL_REQUESTS_SQL)
    assert got.where("forecast is null or forecast < 0").count() == 0
    quality = spark.read.parquet(os.path.join(scratch, "label_forecast", "quality")).first()
    assert quality.squared_error < quality.squared_error_of_mean
    ahead = spark.read.parquet(os.path.join(scratch, "label_forecast", "next_day"))
    assert ahead.selectExpr("date_format(min(hour), 'MM-dd HH')", "date_format(max(hour), 'MM-dd HH')").first()[:] == ("03-05 00", "03-05 23")


def test_forecast_by_hand(spark):
    # Made-up counts: hour 0 of the day is three times as busy as hour 1, the rest is empty.
    hourly = spark.createDataFrame([("a", 0, 6), ("a", 1, 2), ("b", 24, 3), ("b", 25, 1), ("a", 48, 99), ("new", 48, 9)],
                                   "label string, hour bigint, requests bigint")
    rows = {(r.label, r.hour): r.forecast for r in Fc.forecast_day(hourly, 48).collect()}
    assert len(rows) == 48 and rows["a", 50] == 0
    assert [rows[k] for k in (("a", 48), ("a", 49), ("b", 48), ("b", 49))] == pytest.approx([3, 1, 1.5, 0.5])


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_spam_scores_separate_listed_users(spark, monkeypatch, scratch, folder):
    monkeypatch.setattr(P, "run_path", lambda spark, job: os.path.join(scratch, job))
    scores = P.score_click_spam(spark, data_dir(folder))
    assert scores.where("score is null or score < 0 or score > 1").count() == 0
    assert scores.count() == scores.select("userid").distinct().count()
    assert spark.read.parquet(os.path.join(scratch, "click_spam", "quality")).first().separation > 0.8


def test_being_listed_does_not_change_the_own_score(spark):
    # Made-up users; u is listed in one table and not in the other.
    rows = [("a", 1, 5, 2, True), ("b", 40, 2, 0, False), ("c", 9, 0, 0, False)]
    schema = "userid string, ignored bigint, clicked_once bigint, clicked_again bigint, listed boolean"
    own = [Sp.score_users(spark.createDataFrame([*rows, ("u", 2, 3, 1, listed)], schema)).where("userid = 'u'").first().score
           for listed in (True, False)]
    assert own[0] == pytest.approx(own[1]) and 0 < own[0] < 1
    assert Sp.score_users(spark.createDataFrame(rows[:1], schema)).first().score is not None
