"""The click model: better than the share of clicks, and defined for any input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import click_model as CM
from adpulse.plans import feedback as P
from tests.conftest import assert_same, data_dir, duck

LATER_IMPRESSIONS_SQL = """
SELECT DISTINCT impression_id, impression_id IN (SELECT impression_id FROM click_callbacks WHERE impression_id IS NOT NULL) AS clicked
FROM impression_log WHERE timezone('UTC', shown_ts) >= TIMESTAMP '2026-03-04'
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predictions_beat_the_share_of_clicks(spark, monkeypatch, scratch, folder):
    monkeypatch.setattr(P, "run_path", lambda spark, job: os.path.join(scratch, job))
    base = data_dir(folder)
    got = P.predict_ad_clicks(spark, base)
    assert_same(got.select("impression_id", "clicked"), duck(base), LATER_IMPRESSIONS_SQL)
    assert got.where("p_click is null or p_click <= 0 or p_click >= 1").count() == 0
    quality = spark.read.parquet(os.path.join(scratch, "click_model", "quality")).first()
    assert got.count() > 1000 and quality.log_loss < 0.97 * quality.share_log_loss


def test_model_without_history(spark, scratch):
    none = spark.createDataFrame([], "features array<string>, clicked boolean")
    CM.train_click_model(none, os.path.join(scratch, "model"))
    row = CM.predict_clicks(none.unionByName(spark.createDataFrame([(["ad=1"], True)], none.schema)), os.path.join(scratch, "model")).first()
    assert row.p_click == pytest.approx(0.5)


def test_page_hosts(spark):
    pages = ["HTTPS://Shop1.Example/a?b", " news.test", "", None, "http://x.test:80/"]
    rows = spark.createDataFrame([(p,) for p in pages], "page string").select(CM.page_host(F.col("page"))).collect()
    assert [r[0] for r in rows] == ["shop1.example", "news.test", None, None, "x.test"]
