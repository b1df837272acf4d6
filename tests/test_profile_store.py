"""Rebuilding the profile store: its export reads back as what went in."""

from __future__ import annotations

import os

import pytest

from adpulse.operators import blacklist
from adpulse.operators import profiles as Pr
from adpulse.plans import feedback as P
from adpulse.plans import serving
from tests.conftest import data_dir, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_reads_back(spark, monkeypatch, scratch, folder):
    monkeypatch.setattr(P, "run_path", lambda spark, job: os.path.join(scratch, job))
    base = data_dir(folder)
    store = P.refresh_profile_store(spark, base)
    assert store.count() == store.select("store_key").distinct().count()
    got = {kind: set() for kind in ("user_label", "page_label", "ctr", "request_blacklist")}
    for r in serving.load_profiles(spark, os.path.join(scratch, "profile_store")).collect():
        got[r.kind].add((r.subject, r.ctr if r.kind == "ctr" else r.label))
    recent = spark.createDataFrame(P.realtime_user_targeting(spark, base).select("userid", "label").collect())
    assert recent.count() > 0
    assert got["user_label"] == {tuple(r) for r in serving.user_label_profiles(spark, base).union(recent).collect()}
    assert got["page_label"] == {tuple(r) for r in serving.page_label_profiles(spark, base).collect()}
    rates = spark.read.parquet(os.path.join(scratch, "ctr_feedback", "rates")).where("ctr is not null").collect()
    assert got["ctr"] == {(str(r.ad_id), r.ctr) for r in rates}
    assert got["request_blacklist"] == {(r.userid, None) for r in serving.updated_request_blacklist(spark, base).collect()}


def test_lists_and_rates_by_hand(spark):
    labels = spark.createDataFrame([("u", "b"), ("u", "a"), ("u", "b"), ("v", None)], "userid string, label string")
    pages = spark.createDataFrame([("http://x.test/:1", "c")], "page string, label string")
    rates = spark.createDataFrame([(1, 0.0005), (2, 1e-30), (3, 0.0), (4, None), (5, 1 / 3)], "ad_id bigint, ctr double")
    store = Pr.profile_store(labels, pages, rates, labels.select("userid").limit(0))
    assert rows_of_spark(store.where("ctr is null").drop("ctr")) == [
        ("label:page:http://x.test/:1", ("c",)), ("label:userId:u", ("a", "b"))]
    text = {r.store_key: r.store_values[0] for r in Pr.store_export(store).where("store_key like 'ctr:%'").collect()}
    assert text == {"ctr:1": "0.0005", "ctr:2": "1.0E-30", "ctr:3": "0.0", "ctr:5": "0.3333333333333333"}


def test_refresh_runs_the_click_monitor_once(spark, monkeypatch):
    runs, find_bans = [], blacklist.dynamic_blacklist
    monkeypatch.setattr(blacklist, "dynamic_blacklist", lambda *args: runs.append(args) or find_bans(*args))
    assert P.refresh_profile_store(spark, data_dir("sf0.001")).count()
    assert len(runs) == 1
