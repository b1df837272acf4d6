"""Physical plan checks: no per-row Python, no request-by-catalog products,
filters and column pruning reaching the scans, bounded rankings."""

from __future__ import annotations

import pytest

from adpulse.plans import clicks, feedback, reports, search, serving
from tests.conftest import data_dir

BATCH = [
    (clicks, "parse_clicks"), (clicks, "user_ad_totals"), (clicks, "final_click_blacklist"),
    (reports, "sliding_ad_trend"), (reports, "top_ads_per_city_day"),
    (reports, "label_daily_clicks"), (reports, "frequent_ads_approx"),
    (serving, "decide"), (serving, "label_demand"), (serving, "abusive_users_both_paths"),
    (search, "search_top_k"), (search, "tokenize_fine"), (feedback, "ctr_feedback"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", BATCH, ids=[n for _, n in BATCH])
def test_no_row_python_and_no_products(spark, module, name):
    plan = _plan(getattr(module, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan
    assert "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_trend_window_filter_reaches_the_scan(spark):
    df = reports.recent_ad_trend(spark, data_dir("sf0.001"))
    df._jdf.queryExecution().executedPlan()
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(arrival_ts), GreaterThanOrEqual(arrival_ts" in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(clicks.detect_click_fraud(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<userid:string,clicks:bigint>" in plan
    plan = _plan(serving.gate_requests(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<request_id:bigint,userid:string>" in plan


@pytest.mark.parametrize("module,name", [(clicks, "dynamic_blacklist"),
                                         (reports, "top_ads_per_city_day"),
                                         (search, "popular_search_words")])
def test_rankings_are_bounded_before_the_shuffle(spark, module, name):
    df = getattr(module, name)(spark, data_dir("sf0.001"))
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()
