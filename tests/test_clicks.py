"""Click parsing, counters and the monitor's bans against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adpulse.operators import clicks as K
from adpulse.plans import clicks as P
from tests.conftest import assert_same, data_dir, duck

CASES = [
    ("parse_clicks", P.PARSED_CLICKS_SQL),
    ("reject_click_lines", P.REJECTED_CLICK_LINES_SQL),
    ("dedup_click_records", P.DEDUPED_CLICK_RECORDS_SQL),
    ("click_time_keys", P.CLICK_TIME_KEYS_SQL),
    ("user_ad_daily_counts", P.USER_AD_DAILY_COUNTS_SQL),
    ("geo_ad_daily_counts", P.GEO_AD_DAILY_COUNTS_SQL),
    ("ad_minute_counts", P.AD_MINUTE_COUNTS_SQL),
    ("ad_minute_series", P.AD_MINUTE_SERIES_SQL),
    ("detect_click_fraud", P.STORED_COUNTER_OFFENDERS_SQL),
    ("drop_blacklisted", P.UNLISTED_CLICKS_SQL),
    ("dynamic_blacklist", P.MONITOR_BANS_SQL),
    ("accepted_clicks", P.ACCEPTED_CLICKS_SQL),
    ("user_ad_totals", P.USER_AD_TOTALS_SQL),
    ("monitor_clicks_batch", P.REGIONAL_TOTALS_SQL),
    ("final_click_blacklist", P.FINAL_CLICK_BLACKLIST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql):
    base = data_dir(folder)
    assert_same(getattr(P, name)(spark, base), duck(base), sql)


def test_parse_rules(spark):
    # Made-up wire lines covering each parsing rule.
    rows = [
        (1, "1704067200000 华东 上海 1 2"),
        (2, "1 a b u d x"),
        (3, "1  a b u d"),
        (4, "1 a b u "),
        (5, "x a b u d"),
        (6, "1.5 a b u d"),
        (7, ""),
        (8, None),
        (9, "99999999999999999999 a b u d"),
        (10, "-5 a b u d   "),
        (11, "1\ta\tb\tu\td"),
        (12, "+1 a b u d"),
    ]
    log = spark.createDataFrame(rows, "seq bigint, value string").withColumn(
        "arrival_ts", F.timestamp_millis(F.lit(1704067200000)))
    got = {r.seq: r for r in K.parse_clicks(log).collect()}
    assert sorted(got) == [1, 2, 3, 10]
    assert (got[3].ts_ms, got[3].area, got[3].city, got[3].userid, got[3].adid) == (1, "", "a", "b", "u")
    assert got[10].ts_ms == -5 and got[10].adid == "d"
    reasons = {r.seq: r.reason for r in K.reject_click_lines(log).collect()}
    assert reasons == {4: "short", 5: "bad_time", 6: "bad_time", 7: "short", 8: "null",
                       9: "bad_time", 11: "short", 12: "bad_time"}
    keys = {r.seq: (r.dt, r.hm) for r in K.click_time_keys(K.parse_clicks(log)).collect()}
    assert keys[1] == ("2024-01-01", "00:00")
    assert keys[10] == ("1969-12-31", "23:59")


def test_extreme_event_times_do_not_fail(spark):
    from adpulse.operators import reports as R
    from adpulse.operators.blacklist import flag_accepted
    # Made-up lines with event times at the ends of the 64-bit range.
    log = spark.createDataFrame(
        [(1, "9223372036854775807 a b u d"), (2, "-9223372036854775808 a b u d"),
         (3, "1704067200000 a b u d")], "seq bigint, value string").withColumn(
        "arrival_ts", F.timestamp_millis(F.lit(1704067200000)))
    clicks = K.parse_clicks(log)
    assert clicks.count() == 3
    empty = spark.createDataFrame([], "userid string")
    bans = spark.createDataFrame([], "userid string, ban_batch bigint")
    hours = R.hourly_click_volume(flag_accepted(clicks, empty, bans)).collect()
    assert sorted((r.hour is None, r.clicks) for r in hours) == [(False, 1), (True, 2)]
    keys = {r.seq: r.dt for r in K.click_time_keys(clicks).collect()}
    assert keys == {1: None, 2: None, 3: "2024-01-01"}
    from adpulse.operators import trends as Tr
    for df in (R.late_clicks_by_day(clicks), R.approx_click_delay_quantiles(clicks),
               R.distinct_users_per_ad_day(clicks), R.approx_distinct_users_per_ad_day(clicks),
               R.city_area_conflicts(clicks), R.publish_lines(clicks),
               K.ad_minute_series(K.ad_minute_counts(clicks)),
               Tr.sliding_trend_counts(clicks, 1704067200000, 1704153600000),
               Tr.trend_series(clicks, 0, 1 << 62, "ts_ms")):
        df.collect()
