"""Streaming jobs against the batch definitions, including a stop, a
restart and a replayed micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from adpulse.operators import profiles as Pr
from adpulse.plans import clicks as CP
from adpulse.plans import search as SP
from adpulse.plans import serving as VP
from adpulse.plans import streams as P
from adpulse.sources.tables import read_table
from adpulse.streaming import clicks as SC
from adpulse.streaming import requests as SR
from tests.conftest import assert_same, data_dir, duck

BASE = "sf0.001"


def _split(base: str, table: str, order_col: str, out: str, parts: int, align_ms: int = 0) -> list[str]:
    """Write ``table`` as ``parts`` files in ``order_col`` order; cut points
    are moved to a multiple of ``align_ms`` (epoch ms) when given."""
    t = pq.read_table(os.path.join(base, f"{table}.parquet"))
    t = t.sort_by([(order_col, "ascending")])
    ms = pc.cast(pc.cast(t[order_col], "int64"), "int64").to_numpy() // 1000
    files = []
    n = t.num_rows
    start = 0
    for i in range(parts):
        end = n if i == parts - 1 else (i + 1) * n // parts
        if align_ms and 0 < end < n:
            cut = ms[end] // align_ms * align_ms
            while end > start and ms[end - 1] >= cut:
                end -= 1
        path = os.path.join(out, f"part-{i}.parquet")
        pq.write_table(t.slice(start, end - start), path)
        # The file source takes files in modification-time order.
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
        files.append(path)
        start = end
    return files


def _stage(files: list[str], folder: str, upto: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def _drop_last_commit(state: str) -> None:
    # Forget that the last micro-batch finished, so the restart replays it.
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_monitor_stream_equals_batch_with_replay(spark, scratch):
    base = data_dir(BASE)
    files = _split(base, "click_log", "arrival_ts", os.path.join(scratch), 3, align_ms=3000)
    src = os.path.join(scratch, "in")
    state = os.path.join(scratch, "state")
    blacklist = read_table(spark, base, "black_list")
    user = read_table(spark, base, "user_ad_count")
    geo = read_table(spark, base, "area_city_ad_count")

    def run():
        SC.start_monitor_clicks(spark, src, blacklist, user, geo, state,
                                max_files_per_trigger=1).awaitTermination()

    _stage(files, src, 2)
    run()
    _drop_last_commit(state)
    _stage(files, src, 3)
    run()
    out = SC.monitor_outputs(spark, state, blacklist, user, geo)
    con = duck(base)
    assert_same(out["geo_totals"], con, CP.REGIONAL_TOTALS_SQL)
    assert_same(out["user_totals"], con, CP.USER_AD_TOTALS_SQL)
    assert_same(out["blacklist"], con, CP.FINAL_CLICK_BLACKLIST_SQL)
    assert_same(out["rejects"], con, CP.REJECTED_CLICK_LINES_SQL)
    assert_same(SC.live_click_blacklist(spark, state), con, f"SELECT userid FROM ({CP.FINAL_CLICK_BLACKLIST_SQL})")


def test_running_totals_and_landing_survive_restart(spark, scratch):
    base = data_dir(BASE)
    files = _split(base, "click_log", "arrival_ts", scratch, 3)
    src = os.path.join(scratch, "in")
    geo = read_table(spark, base, "area_city_ad_count")
    totals_state = os.path.join(scratch, "totals")
    land_state = os.path.join(scratch, "land")
    for upto in (1, 3):
        _stage(files, src, upto)
        SC.start_running_geo_totals(spark, src, geo, totals_state,
                                    max_files_per_trigger=1).awaitTermination()
        SC.start_land_click_stream(spark, src, land_state, max_files_per_trigger=1).awaitTermination()
        if upto == 1:
            _drop_last_commit(totals_state)
            _drop_last_commit(land_state)
    con = duck(base)
    totals = SC.geo_counter_log(spark, totals_state, geo).current()
    assert_same(totals, con, P.RUNNING_GEO_TOTALS_SQL)
    assert_same(SC.landed_records(spark, land_state), con, P.LANDED_RECORDS_SQL)


def test_live_trend_after_last_batch(spark, scratch):
    base = data_dir(BASE)
    files = _split(base, "click_log", "arrival_ts", scratch, 2)
    src = os.path.join(scratch, "in")
    state = os.path.join(scratch, "state")
    _stage(files, src, 2)
    SC.start_live_ad_trend(spark, src, state, max_files_per_trigger=1).awaitTermination()
    assert_same(SC.latest_trend(spark, state), duck(base), P.LIVE_AD_TREND_SQL)


def test_request_streams_equal_batch(spark, scratch):
    base = data_dir(BASE)
    files = _split(base, "ad_requests", "req_ts", scratch, 3)
    src = os.path.join(scratch, "in")
    kv = read_table(spark, base, "kv_dump")
    listed = Pr.request_blacklist_users(kv)
    limit_state = os.path.join(scratch, "limit")
    serve_state = os.path.join(scratch, "serve")
    best = VP.best_ad_per_label(spark, base)
    for upto in (2, 3):
        _stage(files, src, upto)
        SR.start_limit_requests_stream(spark, src, listed, limit_state,
                                       max_files_per_trigger=1).awaitTermination()
        SR.start_serve_ads_stream(spark, src, listed, Pr.user_label_profiles(kv),
                                  Pr.page_label_profiles(kv), best, serve_state,
                                  max_files_per_trigger=1).awaitTermination()
    con = duck(base)
    assert_same(SR.limited_outcomes(spark, limit_state), con, VP.LIMITED_REQUESTS_SQL)
    assert_same(SR.served_decisions(spark, serve_state), con, VP.SERVED_DECISIONS_SQL)


def test_search_stream_answers_once(spark, scratch):
    base = data_dir(BASE)
    files = _split(base, "search_log", "search_ts", scratch, 2)
    src = os.path.join(scratch, "in")
    state = os.path.join(scratch, "state")
    index = SP.read_index(spark, SP.ensure_index(spark, base))
    for upto in (1, 2):
        _stage(files, src, upto)
        SR.start_search_stream(spark, src, index, state, max_files_per_trigger=1).awaitTermination()
        if upto == 1:
            _drop_last_commit(state)
    assert_same(SR.search_answers(spark, state), duck(base), SP.SEARCH_BEST_URL_SQL)


@pytest.mark.parametrize("name,sql", [
    ("land_click_stream", P.LANDED_RECORDS_SQL),
    ("running_geo_totals", P.RUNNING_GEO_TOTALS_SQL),
    ("monitor_clicks", CP.REGIONAL_TOTALS_SQL),
    ("live_ad_trend", P.LIVE_AD_TREND_SQL),
    ("limit_requests_stream", VP.LIMITED_REQUESTS_SQL),
    ("serve_ads_stream", VP.SERVED_DECISIONS_SQL),
    ("search_stream", SP.SEARCH_BEST_URL_SQL),
])
def test_stream_jobs_over_whole_tables(spark, name, sql):
    base = data_dir("odd")
    assert_same(getattr(P, name)(spark, base), duck(base), sql)


def test_live_trend_window_ends_with_the_last_arrival(spark, scratch):
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
    ms0 = int(t0.timestamp() * 1000)
    # Made-up records: two clicks, then a junk line arriving 100 s later.
    rows = [(1, t0, f"{ms0} a c u1 ad1"),
            (2, t0 + dt.timedelta(seconds=30), f"{ms0 + 30000} a c u2 ad2"),
            (3, t0 + dt.timedelta(seconds=130), "junk")]
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    table = pa.table({"seq": [r[0] for r in rows], "arrival_ts": [r[1] for r in rows],
                      "value": [r[2] for r in rows]})
    pq.write_table(table, os.path.join(src, "part-0.parquet"))
    state = os.path.join(scratch, "state")
    SC.start_live_ad_trend(spark, src, state).awaitTermination()
    # as_of = end of the junk record's batch (10:02:12); the window
    # [10:00:12, 10:02:12) holds only the second click.
    got = {r.adid: [(x.hm, x.clicks) for x in r.series] for r in SC.latest_trend(spark, state).collect()}
    assert got == {"ad2": [("10:00", 1)]}


def test_trend_is_shown_after_each_micro_batch(spark, scratch, capsys):
    base = data_dir(BASE)
    files = _split(base, "click_log", "arrival_ts", scratch, 2)
    src = os.path.join(scratch, "in")
    _stage(files, src, 2)
    SC.start_live_ad_trend(spark, src, os.path.join(scratch, "state"), max_files_per_trigger=1,
                           show_trend=True).awaitTermination()
    shown = capsys.readouterr().out
    assert shown.count("|as_of") == 2 and "series" in shown


def _made_up_log(folder: str, name: str, records: list[tuple[int, float, str]], order: int) -> int:
    """Write made-up (seq, seconds after 10:00, line) records as one file."""
    t0 = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.table({
        "seq": [r[0] for r in records], "arrival_ts": pa.array([t0 + dt.timedelta(seconds=r[1]) for r in records], pa.timestamp("us", "UTC")),
        "value": [r[2] for r in records]}), path)
    os.utime(path, (1_700_000_000 + 60 * order, 1_700_000_000 + 60 * order))
    return int(t0.timestamp() * 1000)


def test_trend_of_every_arrival_batch(spark, scratch):
    """Several arrival batches lie in each file; the trend after each of them
    equals a plain count, and an ad fades when its clicks stop."""
    draw = random.Random(2)
    ms0 = 1_772_445_600_000
    arrivals = sorted(round(draw.uniform(0, 420), 3) for _ in range(150))
    records = [(i, s, f"{ms0 + int(s * 1000)} a c u{i} ad{draw.randint(1, 3) if s < 200 else 4}") for i, s in enumerate(arrivals)]
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    for order, part in enumerate((records[:60], records[60:140], records[140:])):
        assert _made_up_log(source, f"{order}.parquet", part, order) == ms0
        SC.start_live_ad_trend(spark, source, state).awaitTermination()
        if order == 1:
            _drop_last_commit(state)
    changes = SC.logged_trends(spark, state).persist()
    for batch in {int(s // 3) for s in arrivals} | {10, 139}:
        end = 3 * (batch + 1)
        want: dict = {}
        for _, s, line in records:
            if end - 120 <= s < end and batch <= arrivals[-1] // 3:
                want.setdefault(line.split()[-1], Counter())[f"10:{int(s // 60):02}"] += 1
        if batch <= arrivals[-1] // 3:
            as_of = dt.datetime.fromtimestamp(ms0 / 1000 + end, dt.timezone.utc)
            got = {r.adid: {x.hm: x.clicks for x in r.series} for r in SC.trend_at(changes, as_of).collect()}
            assert got == want, batch
    changes.unpersist()
    window = spark.read.parquet(os.path.join(state, "trend_window"))
    assert {r.adid for r in SC.latest_trend(spark, state).collect()} == {"ad4"}
    assert window.select("batch_id").distinct().count() <= 2


def test_trend_fades_without_clicks(spark, scratch):
    """The clock alone moves the window of a live run on."""
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    ms0 = _made_up_log(source, "0.parquet", [(1, 0, "1772445600000 a c u1 ad1")], 0)
    query = SC.start_live_ad_trend(spark, source, state, clock=True, trigger={"processingTime": "1 second"})
    try:
        deadline = time.monotonic() + 90
        while time.monotonic() < deadline and not (
                os.path.exists(os.path.join(state, "trends")) and SC.logged_trends(spark, state).where("size(series) = 0").count()):
            time.sleep(1)
    finally:
        query.stop()
    rows = {(int(r.as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) - ms0, len(r.series)) for r in SC.logged_trends(spark, state).collect()}
    assert rows == {(3000, 1), (123000, 0)}
    assert SC.latest_trend(spark, state).collect() == []


def test_clicks_without_a_valid_day_add_up(spark, scratch):
    """Made-up event times beyond any calendar have no day but still count."""
    source, state = os.path.join(scratch, "in"), os.path.join(scratch, "state")
    geo = read_table(spark, data_dir(BASE), "area_city_ad_count").limit(0)
    for order in range(2):
        _made_up_log(source, f"{order}.parquet", [(3 * order + i, order, f"{9 * 10 ** 18} a c u ad") for i in range(3)], order)
        SC.start_running_geo_totals(spark, source, geo, state).awaitTermination()
    assert [tuple(r) for r in SC.geo_counter_log(spark, state, geo).current().collect()] == [(None, "a", "c", "ad", 6)]


def test_trend_changes_gather_counts_once(spark):
    counts = spark.createDataFrame([(b, "ad", "10:00", 1, True) for b in (0, 1, 45)],
                                   "batch bigint, adid string, hm string, clicks bigint, fresh boolean")
    changes = SC.trend_changes(counts, None, 100, 3000)
    assert changes._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {int(r.as_of.replace(tzinfo=dt.timezone.utc).timestamp()) // 3 - 1: [x.clicks for x in r.series] for r in changes.collect()}
    assert got == {0: [1], 1: [2], 40: [1], 41: [], 45: [1], 85: []}


def test_monitor_looks_for_copies_only_when_landing(spark, monkeypatch):
    monkeypatch.delattr(SC.K, "parse_clicks")
    assert P.monitor_clicks(spark, data_dir("sf0.001")).count()
