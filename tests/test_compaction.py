"""Folding closed days of change logs, also after a crash between two writes."""

from __future__ import annotations

import os

import pytest

from adpulse.operators import clicks
from adpulse.plans import streams as P
from adpulse.sources.tables import read_table
from adpulse.streaming import compaction as SL
from tests.conftest import assert_same, data_dir, duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_compacted_log_matches_sql(spark, folder):
    base = data_dir(folder)
    assert_same(P.counter_log_compaction(spark, base), duck(base), P.COMPACTED_COUNTER_LOG_SQL)


def _log(spark, path: str) -> SL.DailyLog:
    """Two closed days and an open one, with two parts each (made up)."""
    log = SL.user_change_log(spark, path)
    rows = [(f"2026-03-0{day}", hour, 100 * day + hour, "2026-03-01", user, "ad", day + hour)
            for day in (1, 2, 3) for hour in (1, 2) for user in ("u1", "u2", None)]
    log.write(spark.createDataFrame(rows, "day string, hour long, batch long, dt string, userid string, adid string, clicks long"))
    return log


FOLDED = [(day, None, "2026-03-01", user, "ad", 2 * int(day[-1]) + 3) for day in ("2026-03-01", "2026-03-02") for user in ("u1", "u2", None)]


def test_repeated_compaction_changes_nothing(spark, scratch):
    log = _log(spark, scratch)
    before = rows_of_spark(log.read())
    assert log.compact("2026-03-03") == []
    after = rows_of_spark(log.read())
    assert after == sorted(FOLDED + [r for r in before if r[0] == "2026-03-03"], key=repr)
    assert os.listdir(os.path.join(scratch, "log", "day=2026-03-01")) == []
    assert len(os.listdir(os.path.join(scratch, "log", "day=2026-03-03"))) == 2
    assert log.compact("2026-03-03") == [] and rows_of_spark(log.read()) == after
    # A replayed micro-batch writes a folded part once more.
    again = _log(spark, scratch)
    assert rows_of_spark(again.read()) == after


def test_landed_records_stay_whole(spark, scratch):
    records = read_table(spark, data_dir("odd"), "click_log")
    log = SL.record_log(spark, scratch)
    SL.log_records(log, records)
    log.compact("2026-03-04")
    assert rows_of_spark(log.read().drop("day")) == rows_of_spark(records.select("seq", "arrival_ts", "value").distinct())


def test_compaction_looks_for_copies_only_when_landing(spark, monkeypatch):
    monkeypatch.delattr(clicks, "parse_clicks")
    assert P.counter_log_compaction(spark, data_dir("sf0.001")).count()
