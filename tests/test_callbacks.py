"""Matching click callbacks as streams: the same result whatever arrives first."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from adpulse.plans import streams as P
from adpulse.streaming import callbacks as SB
from tests.conftest import assert_same, data_dir, duck


def _part(base: str, table: str, folder: str, part: int, parts: int) -> None:
    """Put one slice of ``table`` into ``folder``, as if it had just arrived."""
    rows = pq.read_table(os.path.join(base, f"{table}.parquet"))
    start, end = part * rows.num_rows // parts, (part + 1) * rows.num_rows // parts
    os.makedirs(folder, exist_ok=True)
    pq.write_table(rows.slice(start, end - start), os.path.join(folder, f"{table}-{part}.parquet"))


def _check(tables: SB.CallbackTables, base: str) -> None:
    assert_same(tables.clicks_per_impression(), duck(base), P.CLICKS_PER_IMPRESSION_SQL)
    assert_same(tables.unmatched(), duck(base), P.UNMATCHED_CALLBACKS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_logs(spark, folder):
    base = data_dir(folder)
    assert_same(P.match_click_callbacks(spark, base), duck(base), P.CLICKS_PER_IMPRESSION_SQL)


@pytest.mark.parametrize("clicks_first", [True, False])
def test_either_log_may_be_ahead_and_restarts_lose_nothing(spark, scratch, clicks_first):
    base = data_dir("sf0.001")
    shown, clicked, state = (os.path.join(scratch, name) for name in ("shown", "clicked", "state"))
    logs = [("click_callbacks", clicked), ("impression_log", shown)]
    for folder in (shown, clicked):
        os.makedirs(folder)
    for table, folder in logs if clicks_first else logs[::-1]:
        for part in range(2):
            _part(base, table, folder, part, 2)
            SB.start_match_click_callbacks(spark, shown, clicked, state).awaitTermination()
    tables = SB.CallbackTables(spark, state)
    _check(tables, base)
    # The last micro-batch once more, as after a crash before it was noted as done.
    tables.update(spark.read.parquet(os.path.join(folder, f"{table}-1.parquet")).selectExpr(
        "*", *(["cast(null as timestamp) shown_ts", "0L request_id", "0L ad_id"] if table == "click_callbacks"
               else ["cast(null as timestamp) click_ts", "0L callback_id"])), 3)
    _check(tables, base)


def test_limits_are_included(spark):
    # Made-up clicks around an ad shown at 12:00.
    times = {"11:58:59.999999": False, "11:59:00": True, "12:00:00": True}
    rows = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("t", "timestamp('2026-03-02 ' || t) c", "timestamp'2026-03-02 12:00:00' s")
    assert dict(rows.select("t", SB.in_time(rows.c, rows.s)).collect()) == times
    after = spark.sql("select timestamp'2026-03-03 12:00:00' a, timestamp'2026-03-03 12:00:00.000001' b, timestamp'2026-03-02 12:00:00' s")
    assert tuple(after.select(SB.in_time(after.a, after.s), SB.in_time(after.b, after.s)).first()) == (True, False)
