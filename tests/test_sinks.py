"""Round trips through the sinks: published click lines parse back to the
same fields, and a folder of lines reads back unchanged."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adpulse.operators import clicks as K
from adpulse.operators import reports as R
from adpulse.sources.sinks import write_lines, write_table
from adpulse.sources.tables import read_table
from tests.conftest import data_dir

FIELDS = ["ts_ms", "area", "city", "userid", "adid"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_lines_parse_back(spark, folder, scratch):
    clicks = K.parse_clicks(read_table(spark, data_dir(folder), "click_log"))
    lines = R.publish_lines(clicks)
    target = os.path.join(scratch, "lines")
    write_lines(lines, target)
    back = spark.read.text(target)
    assert sorted(r.value for r in back.collect()) == sorted(r.value for r in lines.collect())
    reparsed = K.parse_clicks(lines.withColumn("arrival_ts", F.current_timestamp()))
    got = {r.seq: tuple(r[f] for f in FIELDS) for r in reparsed.collect()}
    want = {r.seq: tuple(r[f] for f in FIELDS) for r in clicks.collect()
            if all(r[f] for f in FIELDS[1:])}
    assert got == want


def test_table_round_trip_partitioned(spark, scratch):
    df = spark.createDataFrame([("2026-03-02", "a", 1), ("2026-03-03", "b", 2)],
                               "dt string, k string, n bigint")
    path = os.path.join(scratch, "t")
    write_table(df, path, partition_by=["dt"])
    back = spark.read.schema("k string, n bigint, dt string").parquet(path)
    assert sorted(map(tuple, back.select("dt", "k", "n").collect())) == sorted(map(tuple, df.collect()))
