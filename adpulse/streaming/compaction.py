"""Fold closed days of a change log into one snapshot each.

Micro-batches write a change log in many small parts.  Once no more records
can arrive on a day, its parts are folded into one snapshot, which a single
commit marker puts in their place.  A crash before the marker leaves the parts
in force, a crash after it the snapshot; repeating the compaction changes
nothing either way.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions import clicks as C
from adpulse.operators import blacklist as B
from adpulse.session import cut_lineage
from adpulse.sources.commits import Markers, file_system, new_name
from adpulse.streaming.common import MS_PER_HOUR

#: Arrival batches are written together by the hour.
PART = "hour"


class DailyLog:
    """A log of rows by arrival ``day``, under one folder:

    ``log/day=/hour=``     rows as they were written
    ``snapshots/<name>``   the folded rows of one day
    ``commits/<day>=<name>``  which snapshot stands for which day

    With ``sums`` a snapshot adds up these columns over ``keys`` and leaves
    the others null; without, it keeps one row for each of ``keys``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str], sums: Sequence[str] = ()):
        self.spark, self.path, self.schema = spark, path, schema
        self.keys, self.sums = list(keys), list(sums)
        self.commits = Markers(spark, os.path.join(path, "commits"))
        self._written: set[str] = set()

    def write(self, rows: DataFrame) -> None:
        """Write rows with their ``day`` and ``hour``; parts that are there
        already are replaced, so a repeated write changes nothing."""
        rows = rows.select("day", PART, *(f.name for f in self.schema.fields))
        parts = rows.select("day", PART).distinct().collect()
        (rows.hint("rebalance", "day", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", PART).parquet(os.path.join(self.path, "log")))
        self._written |= {f"day={day}/{PART}={part}" for day, part in parts}

    def _logged(self) -> DataFrame:
        fields = [*self.schema.fields, T.StructField("day", T.StringType()), T.StructField(PART, T.LongType())]
        path = os.path.join(self.path, "log")
        fs, hpath = file_system(self.spark, path)
        if not fs.exists(hpath):
            return self.spark.createDataFrame([], T.StructType(fields))
        return self.spark.read.schema(T.StructType(fields)).parquet(path)

    def read(self) -> DataFrame:
        """The log as it stands: ``day`` and the columns of the schema."""
        columns = ["day", *(f.name for f in self.schema.fields)]
        commits = self.commits.read()
        rows = self._logged().where(~F.col("day").isin(list(commits)) if commits else F.lit(True)).select(columns)
        for day, name in sorted(commits.items()):
            folded = self.spark.read.schema(self.schema).parquet(os.path.join(self.path, "snapshots", name))
            rows = rows.unionByName(folded.withColumn("day", F.lit(day)))
        return rows

    def fold(self, rows: DataFrame) -> DataFrame:
        if not self.sums:
            return rows.dropDuplicates(self.keys)
        folded = rows.groupBy(*self.keys).agg(*(F.sum(c).alias(c) for c in self.sums))
        return folded.select(*(F.col(f.name) if f.name in folded.columns else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in self.schema.fields))

    def compact(self, open_day: str) -> list[str]:
        """Fold every day before ``open_day`` that has no snapshot yet.

        Returns the folded parts that this object did not write itself: they
        no longer count and may be removed once no reader is left.  Its own
        are removed at once.
        """
        logged = self._logged()
        closed = [r[0] for r in logged.where(F.col("day") < open_day).select("day").distinct().collect()]
        for day in sorted(set(closed) - set(self.commits.read())):
            name = new_name()
            self.fold(logged.where(F.col("day") == day)).write.parquet(os.path.join(self.path, "snapshots", name))
            self.commits.add(day, name)
        return self._remove_folded()

    def _remove_folded(self) -> list[str]:
        left = []
        for day in self.commits.read():
            fs, folder = file_system(self.spark, os.path.join(self.path, "log", f"day={day}"))
            parts = [f.getPath() for f in fs.listStatus(folder)] if fs.exists(folder) else []
            for part in parts:
                own = f"day={day}/{part.getName()}"
                if own in self._written:
                    fs.delete(part, True)
                    self._written.discard(own)
                else:
                    left.append(part.toString())
        return left


def _counter_log(spark: SparkSession, path: str, keys: list[str]) -> DailyLog:
    schema = T.StructType([T.StructField("batch", T.LongType()), *(T.StructField(k, T.StringType()) for k in keys),
                           T.StructField("clicks", T.LongType())])
    return DailyLog(spark, path, schema, keys, ["clicks"])


def geo_change_log(spark: SparkSession, path: str) -> DailyLog:
    """Clicks per arrival batch, event day, area, city and ad."""
    return _counter_log(spark, path, B.GEO_KEY)


def user_change_log(spark: SparkSession, path: str) -> DailyLog:
    """Clicks per arrival batch, event day, user and ad."""
    return _counter_log(spark, path, B.USER_KEY)


def record_log(spark: SparkSession, path: str) -> DailyLog:
    """Landed click records, each ``seq`` once."""
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
                           T.StructField("value", T.StringType())])
    return DailyLog(spark, path, schema, ["seq"])


def log_changes(log: DailyLog, clicks: DataFrame, batch_ms: int = B.DEFAULT_BATCH_MS) -> None:
    """Count accepted clicks per arrival batch and key into ``log``."""
    counts = B.count_by(clicks, ["batch", *log.keys])
    start = F.col("batch") * batch_ms
    log.write(cut_lineage(counts.withColumns({"day": C.utc_day(start), PART: F.floor(start / MS_PER_HOUR).cast("bigint")})))


def log_records(log: DailyLog, records: DataFrame) -> None:
    """Land click records by the hour, each ``seq`` once."""
    arrival = C.epoch_ms(F.col("arrival_ts"))
    log.write(records.dropDuplicates(["seq"]).withColumns({"day": C.utc_day(arrival), PART: F.floor(arrival / MS_PER_HOUR).cast("bigint")}))
