"""Match click callbacks to impressions while both logs arrive as streams.

A callback counts for the impression it names if the click came at most
``EARLY_MS`` before (clocks differ) and ``LATE_MS`` after the ad was shown.
Either log may be ahead by any time, so nothing is dropped by a watermark.
Both logs are kept in tables by hour, and each micro-batch looks for
partners of its new records only in the hours that can hold any:

* new callbacks meet all impressions logged so far, those of the micro-batch
  included;
* new impressions meet the callbacks of earlier micro-batches.

So each pair is found once, whichever side comes first.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.clicks import epoch_ms
from adpulse.schemas import CLICK_CALLBACKS, IMPRESSION_LOG
from adpulse.streaming.common import BATCH_ID, MS_PER_HOUR, BatchTable, read_stream

EARLY_MS = 60_000
LATE_MS = 24 * MS_PER_HOUR

HOUR = T.StructField("hour", T.LongType())
SHOWN = T.StructType([*IMPRESSION_LOG.fields, HOUR])
CLICKED = T.StructType([*CLICK_CALLBACKS.fields, HOUR])
MATCHES = T.StructType([T.StructField("callback_id", T.LongType()), T.StructField("impression_id", T.LongType()),
                        T.StructField("click_ts", T.TimestampType())])


def _hour(ts: Column) -> Column:
    return F.floor(epoch_ms(ts) / F.lit(MS_PER_HOUR)).cast("bigint")


def in_time(click_ts: Column, shown_ts: Column) -> Column:
    """Whether a click belongs to an ad shown at ``shown_ts``; exact to the microsecond."""
    delay = F.unix_micros(click_ts) - F.unix_micros(shown_ts)
    return delay.between(-EARLY_MS * 1000, LATE_MS * 1000)


def _pairs(callbacks: DataFrame, impressions: DataFrame) -> DataFrame:
    shown = impressions.select("impression_id", "shown_ts")
    return (callbacks.join(shown, "impression_id").where(in_time(F.col("click_ts"), F.col("shown_ts")))
            .select(*MATCHES.names))


class CallbackTables:
    """The logged impressions, callbacks and matches under one state folder."""

    def __init__(self, spark: SparkSession, state: str):
        self.shown = BatchTable(spark, os.path.join(state, "impressions"), SHOWN, partition_by=("hour",))
        self.clicked = BatchTable(spark, os.path.join(state, "callbacks"), CLICKED, partition_by=("hour",))
        self.matches = BatchTable(spark, os.path.join(state, "matches"), MATCHES)

    def _log(self, table: BatchTable, records: DataFrame, key: str, batch_id: int) -> tuple[DataFrame, list[int]]:
        """Log the records not seen before; return them and their hours.
        Copies of a record are equal, so they lie in the same hour."""
        records = records.dropDuplicates([key])
        hours = [r[0] for r in records.select("hour").distinct().collect()]
        seen = table.read(before=batch_id).where(F.col("hour").isin(hours)).select(key)
        table.write(records.join(seen, key, "left_anti"), batch_id)
        return table.read(batch=batch_id), hours

    def update(self, batch: DataFrame, batch_id: int) -> None:
        shown = batch.where("shown_ts is not null").withColumn("hour", _hour(F.col("shown_ts"))).select(*SHOWN.names)
        clicked = batch.where("click_ts is not null").withColumn("hour", _hour(F.col("click_ts"))).select(*CLICKED.names)
        new_shown, shown_hours = self._log(self.shown, shown, "impression_id", batch_id)
        new_clicked, click_hours = self._log(self.clicked, clicked, "callback_id", batch_id)
        late, early = LATE_MS // MS_PER_HOUR, -(-EARLY_MS // MS_PER_HOUR)
        could_show = sorted({h + d for h in click_hours for d in range(-late - 1, early + 1)})
        could_click = sorted({h + d for h in shown_hours for d in range(-early, late + 2)})
        pairs = _pairs(new_clicked, self.shown.read(before=batch_id + 1).where(F.col("hour").isin(could_show))).unionByName(
            _pairs(self.clicked.read(before=batch_id).where(F.col("hour").isin(could_click)), new_shown))
        self.matches.write(pairs, batch_id)

    def clicks_per_impression(self) -> DataFrame:
        """(impression_id, ad_id, clicks, first_click_ts), clicked or not."""
        clicks = self.matches.read().groupBy("impression_id").agg(
            F.count(F.lit(1)).alias("clicks"), F.min("click_ts").alias("first_click_ts"))
        return (self.shown.read().select("impression_id", "ad_id").join(clicks, "impression_id", "left")
                .select("impression_id", "ad_id", F.coalesce("clicks", F.lit(0)).alias("clicks"), "first_click_ts"))

    def unmatched(self) -> DataFrame:
        """The callbacks that count for no impression so far, unchanged."""
        return (self.clicked.read().join(self.matches.read().select("callback_id"), "callback_id", "left_anti")
                .select(*CLICK_CALLBACKS.names))


def start_match_click_callbacks(spark: SparkSession, impressions: str, callbacks: str, state: str, *,
                                trigger: dict | None = None, max_files_per_trigger: int | None = None,
                                fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """Read both logs (folders) as one stream and match them; the query
    resumes from ``state`` after a stop."""
    tables = CallbackTables(spark, state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        tables.update(batch, batch_id)
        batch.unpersist()

    shown, clicked = (read_stream(spark, path, table, fmt=fmt, options=options, max_files_per_trigger=max_files_per_trigger)
                      for path, table in ((impressions, "impression_log"), (callbacks, "click_callbacks")))
    return (shown.unionByName(clicked, allowMissingColumns=True).writeStream.foreachBatch(handle)
            .option("checkpointLocation", os.path.join(state, "checkpoint"))
            .trigger(**(trigger or {"availableNow": True})).start())
