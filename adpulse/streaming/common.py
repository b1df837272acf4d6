"""Stream sources, micro-batch state tables and the landing step."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.clicks import epoch_ms
from adpulse.schemas import STREAM_SCHEMAS

BATCH_ID = "batch_id"


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_source(spark: SparkSession, path: str) -> str:
    """A stream location for a folder of files, or for a single file: the
    file source needs a folder or a glob, so a file becomes a glob that
    matches only itself."""
    if _is_file(spark, path) and re.match(r"[A-Za-z0-9]", path[-1]):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def with_clock(records: DataFrame) -> DataFrame:
    """Add a record without ``seq`` and value every second, so that
    micro-batches go on when no clicks arrive."""
    ticks = (records.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load())
    return records.unionByName(ticks.select(F.lit(None).cast("bigint").alias("seq"), F.col("timestamp").alias("arrival_ts"),
                                            F.lit(None).cast("string").alias("value")))


def read_stream(spark: SparkSession, path: str, table: str, *, fmt: str = "parquet",
                max_files_per_trigger: int | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Read table ``table`` as a stream with its fixed schema.

    ``fmt`` is a file format ("parquet", "json", ...) reading ``path`` or
    "kafka" reading topic ``path`` (value cast to string, with the offset
    as seq and the broker timestamp as arrival_ts).
    """
    if fmt == "kafka":
        raw = (spark.readStream.format("kafka").option("subscribe", path)
               .option("startingOffsets", "latest").options(**(options or {})).load())
        return raw.select(
            (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("seq"),
            F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(STREAM_SCHEMAS[table]).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(stream_source(spark, path))


class BatchTable:
    """A table written once per micro-batch, partitioned by batch id (and
    optionally by further columns such as the day, for pruning).

    ``write`` overwrites only the partitions of that micro-batch, so a
    replay is idempotent.  ``read`` can stop before a batch id.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def write(self, df: DataFrame, batch_id: int) -> None:
        cols = [f.name for f in self.schema.fields]
        out = df.select(*cols).withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        if self.partition_by:
            # Few files per partition value; adaptive execution still splits
            # a large value (a busy day) into files of the advisory size.
            out = out.hint("rebalance", *self.partition_by)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*self.partition_by, BATCH_ID).parquet(self.path))

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)

    def read(self, before: int | None = None, batch: int | None = None) -> DataFrame:
        fields = self.schema.fields + [T.StructField(BATCH_ID, T.LongType())]
        if not self.exists():
            return self.spark.createDataFrame([], T.StructType(fields))
        df = self.spark.read.schema(T.StructType(fields)).parquet(self.path)
        if before is not None:
            df = df.where(F.col(BATCH_ID) < before)
        if batch is not None:
            df = df.where(F.col(BATCH_ID) == batch)
        return df


class SlotTable:
    """State that each micro-batch replaces as a whole.

    Two folders take turns, so a micro-batch always finds what its predecessor
    left, also when it is replayed, and no older state is kept.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.schema = schema
        self.table = BatchTable(spark, path, T.StructType([*schema.fields, T.StructField("written_by", T.LongType())]))

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.table.write(df.withColumn("written_by", F.lit(batch_id).cast("bigint")), batch_id % 2)

    def read(self, batch_id: int) -> DataFrame:
        """The state after micro-batch ``batch_id``."""
        # A slot that was last written empty still holds older rows.
        return (self.table.read(batch=batch_id % 2).where(F.col("written_by") == batch_id)
                .select(*self.schema.names))

    def newest(self) -> DataFrame:
        """The state after the last micro-batch that left any."""
        last = self.table.read().agg(F.max("written_by")).first()[0]
        return self.read(-1 if last is None else last)


LANDED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrival_hour", T.LongType()),
])

MS_PER_HOUR = 3_600_000


def landed_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, LANDED, partition_by=("arrival_hour",))


def land(records: DataFrame, batch_id: int, landed: BatchTable) -> DataFrame:
    """Write the micro-batch's records not landed before and return them
    (seq, arrival_ts, value, arrival_hour).

    Copies of a record share seq and arrival time, so an earlier copy can
    only sit in the same arrival-hour partition: only the hours present in
    the micro-batch are read, however late a copy comes.
    """
    fresh = (records.select("seq", "arrival_ts", "value")
             .withColumn("arrival_hour",
                         F.floor(epoch_ms(F.col("arrival_ts")) / F.lit(MS_PER_HOUR)).cast("bigint"))
             .distinct())
    hours = [r[0] for r in fresh.select("arrival_hour").distinct().collect()]
    earlier = (landed.read(before=batch_id).where(F.col("arrival_hour").isin(hours))
               .select("seq"))
    new = fresh.join(earlier, "seq", "left_anti")
    landed.write(new, batch_id)
    return landed.read(batch=batch_id).drop(BATCH_ID)
