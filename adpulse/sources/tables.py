"""Batch readers for the input tables.

Every input table is one Parquet dataset under a base folder (local path,
HDFS or object store).  Readers return lazy DataFrames so that column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table stored as Parquet under ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_jdbc(spark: SparkSession, url: str, table: str, *,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a table from a database.

    With ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel; filters applied
    to the result are pushed into each query's WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()
