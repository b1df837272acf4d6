"""Writers for results: tables, text folders and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a result as Parquet (optionally partitioned, e.g. by day)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_lines(df: DataFrame, target: str, fmt: str = "text",
                options: dict[str, str] | None = None) -> None:
    """Publish a (seq, value) table of wire lines.

    ``fmt="text"`` writes one line per row under the folder ``target``;
    ``fmt="kafka"`` sends each row to topic ``target`` with the seq as key
    (needs the Kafka connector on the classpath).
    """
    if fmt == "text":
        df.select("value").write.mode("overwrite").text(target)
    elif fmt == "kafka":
        (df.selectExpr("CAST(seq AS STRING) AS key", "value")
         .write.format("kafka").option("topic", target)
         .options(**(options or {})).save())
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Write rows to a database table in batches; each partition commits on
    its own connection."""
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", str(batch_size)).options(**(properties or {}))
     .mode(mode).save())
