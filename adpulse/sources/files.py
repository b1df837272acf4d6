"""Readers for folders of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_keyword_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: (path, line_no, line).

    Keyword files are small (hundreds of lines), so each file is read whole
    into one row and split into numbered lines there; files spread over
    tasks.  Lines keep a byte-order mark or carriage return for the CSV
    reader to drop; a final newline does not make an extra line.
    """
    files = (spark.read.text(folder, wholetext=True)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))
    body = F.regexp_replace("text", r"\n\z", "")
    return (files.select("path", F.posexplode(F.split(body, "\n", -1)).alias("i", "line"))
            .select("path", (F.col("i") + 1).cast("bigint").alias("line_no"), "line"))
