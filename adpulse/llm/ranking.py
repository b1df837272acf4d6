"""Exact order statistics of a distributed column."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import cut_lineage


def kth_largest(rows: DataFrame, column: str, share: float, bins: int = 4096) -> float:
    """The value of rank ``ceil(share * rows)`` from the top, without a sort.

    Each round counts values in ``bins`` ranges and goes on in the one that
    holds the rank, until all its values are equal.  Infinity when ``share``
    selects no row; nulls and NaN are left out.
    """
    values = cut_lineage(rows.select(F.col(column).cast("double").alias("v")).where("v is not null and not isnan(v)"))
    n, low, high = values.agg(F.count("*"), F.min("v"), F.max("v")).first()
    rank = math.ceil(share * n)
    if rank <= 0:
        return math.inf
    while low < high:
        width = (high - low) / bins
        if width == 0 or low + width == low:
            break
        place = F.least(F.floor((F.col("v") - F.lit(low)) / F.lit(width)), F.lit(bins - 1))
        counts = (values.where(F.col("v").between(low, high)).groupBy(place.alias("bin"))
                  .agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect())
        for row in sorted(counts, key=lambda r: -r["bin"]):
            if rank <= row["n"]:
                low, high = row["low"], row["high"]
                break
            rank -= row["n"]
    return low
