"""Corpus-wide counts in a fixed number of hashed slots.

Each task adds up its rows in one array and sends its non-zero slots; Spark
sums them.  The result has a fixed size whatever the corpus, so it may be
collected and broadcast; words that share a slot share their count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tally(rows: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], size: int) -> np.ndarray:
    """Sum over all ``rows`` what ``add(batch, totals)`` adds to ``size`` slots."""

    def count(batches):
        totals = np.zeros(size, np.int64)
        for batch in batches:
            add(batch, totals)
        slots = np.flatnonzero(totals)
        for at in range(0, len(slots), 1 << 16):
            part = slots[at:at + (1 << 16)]
            yield pa.record_batch([pa.array(part), pa.array(totals[part])], ["slot", "n"])

    found = rows.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[found["slot"].to_numpy()] = found["n"].to_numpy()
    return out
