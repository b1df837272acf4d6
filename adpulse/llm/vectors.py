"""Near-duplicate embeddings by random-hyperplane hashing.

The signs of a vector's products with random directions are its signature;
vectors at a small angle share most signs.  Several tables of signatures bring
close vectors into a common bucket, where cosines are computed exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import component_ids
from adpulse.session import cut_lineage

#: Rows compared with each other at once; larger buckets are cut into blocks
#: that are compared pair by pair.
BLOCK = 1024


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def hash_plan(rows: int, threshold: float, miss: float = 0.001) -> tuple[int, int]:
    """Signs per table and number of tables: buckets of about 256 rows, and a
    chance of at most ``miss`` that a pair at the threshold never meets."""
    signs = min(24, max(4, round(math.log2(max(rows, 1) / 256))))
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, math.ceil(math.log(miss) / math.log(1 - together))


def _compare(table: pa.Table, threshold: float) -> pa.Table:
    """Links among one block, or between two: per vector the weight it links
    to, and the smallest vector it reaches here.

    A pair that shares buckets of several tables is counted in the first.
    """
    order = np.argsort(table["node"].to_numpy(), kind="stable")
    table = table.take(pa.array(order))
    node, weight, side = (table[c].to_numpy() for c in ("node", "weight", "side"))
    number, signs = table["number"][0].as_py(), _matrix(table["signs"]).astype(np.int64)
    unit = _matrix(table["vector"])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    lone = bool((side == side[0]).all())
    links, reach = np.zeros(len(node), np.int64), np.arange(len(node))
    a, b = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
    if not lone:
        a, b = a[side[a] != side[b]], b[side[a] != side[b]]
    for at in range(0, len(a), 1 << 16):
        x, y = a[at:at + (1 << 16)], b[at:at + (1 << 16)]
        first = (signs[x] == signs[y]).argmax(axis=1) == number
        np.add.at(links, x[first], weight[y[first]])
        np.add.at(links, y[first], weight[x[first]])
    while True:
        before = reach.copy()
        np.minimum.at(reach, a, reach[b])
        np.minimum.at(reach, b, reach[a])
        reach = reach[reach]
        if (before == reach).all():
            break
    held = (links > 0) | (reach != np.arange(len(node)))
    return pa.table({"node": node[held], "links": links[held], "reach": node[reach[held]]})


def link_vectors(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 threshold: float = 0.93, seed: int = 3) -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every row.

    Vectors of equal label link when their cosine, in double precision, is at
    least ``threshold``.  ``n_links`` counts the other vectors linked
    directly, ``component_id`` is the smallest key that links reach, and its
    vector is the one kept.  Null labels, and vectors that are null, empty,
    zero or hold a null or non-finite number, link with nothing; nor do
    vectors of different length.  Equal vectors are compared once.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"),
                          F.col(embedding).cast("array<double>").alias("vector"))
    fit = (F.col("label").isNotNull() & F.col("vector").isNotNull() & F.col("id").isNotNull()
           & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
           & F.exists("vector", lambda x: x != 0))
    alike = ["label", "vector"]
    distinct = cut_lineage(rows.where(fit).groupBy(*alike).agg(F.min("id").alias("node"), F.count("*").alias("weight")))
    largest = distinct.groupBy("label").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    signs, tables = hash_plan(largest, threshold)

    @F.arrow_udf("array<long>")
    def sign(column: pa.Array) -> pa.Array:
        out: list = [None] * len(column)
        sizes = np.asarray(column.value_lengths())
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            planes = np.random.default_rng([seed, int(size)]).standard_normal((int(size), tables * signs))
            up = (_matrix(column.take(pa.array(at))) @ planes > 0).reshape(len(at), tables, signs)
            for i, own in zip(at, up @ (1 << np.arange(signs))):
                out[i] = own
        return pa.array(out, pa.list_(pa.int64()))

    signed = distinct.withColumn("signs", sign("vector"))
    bucket = ["label", "length", "number", "sign"]
    spread = signed.select("node", "weight", "vector", "label", F.size("vector").alias("length"), "signs",
                           F.posexplode("signs").alias("number", "sign"))
    crowd = (signed.select("label", F.size("vector").alias("length"), F.posexplode("signs").alias("number", "sign"))
             .groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
             .withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")))
    own = F.pmod(F.xxhash64("node", "number"), F.col("blocks")).cast("int")
    # Block i meets every block j: rows go to the pairs (i, j) and (j, i).
    placed = (spread.join(crowd, bucket).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other"),
                            "side": F.col("own")}))
    found = cut_lineage(
        placed.groupBy(*bucket, "low", "high")
        .applyInArrow(lambda table: _compare(table.select(["node", "weight", "side", "number", "signs", "vector"]), threshold),
                      "node long, links long, reach long"))
    direct = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = component_ids(found, "node", "reach")
    classes = (distinct.join(direct, "node", "left").join(parts, "node", "left")
               .select(*alike, F.col("weight") - 1 + F.coalesce("links", F.lit(0)), F.coalesce("component", "node"))
               .toDF(*alike, "n_links", "component_id"))
    out = (rows.withColumn("fit", F.coalesce(fit, F.lit(False)))
           .join(classes.withColumn("fit", F.lit(True)), ["fit", *alike], "left"))
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
