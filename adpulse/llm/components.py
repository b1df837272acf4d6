"""Connected components of a distributed graph.

Links between neighbours are replaced, round by round, by links to the
smallest node each end can see, until every node links straight to the
smallest of its component.  Each round is two joins with small aggregates, so
a node with very many links is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.session import cut_lineage


def _stars(links: DataFrame) -> DataFrame:
    """Link every node's neighbours, and itself, to its smallest neighbour."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    near = both.join(least, "a")
    return (near.select(F.col("b").alias("a"), F.col("root").alias("b"))
            .union(least.select("a", F.col("root").alias("b")))
            .where("a > b").distinct())


def component_ids(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``, the component being
    its smallest node.  Links to itself and repeated links change nothing."""
    links = cut_lineage(links.select(F.col(a).alias("a"), F.col(b).alias("b"))
                        .where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        # Done when no node has two parents and no parent has a parent.
        ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("parents"), F.lit(0).alias("children"))
                .union(links.select("b", F.lit(0), F.lit(1)))
                .groupBy("node").agg(F.sum("parents").alias("parents"), F.sum("children").alias("children")))
        if not ends.where("parents > 1 or parents = 1 and children > 0").count():
            break
        links = cut_lineage(_stars(links))
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))
