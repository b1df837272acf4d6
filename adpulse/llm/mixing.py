"""Mix sources to target weights under a token budget.

Sources form a tree, such as domain, language, source.  A node's budget is
shared among its children by weight; what a child cannot supply goes to its
siblings first, and only what they cannot supply either to the parent's.
Each leaf then yields whole epochs of its documents and, for the rest of its
budget, the beginning of one more epoch in a seeded random order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.session import cut_lineage

#: The order of an epoch is a number of so many bits, searched so many at once.
ORDER_BITS, STEP_BITS = 36, 12


def share_budget(leaves: DataFrame, levels: Sequence[str], budget: float, weights: dict[tuple, float] | None = None,
                 smoothing: float = 0.7, max_epochs: float = 4) -> DataFrame:
    """Add ``quota``, the tokens each leaf may give, to ``leaves`` (the level
    columns and ``tokens``).

    ``weights`` maps a node, named by its path from the root, to its weight
    among its siblings; others weigh their tokens to the power ``smoothing``.
    No leaf gives more than ``max_epochs`` times its tokens, and all leaves
    together no more than ``budget``.
    """
    levels = list(levels)
    given = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens")).withColumn("most", F.col("tokens") * max_epochs)
        weight = F.pow("tokens", F.lit(smoothing))
        for node, value in (weights or {}).items():
            if len(node) == depth:
                named = F.lit(True)
                for column, name in zip(path, node):
                    named = named & F.col(column).eqNullSafe(F.lit(name))
                weight = F.when(named, F.lit(float(value))).otherwise(weight)
        nodes = nodes.withColumn("weight", weight)
        if given is None:
            nodes = nodes.withColumn("parent", F.lit(float(budget)))
        else:
            nodes = nodes.join(given, path[:-1])
        # Fill all children at one rate per weight.  Those that run dry first
        # come first; the rate of the rest is the highest any prefix leaves.
        siblings = Window.partitionBy(*(path[:-1] or [F.lit(0)]))
        dry_first = siblings.orderBy(F.col("most") / F.nullif(F.col("weight"), F.lit(0.0)), *path)
        before = F.coalesce(F.sum("most").over(dry_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(dry_first.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", (F.col("parent") - before) / F.nullif(rest, F.lit(0.0)))
        quota = F.least("most", F.col("weight") * F.coalesce(F.max("rate").over(siblings), F.lit(0.0)))
        given = nodes.select(*path, F.greatest(quota, F.lit(0.0)).alias("parent"))
    return leaves.join(given.withColumnRenamed("parent", "quota"), levels)


def _epoch_cuts(rows: DataFrame, levels: list[str]) -> DataFrame:
    """Per leaf the last place in its epoch's order that its budget reaches.

    Token totals of 4,096 ranges of the order find the range where the budget
    ends, then its parts, so no leaf is ever sorted.
    """
    open_rows = rows.where("part > 0").withColumn("cut", F.lit(0).cast("long"))
    cuts = None
    for shift in range(ORDER_BITS - STEP_BITS, -1, -STEP_BITS):
        place = F.shiftright("order", shift)
        if cuts is not None:
            open_rows = rows.join(cuts, levels).where(
                F.shiftright("order", shift + STEP_BITS) == F.col("cut")).drop("part").withColumnRenamed("left", "part")
        ranges = open_rows.groupBy(*levels, place.alias("place")).agg(F.sum("tokens").alias("held"), F.max("part").alias("part"))
        before = F.sum("held").over(Window.partitionBy(*levels).orderBy("place")) - F.col("held")
        cuts = (ranges.withColumn("before", before).where(F.col("before") < F.col("part"))
                .groupBy(*levels).agg(F.max_by(F.struct(F.col("place").alias("cut"), (F.col("part") - F.col("before")).alias("left")), "place").alias("at"))
                .select(*levels, "at.cut", "at.left"))
        cuts = cut_lineage(cuts)
    return cuts.select(*levels, "cut")


def mix_sources(docs: DataFrame, levels: Sequence[str], budget_share: float = 1.0, weights: dict[tuple, float] | None = None,
                smoothing: float = 0.7, max_epochs: float = 4, key: str = "doc_id", text: str = "text", seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, with ``epoch`` (from 1); a row
    taken several times is repeated.

    The budget is ``budget_share`` of all tokens, reckoned as a quarter of the
    characters.  ``levels`` are columns of ``docs``; null is a value like any
    other.  The document that reaches over the end of a budget is taken.
    Documents without text cost nothing and come along with every epoch.
    """
    names = [f"__level{i}" for i in range(len(levels))]
    rows = docs.withColumns({n: F.coalesce(F.col(c).cast("string"), F.lit("\0")) for n, c in zip(names, levels)})
    rows = rows.withColumn("__tokens", F.ceil(F.coalesce(F.length(F.col(text).cast("string")), F.lit(0)) / 4))
    named = {tuple("\0" if part is None else str(part) for part in node): w for node, w in (weights or {}).items()}
    leaves = cut_lineage(rows.groupBy(*names).agg(F.sum("__tokens").alias("tokens")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    quotas = share_budget(leaves, names, total * budget_share, named, smoothing, max_epochs)
    whole = F.coalesce(F.floor(F.col("quota") / F.nullif(F.col("tokens"), F.lit(0))), F.lit(1))
    plan = cut_lineage(quotas.select(*names, whole.alias("whole"), (F.col("quota") - whole * F.col("tokens")).alias("part")))
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("whole"), F.col(key)), 64 - ORDER_BITS)
    small = cut_lineage(rows.select(*names, key, F.col("__tokens").alias("tokens")).join(plan, names)
                        .select(*names, "part", "tokens", order.alias("order")))
    cuts = _epoch_cuts(small, names)
    plan = plan.join(cuts, names, "left").select(*names, F.col("whole"), F.coalesce("cut", F.lit(-1)).alias("cut"))
    taken = F.col("whole") + (order <= F.col("cut")).cast("int")
    kept = [c for c in docs.columns if c.lower() != "epoch"]
    return (rows.join(plan, names).withColumn("__taken", taken).where("__taken > 0")
            .select(*kept, F.explode(F.sequence(F.lit(1), F.col("__taken").cast("int"))).alias("epoch")))
