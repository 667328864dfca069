"""Mixing a corpus to target weights through a tree of its columns.

The levels (say domain, language, source) form a tree.  A token budget flows
from the root down: each node shares its budget among its children by weight.
A child that has too few tokens gets all it has, and what it lacks goes to its
siblings; only what all of them together cannot take is left to the node's own
siblings.  A leaf's tokens may be used up to ``most_epochs`` times.

Each leaf then takes whole epochs, and of the last one the documents at the
front of a seeded order until its budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a leaf's seeded order.  Token sums of the parts find the one in which a leaf's budget ends.
PARTS = 4096


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    """A node's weight among its siblings; those not named weigh 1."""
    chosen = F.lit(1.0)
    for name, weight in weights.items():
        chosen = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(chosen)
    return chosen


def leaf_budgets(
    supply: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], budget: Column
) -> DataFrame:
    """Share a budget among leaves.

    ``supply`` has one row for each leaf with ``capacity``, the tokens that it
    can give.  ``budget`` may be an aggregate over these rows.  Adds ``budget``.
    """
    nodes = supply.agg(budget.cast("double").alias("budget"))
    for depth, level in enumerate(levels, 1):
        above, path = levels[: depth - 1], levels[:depth]
        children = supply.groupBy(*path).agg(F.sum("capacity").cast("double").alias("capacity"))
        children = children.withColumn("weight", _weight(level, weights.get(level, {}))).where("weight > 0")
        # The root is one row.
        children = children.join(nodes, above) if above else children.join(F.broadcast(nodes))
        # Children run full in the order of capacity per weight, as long as a fair share of the rest exceeds it.
        siblings = Window.partitionBy(*above).orderBy(F.col("capacity") / F.col("weight"), level)
        full_before = F.coalesce(F.sum("capacity").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        weight_left = F.sum("weight").over(siblings.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("rate", (F.col("budget") - full_before) / weight_left)
        runs_full = F.col("capacity") <= F.col("rate") * F.col("weight")
        share = F.when(runs_full, F.col("capacity")).otherwise(
            F.first(F.when(~runs_full, F.col("rate")), ignorenulls=True).over(
                siblings.rowsBetween(Window.unboundedPreceding, 0)
            )
            * F.col("weight")
        )
        nodes = children.select(*path, F.least(share, F.col("capacity")).alias("budget"))
    return supply.join(nodes, levels)


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    tokens: Column,
    key: str = "doc_id",
    share: float = 1.0,
    most_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Choose documents so that their tokens follow the weights.

    ``levels`` names the tree's levels from the top with the expression of
    each; null values form a node named ''.  ``weights`` gives weights by level
    and node.  The budget is ``share`` of all tokens.  Returns the columns of
    ``docs`` with ``epoch`` (from 1, in place of a column of that name), one row for each use of a document.  A
    leaf takes documents until its budget is reached, so it exceeds it by less
    than one document.  Documents without tokens are left out.
    """
    names = [f"_level_{i}" for i in range(len(levels))]
    own = [name for name in docs.columns if name.lower() != "epoch"]
    rows = docs.select(
        F.struct(*[docs[c] for c in own]).alias("row"),
        *[F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, levels.values(), strict=True)],
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("place"),
    ).where("tokens > 0")
    rows = rows.withColumn("part", F.pmod(F.shiftrightunsigned("place", 40), F.lit(PARTS)))
    parts = rows.groupBy(*names, "part").agg(F.sum("tokens").alias("part_tokens"))
    supply = parts.groupBy(*names).agg(F.sum("part_tokens").alias("supply"))
    supply = supply.withColumn("capacity", F.col("supply") * most_epochs)
    by_level = {n: weights.get(level, {}) for n, level in zip(names, levels, strict=True)}
    budgets = leaf_budgets(supply, names, by_level, F.sum("supply") * share)
    epochs = F.floor(F.col("budget") / F.col("supply") + 1e-9)
    earlier = Window.partitionBy(*names).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    plan = parts.join(budgets, names).select(
        *names,
        "part",
        epochs.alias("epochs"),
        # Tokens of the last, partial epoch that this part still has to give.
        (F.col("budget") - epochs * F.col("supply") - F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0))).alias("rest"),
    )
    # A part is a small share of a leaf, so neither the join nor the window gathers a large leaf in one task.
    order = Window.partitionBy(*names, "part").orderBy("place", "tokens").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(plan, [*names, "part"])
        .withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
        .withColumn("uses", F.col("epochs") + F.when(F.col("before") < F.col("rest") - 1e-6, 1).otherwise(0))
        .where("uses > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("uses").cast("int"))).alias("epoch"))
        .select("row.*", "epoch")
    )
