"""Connected components of a graph of links, by repeated contraction.

In every round each node points at the neighbour (or itself) with the least
random priority, and the links are rewritten to the nodes pointed at.  Random
priorities remove a constant share of the nodes per round, also on long
chains.  A node with very many links costs no more than its links: the choice
is a minimum that Spark combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsnap.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """Columns (node, root) for every node of ``links`` (a, b: bigint): two
    nodes have the same root when a path of links joins them.  Links of a node
    to itself and repeated links do no harm; no links give no rows."""
    pairs = stored(_both_ways(links), "links")
    rounds: list[DataFrame] = []
    while not pairs.isEmpty():
        chosen = stored(_nearest_to_zero(pairs, len(rounds)), "components")
        moved = (pairs.join(chosen.toDF("a", "to_a"), "a").join(chosen.toDF("b", "to_b"), "b")
                 .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")))
        pairs = stored(_both_ways(moved), "links")
        rounds.append(chosen)
    roots = rounds.pop() if rounds else pairs.toDF("node", "root")
    while rounds:  # a node's root is that of the node it pointed at
        onward = roots.toDF("root", "next")
        roots = rounds.pop().join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return roots


def _both_ways(links: DataFrame) -> DataFrame:
    ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    return links.where("a != b").select(F.inline(ends)).distinct()


def _nearest_to_zero(pairs: DataFrame, seed: int) -> DataFrame:
    def ranked(c: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(seed), c).alias("priority"), c.alias("node"))

    least = pairs.groupBy("a").agg(F.min(ranked(F.col("b"))).alias("least"))
    return least.select(F.col("a").alias("node"),
                        F.least("least", ranked(F.col("a")))["node"].alias("root"))
