"""Connected components of a link table, without a graph on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from savant.llm.common import checkpointed


def _smallest(edges: DataFrame, node: str, other: str) -> DataFrame:
    return edges.groupBy(F.col(node).alias("_node")).agg(F.min(other).alias("_least"))


def connected_components(edges: DataFrame, max_rounds: int = 50) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``): root is the component's least node.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the least node it knows.  The number of rounds grows with
    the logarithm of the longest chain.  Minima are pre-aggregated and joined back, so a
    node with very many links never needs all of them in one task.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = checkpointed(edges.where("a != b").select(high.alias("a"), low.alias("b")).distinct())
    before = None
    for _ in range(max_rounds):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_smallest(both, "a", "b"), F.col("a") == F.col("_node"))
        edges = larger.select(F.col("b").alias("a"), F.least("a", "_least").alias("b")).distinct()
        smaller = edges.join(_smallest(edges, "a", "b"), F.col("a") == F.col("_node"))
        handed = smaller.where("b != _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        edges = checkpointed(handed.unionByName(smaller.select("a", F.col("_least").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
