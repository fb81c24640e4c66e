"""Connected components of an undirected graph given as an edge DataFrame.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connecting Graphs in MapReduce and Beyond" (SoCC 2014). Every round is two
partial aggregates (minimum neighbour per node) and joins; the number of rounds
grows with the logarithm of the component size, not its diameter, so long
chains do not need long loops. Each round's edges are written to the shared
checkpoint folder, which cuts lineage and lets a lost executor recompute only
the current round. The Spark driver only sees a count and a checksum per round.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokewise.session import written


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to the least node around it."""
    mins = _both_ways(edges).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    # Edges are stored as (larger, smaller), so a node's larger neighbours are the u of its rows.
    return edges.select(F.col("v").alias("u"), F.col("u").alias("w")).join(mins, "u").select(F.col("w").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of these."""
    mins = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(mins, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.unionByName(mins.select("u", F.col("m").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as written, and their count and checksum, taken while writing."""
    seen = Observation()
    checksum = F.bit_xor(F.xxhash64("u", "v"))
    kept = written(edges.observe(seen, F.count(F.lit(1)).alias("n"), checksum.alias("checksum")), "component-edges")
    return kept, (seen.get["n"], seen.get["checksum"])


def connected_components(edges: DataFrame, src: str, dst: str, max_rounds: int = 64) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; ``component`` is the least node reachable.

    Self-loops are allowed and make a node part of the graph on their own.
    """
    given = written(edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")).distinct(), "component-links")
    current, state = _state(given.where("u != v"))
    for _ in range(max_rounds):
        current, after = _state(_small_star(_large_star(current)))
        if after == state:
            break
        state = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # After convergence every non-root node u points at its root v.
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    labels = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
