"""Communities of a weighted undirected graph: groups of nodes with more weight inside than chance would put there.

The measure is modularity: the share of weight inside groups less the share expected if links were dealt at random by
the nodes' total weights. As in Blondel et al., "Fast unfolding of communities in large networks" (2008), nodes move to
the neighbouring group that raises it most, then whole groups do, until neither helps.

Each round scores every node's best move, then takes the nodes nearest to moving, at most ``PART`` in a task, and moves
these one after the other until none of them gains. Nodes that almost want to move are among them: they are what the
others' moves would set off next, so few rounds are needed even where most nodes are linked. Large graphs have many such
parts at once, which is kept if modularity rises; a single part always raises it. Rounds are joins and partial aggregates
over links; the Spark driver sees three sums per round.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from spokewise.operators.components import connected_components
from spokewise.session import written

#: Moves that gain less are not worth making.
LEAST_GAIN = 1e-10
#: So many nodes at most are moved one after the other in one task.
PART = 256
#: One such part for so many nodes of the graph.
NODES_A_PART = 1024


def _scored(links: DataFrame, nodes: DataFrame, total: float) -> tuple[DataFrame, float, int, int]:
    """What each node's best move gains, the modularity of the groups as they are, and how many nodes would move, of how many.

    The modularity leaves out weight inside the nodes themselves, which no move changes.
    """
    placed = nodes.join(nodes.groupBy("group").agg(F.sum("strength").alias("held")), "group")
    ties = links.join(placed.select(F.col("node").alias("other"), "group", "held"), "other")
    ties = ties.groupBy("node", "group").agg(F.sum("weight").alias("tied"), F.first("held").alias("held"))
    # What a group offers a node: weight shared with it, less what chance would give.
    offer = F.col("tied") / total - F.col("strength") * F.col("held") / (2 * total * total)
    own = F.col("group") == F.col("own")
    offers = ties.join(nodes.select("node", "strength", F.col("group").alias("own")), "node").groupBy("node", "strength", "own").agg(
        F.max(F.when(~own, offer)).alias("best"), F.max(F.when(own, offer)).alias("stay"), F.max(F.when(own, F.col("held"))).alias("held")
    )
    # A node that no group suits is better alone, which offers nothing.
    gain = F.greatest("best", F.lit(0.0)) - F.col("stay") - F.col("strength") * F.col("strength") / (2 * total * total)
    seen = Observation()
    sums = [F.sum(F.col("stay") / 2).alias("modularity"), F.count_if(F.col("gain") > LEAST_GAIN).alias("wanted"), F.count("*").alias("nodes")]
    moves = offers.select("node", "strength", F.col("own").alias("group"), "held", gain.alias("gain"), "stay")
    kept = written(moves.observe(seen, *sums), "community-moves")
    return kept, seen.get["modularity"] or 0.0, seen.get["wanted"] or 0, seen.get["nodes"] or 0


def _part_moved(ties: pd.DataFrame, total: float, turn: int) -> pd.DataFrame:
    """Move the nodes of one part one after the other, each to the group that suits it best, until none gains.

    ``ties`` holds the weight of each node's links: to each group, or to each ``other`` node if that is of this part too.
    """
    codes, groups = pd.factorize(ties["group"], sort=True)
    ties = ties.assign(code=codes)
    nodes = ties[ties["node"] == ties["other"]].sort_values(["gain", "node"], ascending=[False, True])
    names, strength, at = nodes["node"].to_numpy(), nodes["strength"].to_numpy(float), nodes["code"].to_numpy()
    # After the groups that exist there is room for a new one per node.
    held = np.zeros(len(groups) + len(names))
    held[codes] = ties["held"]
    ties["place"] = pd.Index(names).get_indexer(ties["other"])
    near = {}
    for name, own in ties.groupby("node"):
        inside = own["place"] >= 0
        near[name] = [own.loc[~inside, "code"].to_numpy(), own.loc[inside, "place"].to_numpy(), np.r_[own.loc[~inside, "weight"], own.loc[inside, "weight"]].astype(float)]
    moved = True
    while moved:
        moved = False
        for i, name in enumerate(names):
            fixed, inside, weight = near[name]
            around, which = np.unique(np.r_[fixed, at[inside]], return_inverse=True)
            by_chance = strength[i] / (2 * total * total)
            offer = np.bincount(which, weight) / total - by_chance * held[around]
            own = np.searchsorted(around, at[i])
            stay, offer[own] = offer[own] + by_chance * strength[i], -np.inf
            best = offer.argmax()
            # Half the least gain, so that rounding never keeps a node that was found to gain.
            if max(offer[best], 0) - stay > LEAST_GAIN / 2:
                target = around[best] if offer[best] > 0 else np.setdiff1d(np.arange(len(groups), len(held)), at)[0]
                held[at[i]] -= strength[i]
                held[target] += strength[i]
                at[i], moved = target, True
    # New groups are named like no other.
    labels = np.r_[np.asarray(groups, dtype=object), np.array([f"{turn}/{name}" for name in names], dtype=object)]
    return pd.DataFrame({"node": names, "target": labels[at]})


def _moved(links: DataFrame, moves: DataFrame, total: float, parts: int, turn: int) -> DataFrame:
    """The nodes after those nearest to moving were moved, in ``parts`` parts side by side."""
    part = F.pmod(F.xxhash64(F.lit(turn), "node"), F.lit(parts)).alias("part")
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("gain"), "node"))
    chosen = moves.select("node", "strength", "gain", part).withColumn("rank", rank).where(F.col("rank") <= PART).drop("rank")
    others = moves.join(chosen.select("node", F.col("part").alias("other_part")), "node", "left").select(F.col("node").alias("other"), "group", "held", "other_part")
    same = F.when(F.col("part") == F.col("other_part"), F.col("other"))
    ties = links.join(chosen, "node").join(others, "other").groupBy("part", "node", "strength", "gain", "group", "held", same.alias("other")).agg(F.sum("weight").alias("weight"))
    targets = ties.groupBy("part").applyInPandas(lambda rows: _part_moved(rows, total, turn), "node string, target string")
    return written(moves.join(targets, "node", "left").select("node", "strength", F.coalesce("target", "group").alias("group")), "community-nodes")


def _settle(links: DataFrame, nodes: DataFrame, total: float, turns: Iterator[int]) -> tuple[DataFrame, bool]:
    """Move nodes between groups until no single move raises modularity; also tells whether any node moved."""
    moves, modularity, wanted, size = _scored(links, nodes, total)
    moved = wanted > 0
    parts = most = max(1, size // NODES_A_PART)
    while wanted:
        tried = _scored(links, _moved(links, moves, total, parts, next(turns)), total)
        if parts == 1 or tried[1] > modularity + LEAST_GAIN:
            moves, modularity, wanted, _ = tried
            parts = min(most, 2 * parts)
        else:
            parts //= 2
    return moves.select("node", "strength", "group"), moved


def communities(edges: DataFrame, src: str, dst: str, weight: str) -> DataFrame:
    """``(node, community)`` for every node of ``edges``; ``community`` is the least node in it.

    Nodes are strings, and weights of repeated edges add up. Links inside a community connect all of it. Self-loops
    count for nothing but make a node part of the graph, alone if it has no other link.
    """
    pairs = edges.groupBy(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b")).agg(F.sum(weight).alias("weight"))
    pairs = written(pairs, "community-pairs")
    ways = F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))
    both = pairs.select(F.inline(ways), F.when(F.col("a") != F.col("b"), F.col("weight")).otherwise(0).alias("weight"))
    strengths = written(both.groupBy("node").agg(F.sum("weight").alias("strength")), "community-nodes")
    total = float(strengths.agg(F.sum("strength")).first()[0] or 0) / 2
    if not total:
        return strengths.select("node", F.col("node").alias("community"))
    # A link of no weight from each node to itself ties every node to its own group.
    loops = strengths.select("node", F.col("node").alias("other"), F.lit(0).alias("weight"))
    links = written(both.where("node != other").unionByName(loops), "community-links")
    nodes, turns = strengths.withColumn("group", F.concat(F.lit("0/"), "node")), count(1)
    while True:
        nodes, _ = _settle(links, nodes, total, turns)
        group = nodes.select("node", "group")
        placed = links.join(group, "node").join(group.toDF("other", "other_group"), "other")
        apart = F.when(F.col("group") != F.col("other_group"), F.col("weight")).otherwise(0)
        between = placed.groupBy(F.col("group").alias("node"), F.col("other_group").alias("other")).agg(F.sum(apart).alias("weight"))
        wholes = nodes.groupBy(F.col("group").alias("node")).agg(F.sum("strength").alias("strength")).withColumn("group", F.col("node"))
        wholes, merged = _settle(written(between, "community-links"), wholes, total, turns)
        if merged:
            nodes = nodes.withColumnRenamed("group", "whole").join(wholes.select(F.col("node").alias("whole"), "group"), "whole").select("node", "strength", "group")
            continue
        # Parts of a group without a link between them are better apart.
        inner = placed.where(F.col("group") == F.col("other_group"))
        parts = written(connected_components(inner, "node", "other"), "community-parts")
        if parts.select("component").distinct().count() == nodes.select("group").distinct().count():
            return parts.withColumnRenamed("component", "community")
        nodes = strengths.join(parts, "node").select("node", "strength", F.concat(F.lit("0/"), "component").alias("group"))
