"""Graph algorithms as iterated DataFrame joins and aggregates.

Neither algorithm materialises the pairs of members of a group: PageRank on a co-occurrence
graph works from blocks of groups with their members, and connected components link each
group's members to the group's smallest member (a star) instead of to each other. Both iterate
on tables with one row per node, and write each round to a table under the checkpoint
folder, which keeps the plan, the lineage and the size estimates short.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.store import materialize

# Memberships in a block of groups. Larger blocks share more nodes between their groups, and take more memory.
BLOCK_MEMBERSHIPS = 500_000


def _packed(members: pd.DataFrame) -> pd.DataFrame:
    """A block's groups as one row: its nodes, the size of each group, and the members' places among the nodes."""
    group, _ = pd.factorize(members["g"])
    shared = np.bincount(group)[group] > 1
    if not shared.any():
        return pd.DataFrame({"block": [], "nodes": [], "sizes": [], "places": []})
    order = np.argsort(group[shared], kind="stable")
    nodes, places = np.unique(members["id"].to_numpy()[shared][order], return_inverse=True)
    sizes = np.bincount(group[shared])
    return pd.DataFrame(
        {"block": members["block"].iloc[:1], "nodes": [nodes], "sizes": [sizes[sizes > 0]], "places": [places]}
    )


def _received(block: pd.DataFrame, sent: pd.DataFrame) -> pd.DataFrame:
    """What each node of a block gets from the other members of its groups there."""
    nodes, sizes, places = (block[name].iloc[0] for name in ("nodes", "sizes", "places"))
    x = np.zeros(len(nodes))
    x[np.searchsorted(nodes, sent["id"])] = sent["x"]
    group = np.repeat(np.arange(len(sizes)), sizes)
    others = np.bincount(group, x[places])[group] - x[places]
    return pd.DataFrame({"id": nodes, "received": np.bincount(places, others, len(nodes))})


def group_blocks(incidence: DataFrame, nodes: DataFrame, block_memberships: int = BLOCK_MEMBERSHIPS) -> DataFrame:
    """The groups of distinct ``g, v`` pairs with two members or more, in blocks of one row each.

    ``nodes`` gives every ``v`` its number ``id``.
    """
    blocks = -(-incidence.count() // block_memberships)
    numbered = incidence.join(nodes, "v").select("g", "id", F.pmod(F.xxhash64("g"), F.lit(max(blocks, 1))).alias("block"))
    return numbered.groupBy("block").applyInPandas(
        _packed, "block bigint, nodes array<bigint>, sizes array<int>, places array<int>"
    )


def received_from_groups(blocks: DataFrame, sent: DataFrame) -> DataFrame:
    """Per node: the sum, over its groups, of what the other members send. ``sent`` has ``id, x, blocks``.

    A block gets the value of each of its nodes once, and returns one sum for each.
    """
    sent = sent.select("id", "x", F.explode("blocks").alias("block"))
    received = blocks.groupBy("block").cogroup(sent.groupBy("block")).applyInPandas(_received, "id bigint, received double")
    return received.groupBy("id").agg(F.sum("received").alias("received"))


def cooccurrence_pagerank(
    incidence: DataFrame, group: str, node: str, rounds: int = 30, damping: float = 0.85
) -> DataFrame:
    """PageRank on the graph where two nodes are joined by the number of groups holding both.

    With x(a) = r(a) / W(a) and X(s) = sum of x over the nodes of group s, the rank flowing into
    node b is the sum over groups s holding b of (X(s) - x(b)). The groups are cut into blocks, and a
    round moves one value per node and block to the blocks and one back, however many groups of the
    block hold the node. Nodes with no edge (seen only in groups of one node) all start equal and stay
    equal, so their total rank is tracked on the driver in closed form. Returns ``node, rank``; ranks sum to 1.
    """
    inc = materialize(incidence.select(F.col(group).alias("g"), F.col(node).alias("v")).dropna().distinct(), "memberships")
    names = materialize(inc.select("v").distinct().withColumn("id", F.monotonically_increasing_id()), "nodes")
    blocks = materialize(group_blocks(inc, names), "blocks")
    places = blocks.select(F.explode("nodes").alias("id"), "block").groupBy("id").agg(F.collect_list("block").alias("blocks"))
    # With a value of one from every node, a node gets the number of its links.
    weights = received_from_groups(blocks, places.withColumn("x", F.lit(1.0))).withColumnRenamed("received", "weight")
    nodes = names.select("id").join(places, "id", "left").join(weights, "id", "left")
    nodes = materialize(nodes.select("id", "blocks", F.coalesce("weight", F.lit(0.0)).alias("weight")), "links")
    counts = nodes.agg(F.count("*").alias("n"), F.count_if(F.col("weight") == 0).alias("dangling")).first()
    n, dangling = counts["n"], counts["dangling"]
    if not n:
        return names.select(F.col("v").alias(node), F.lit(0.0).alias("rank")).limit(0)
    teleport = (1.0 - damping) / n
    ranks = nodes.withColumn("r", F.lit(1.0 / n))
    dangling_rank = 1.0 / n
    for _ in range(rounds):
        dangling_mass = dangling * dangling_rank
        sent = ranks.where(F.col("weight") > 0).select("id", "blocks", (F.col("r") / F.col("weight")).alias("x"))
        step = ranks.join(received_from_groups(blocks, sent), "id", "left")
        received = F.coalesce(F.col("received"), F.lit(0.0))
        new_r = F.lit(teleport) + F.lit(damping) * (received + F.lit(dangling_mass / n))
        dangling_rank = teleport + damping * dangling_mass / n
        ranks = materialize(step.select("id", "blocks", "weight", new_r.alias("r")), "pagerank")
    return names.join(ranks, "id").select(F.col("v").alias(node), F.col("r").alias("rank"))


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    Two nodes are linked when they share a group in ``memberships`` (``node, group``). Each
    group links its members to its smallest member; labels then shrink by taking the smallest
    label among neighbours followed by a pointer jump (a node adopts its label's label), until
    no label changes. Returns ``node, component``.
    """
    members = memberships.select(F.col(node).alias("u"), F.col(group).alias("k")).distinct()
    hub = members.groupBy("k").agg(F.min("u").alias("h"))
    star = members.join(hub, "k").where(F.col("u") != F.col("h")).select("u", F.col("h").alias("v"))
    edges = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint()
    labels = nodes.select(F.col(node).alias("u")).distinct().withColumn("c", F.col("u")).checkpoint()
    while True:
        neighbour = edges.join(labels.select(F.col("u").alias("v"), F.col("c").alias("nc")), "v").groupBy("u").agg(
            F.min("nc").alias("nc")
        )
        prop = labels.join(neighbour, "u", "left").select("u", "c", F.least("c", F.coalesce("nc", "c")).alias("p"))
        target = prop.select(F.col("u").alias("p"), F.col("p").alias("pp"))
        jumped = prop.join(target, "p", "left").select("u", F.col("c").alias("old"), F.least("p", F.coalesce("pp", "p")).alias("c"))
        jumped = materialize(jumped, "components")
        labels = jumped.select("u", "c")
        if jumped.where(F.col("c") != F.col("old")).isEmpty():
            break
    return labels.select(F.col("u").alias(node), F.col("c").alias("component"))
