"""Walking parent links to their root by pointer jumping.

Each node points at its parent and knows the distance to it; each round
replaces a node's pointer by its pointer's pointer and adds the distances, so
after k rounds a node has jumped 2**k links.  A chain of length n resolves in
about log2(n) rounds of one self-join each, instead of n rounds of a
level-by-level walk.  Nodes still not at a root after the round bound lie on
or lead into a cycle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def walk_to_root(edges: DataFrame, node: str, parent: str, checkpoint_every: int = 4) -> DataFrame:
    """For each node: depth to its root, the root, and whether the chain ends cleanly.

    A root is a node whose parent is NULL (a clean end) or names no node (a
    broken end).  Nodes on or leading into a cycle get NULL depth and root and
    ``chain_complete`` false.  ``edges`` has one row per node.
    """
    ids = edges.select(F.col(node).alias("_id")).distinct()
    nodes = (edges.select(F.col(node).alias("id"), F.col(parent).alias("parent"))
             .join(ids, F.col("parent") == F.col("_id"), "left")
             .select("id", "parent", F.col("_id").isNotNull().alias("_known")))
    # Roots point at themselves at distance 0.
    state = nodes.select(
        "id",
        F.when(F.col("_known"), F.col("parent")).otherwise(F.col("id")).alias("ptr"),
        F.when(F.col("_known"), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        (~F.col("_known")).alias("is_root"),
        (~F.col("_known") & F.col("parent").isNull()).alias("clean_end"),
    ).checkpoint()
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    roots = state.where("is_root").select(F.col("id").alias("_rid"),
                                          F.col("clean_end").alias("_clean"))
    for i in range(rounds):
        hop = state.select(F.col("id").alias("_hid"), F.col("ptr").alias("_hptr"),
                           F.col("dist").alias("_hdist"))
        state = (state.join(hop, state["ptr"] == hop["_hid"], "left")
                 .select("id",
                         F.when(F.col("is_root"), F.col("ptr")).otherwise(F.col("_hptr")).alias("ptr"),
                         F.when(F.col("is_root"), F.col("dist"))
                         .otherwise(F.col("dist") + F.col("_hdist")).alias("dist"),
                         "is_root", "clean_end"))
        if (i + 1) % checkpoint_every == 0:
            state = state.checkpoint()
    state = state.checkpoint()
    resolved = state.join(roots, state["ptr"] == roots["_rid"], "left")
    at_root = F.col("_rid").isNotNull()
    return resolved.select(
        F.col("id").alias(node),
        F.when(at_root, F.col("dist")).cast("int").alias("depth"),
        F.when(at_root, F.col("ptr")).alias("top_manager_id"),
        F.coalesce(F.when(at_root, F.col("_clean")), F.lit(False)).alias("chain_complete"))


def reachable(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """Each node with itself and every node above it, once each, as (node, above).

    Known distances double in every round, so a chain of length n takes about
    log2(n) rounds. Cycles end because repeated pairs are dropped.
    """
    ids = edges.select(F.col(node).alias("node")).distinct()
    links = (edges.select(F.col(node).alias("node"), F.col(parent).alias("above"))
             .join(ids.withColumnRenamed("node", "above"), "above", "left_semi").select("node", "above"))
    pairs = ids.select("node", F.col("node").alias("above")).unionByName(links).distinct().checkpoint()
    size = 0
    while (n := pairs.count()) > size:
        size = n
        further = pairs.select(F.col("node").alias("above"), F.col("above").alias("top"))
        pairs = pairs.join(further, "above").select("node", F.col("top").alias("above")).distinct().checkpoint()
    return pairs
