"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    links: columns a and b (long); direction, repeats and self-links don't
    matter. Returns node, root for nodes with a link to another node. An empty
    table gives an empty result.

    Alternates two star steps until nothing changes. Each hangs neighbours on
    the smallest node they share, so the number of steps grows with the
    logarithm of the longest chain. A node's minimum is aggregated before the
    shuffle and joined back, so a node holding a third of all links isn't
    gathered in one task.
    """
    edges = scratch.save(_distinct(links.select("a", "b")), f"{name}-0")
    seen, step = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both, both.where("b > a"))
        smaller = _hang(larger, larger).unionByName(_minimum(larger).select("a", F.col("low").alias("b")))
        step += 1
        following = scratch.save(_distinct(smaller), f"{name}-{step}")
        state = following.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        scratch.drop(f"{name}-{step - 1}")
        edges = following
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def _distinct(edges: DataFrame) -> DataFrame:
    """Links without self-links, the larger node first."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _minimum(edges: DataFrame) -> DataFrame:
    """The smallest node among each node and its neighbours."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _hang(edges: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the neighbours in `moved` to the minimum of the node they hang on."""
    return moved.join(_minimum(edges), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
