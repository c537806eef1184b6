"""Connected components of a graph held as a table of links.

Two steps alternate until nothing changes: every node hands its larger
neighbours to its smallest one, then its smaller neighbours likewise. Each
round about halves the remaining distances, so the rounds grow with the
logarithm of the longest chain. Links are checkpointed every round to keep the
lineage short; only a count and a checksum of them reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_bi.config import scratch_root


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of one type. Returns (node, label) for all nodes
    with a link, except those that are the smallest of their component. Links
    with a null end or from a node to itself are ignored.
    """
    scratch_root(links.sparkSession)
    one, other = links.columns
    stars = (
        links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("label"))
        .filter(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col("node") != F.col("label")))
        .distinct()
        .checkpoint()
    )
    before = None
    while (state := _state(stars)) != before:
        before = state
        stars = _lower_neighbours(_upper_neighbours(stars)).distinct().checkpoint()
    return stars


def _state(stars: DataFrame):
    return stars.agg(F.count("node"), F.bit_xor(F.xxhash64("node", "label"))).first()


def _upper_neighbours(stars: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = stars.union(stars.select("label", "node"))
    lowest = both.groupBy("node").agg(F.min("label").alias("lowest"))
    return (
        both.join(lowest, "node")
        .filter(F.col("label") > F.col("node"))
        .select(F.col("label").alias("node"), F.least("node", "lowest").alias("label"))
    )


def _lower_neighbours(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("label").alias("lowest"))
    moved = (
        links.join(lowest, "node")
        .filter(F.col("label") != F.col("lowest"))
        .select(F.col("label").alias("node"), F.col("lowest").alias("label"))
    )
    return moved.union(lowest)


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Label every left node with the smallest left node of its component.

    ``edges`` holds non-null (left, right) pairs of strings; the two sides may
    share values without being the same node. Returns (left, label).
    """
    # A leading 0 or 1 keeps the sides apart and sorts every left node first.
    links = edges.select(F.concat(F.lit("0"), left).alias("a"), F.concat(F.lit("1"), right).alias("b"))
    labels = connected_components(links).filter(F.col("node").startswith("0"))
    named = labels.select(F.substr("node", F.lit(2)).alias(left), F.substr("label", F.lit(2)).alias("linked_label"))
    return (
        edges.select(left)
        .distinct()
        .join(named, left, "left")
        .select(left, F.coalesce("linked_label", left).alias("label"))
    )
