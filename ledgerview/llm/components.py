"""Connected components of a graph given as a table of links.

Alternates two steps until the links no longer change: every node passes its smallest
neighbour on to its larger neighbours, then to its smaller ones. Each component ends
as a star around its smallest node. Both steps are an aggregation (combined before
the shuffle) and an equi-join, so a node with very many links is never gathered in
one place, and every round is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerview.session import reliable_checkpoint


def _to_smallest(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link each node's neighbours (``b`` of ``a``) to the smallest of ``a`` and its neighbours."""
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    joined = links.join(smallest, "a")
    if smaller_only:
        own = smallest.select(F.col("a").alias("b"), "m")
        return joined.select("b", "m").unionByName(own)
    return joined.where(F.col("b") > F.col("a")).select("b", "m")


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two columns of one ordered type): root is the component's smallest node.

    Links of a node to itself and null ends are ignored. No links, no rows.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = reliable_checkpoint(links.where("a > b").distinct())
    state = None
    while state != (state := _state(links)):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, smaller_only=False).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_smallest(large, smaller_only=True).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        links = reliable_checkpoint(small)
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
