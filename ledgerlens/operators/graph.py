"""Connected components of a large, sparse graph with DataFrame joins.

Edges are rewired by alternating star operations: the large star links every
greater neighbour of a node to the least node in reach, and the small star does
the same for the lesser neighbours. Each pair of operations shortens every chain,
so the number of rounds grows with the logarithm of the longest chain and the
loop runs until nothing changes. Edges never grow in number, a node's neighbours
are never gathered in one place, and every round is checkpointed, so a lost
executor repeats one round at most. Only a row count and a checksum reach Spark's
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed


def star_edges(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Edges linking every node of a group to the group's least node.

    A group with k members gives k - 1 edges, never the k * k pairs: the
    least node per group is a partial aggregate, so even a group holding a
    third of all rows is combined on every task before the shuffle.
    """
    pairs = memberships.select(group, node).where(
        F.col(group).isNotNull() & F.col(node).isNotNull()).distinct()
    least = pairs.groupBy(group).agg(F.min(node).alias("_hub"))
    return (pairs.join(least, group)
                 .where(F.col(node) != F.col("_hub"))
                 .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
                 .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the least node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("_least"))
    return (both.where(F.col("dst") > F.col("src")).join(least, "src")
                .select(F.col("dst").alias("src"), F.least("src", "_least").alias("dst"))
                .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lesser neighbours to the least of them."""
    least = edges.groupBy("src").agg(F.min("dst").alias("_least"))
    moved = (edges.join(least, "src").where(F.col("dst") != F.col("_least"))
                  .select(F.col("dst").alias("src"), F.col("_least").alias("dst")))
    return moved.unionByName(least.select("src", F.col("_least").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an undirected edge list (src, dst).

    The component id is the least node of the component. Edges with a NULL end
    are ignored; a node linked only to itself forms its own component.
    """
    pairs = checkpointed(edges.where("src IS NOT NULL AND dst IS NOT NULL")
                              .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                              .distinct())
    alone = pairs.where("src = dst").select(F.col("src").alias("node"), F.col("src").alias("component"))
    stars = pairs.where("src <> dst")
    before = None
    while True:
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen == before or seen[0] == 0:
            break
        before, stars = seen, checkpointed(_small_star(_large_star(stars)))
    linked = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    hubs = stars.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return linked.unionByName(hubs).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))


def linked_groups(memberships: DataFrame, node: str, group: str) -> DataFrame:
    """Nodes linked through shared groups, with their component id and size.

    Only components of two or more nodes are returned.
    """
    comps = connected_components(star_edges(memberships, node, group))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component")
                 .select(F.col("node").alias(node), F.col("component").alias("group_id"),
                         "group_size"))
