"""Transitive closure of parent links (category trees, lineage graphs).

Breadth-first expansion with joins: each round extends the pairs found last by
one edge and keeps only new pairs, so cycles terminate and no pair is found
twice. The number of rounds is the greatest depth, and each round's frontier is checkpointed to the
shared checkpoint folder so the plan does not grow with the rounds. The edge
list is stored once; adaptive execution picks the join from its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir


def closure(edges: DataFrame, child: str = "child", parent: str = "parent", max_depth: int | None = None) -> DataFrame:
    """All (node, ancestor, depth) pairs reachable by following parent links.

    ``edges`` has one row per link ``child -> parent`` (NULL parents are
    ignored; callers drop links to unknown nodes beforehand). Depth 1 is the
    parent; an ancestor on several paths comes once, with its least depth. No
    node is its own ancestor.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = (edges.select(F.col(child).alias("__c"), F.col(parent).alias("__p"))
             .filter(F.col("__c").isNotNull() & F.col("__p").isNotNull()).distinct())
    links = links.checkpoint()
    frontier = (links.filter(F.col("__c") != F.col("__p"))
                .select(F.col("__c").alias("node"), F.col("__p").alias("ancestor"), F.lit(1).alias("depth"))).checkpoint()
    found = frontier
    depth = 1
    while not frontier.isEmpty() and (max_depth is None or depth < max_depth):
        depth += 1
        step = (frontier.join(links, frontier["ancestor"] == links["__c"]).filter(F.col("node") != F.col("__p"))
                .select("node", F.col("__p").alias("ancestor"), F.lit(depth).alias("depth")).distinct())
        frontier = step.join(found, ["node", "ancestor"], "left_anti").select("node", "ancestor", "depth").checkpoint()
        found = found.unionByName(frontier)
    return found
