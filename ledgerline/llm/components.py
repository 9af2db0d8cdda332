"""Connected components of a link table, computed in Spark.

Alternates the large-star and small-star steps of Kiveris et al. ("Connected
Components in MapReduce and Beyond"): each step links nodes to the smallest node
they see, so paths shorten until every component is a star around its smallest
node.  Only links travel; each round is stored, so lost executors never restart
the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node that has a link.

    ``links`` has the columns ``a`` and ``b``; repeated links, links in either
    direction and links of a node to itself are fine, null ends are ignored.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    state = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(seen) == state:
            break
        state = tuple(seen)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("w")).select("u", F.least("u", "w").alias("w"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("w").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("w"))
    moved = edges.join(least, "u").where("v <> w").select(F.col("v").alias("u"), F.col("w").alias("v"))
    return moved.union(least.select("u", "w")).distinct()
