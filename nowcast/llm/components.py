"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nowcast.session import reliable_checkpoint

#: A node with more than this part of all links is hot; there are at most twice as many such nodes.
HOT_PARTS = 1000


def _with_lowest(links: DataFrame, lowest: DataFrame, total: int) -> DataFrame:
    """Add ``least`` of each link's ``node``.

    Links of hot nodes stay where they are and get it from a broadcast table of at most
    ``2 * HOT_PARTS`` rows, so no task has to hold all links of such a node; the others are shuffled.
    """
    is_hot = F.col("n") > total / HOT_PARTS
    hot, rest = (lowest.where(part).select("node", "least") for part in (is_hot, ~is_hot))
    looked_up = links.join(F.broadcast(hot), "node", "left")
    return looked_up.where("least IS NOT NULL").unionByName(looked_up.where("least IS NULL").drop("least").join(rest, "node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (two columns of node ids).

    Returns ``node`` and ``component`` for every node that is linked and not itself the
    smallest of its component. Each round links larger neighbours, then smaller ones, to the
    smallest neighbour; rounds grow with the logarithm of the longest chain. A node's
    neighbours are only ever aggregated or joined, never gathered, and each round is written
    to the shared checkpoint folder, so lost executors cost one round at most.
    """
    left, right = (F.col(f"`{name}`") for name in edges.columns[:2])
    links = edges.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("low"))
    links = reliable_checkpoint(links.where("node != low").distinct())
    state = None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if size == state or not size[0]:
            return links.select("node", F.col("low").alias("component"))
        state = size
        both = links.union(links.select("low", "node"))
        lowest = both.groupBy("node").agg(F.min("low").alias("least"), F.count("*").alias("n"))
        links = (
            _with_lowest(both.where("low > node"), lowest, size[0])
            .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
        )
        lowest = links.groupBy("node").agg(F.min("low").alias("least"), F.count("*").alias("n"))
        links = (
            _with_lowest(links, lowest, size[0]).where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
            .union(lowest.select("node", "least"))
            .distinct()
        )
        links = reliable_checkpoint(links)
