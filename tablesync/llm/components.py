"""Connected components of graphs whose links don't fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.staging import stage
from tablesync.workspace import new_run_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node connected to it) for every node of ``links``,
    whose two columns ``a`` and ``b`` hold linked nodes (long); links to itself and repeated ones
    do no harm, and links with a null are ignored.

    Links are turned towards the smallest neighbour again and again until every component is a
    star. A round only takes minimums by node and joins them back, so a node with very many links
    is combined before the shuffle, and Spark splits it in the join.
    """
    folder = new_run_dir(links.sparkSession, "components")
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    down, before, n = stage(down, f"{folder}/0"), None, 0
    while (now := down.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()) != before:
        before, n = now, n + 1
        down = stage(_to_smallest(_to_smallest(down, larger=True), larger=False), f"{folder}/{n}")
    stars = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(down.select("b", "b").distinct())


def _to_smallest(down: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its smaller) neighbours to its smallest neighbour or itself."""
    ends = down.select(F.col("b" if larger else "a").alias("node"), F.col("a" if larger else "b").alias("other"))
    if larger:
        smallest = down.select(F.col("a").alias("node"), "b").union(down.select("b", "b")).groupBy("node").agg(F.min("b").alias("least"))
        linked = ends.join(smallest, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        smallest = down.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        joined = ends.join(smallest, "node")
        linked = joined.select(F.col("other").alias("a"), F.col("least").alias("b")).union(smallest.select("node", "least"))
    return linked.where("a > b").distinct()
