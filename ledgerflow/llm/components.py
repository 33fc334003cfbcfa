"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has integer columns ``a`` and ``b``.  Returns each ``node``
    that is not the least of its component, with that ``least`` node.

    Alternates two steps until nothing changes: every node sends its greater
    neighbours, then its smaller ones, to the least node it knows.  That takes
    a number of rounds that grows with the logarithm of the graph.  Nodes
    with very many neighbours are only aggregated and joined, never gathered.
    What a join looks up is written before, so Spark knows its size: it is
    broadcast if small, and else the rows of a hub are split over tasks.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")).distinct(), "links")
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.union(links.select("least", "node")).toDF("node", "other")
        known = stored(both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least")), "least_nodes")
        larger = stored(both.where("other > node").join(known, "node").select(F.col("other").alias("node"), "least").distinct(), "links")
        least = stored(larger.groupBy("node").agg(F.min("least").alias("best")), "least_nodes")
        moved = larger.join(least, "node").where("least <> best").select(F.col("least").alias("node"), F.col("best").alias("least"))
        links = stored(moved.union(least).distinct(), "links")
    return links
