"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.llm.shared import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) from links ``a, b``.

    The smallest node of a component has no row, nor has a node without links.
    Every node repeatedly hands the smallest neighbour it knows to its other
    neighbours: first to the larger ones, then among the smaller ones. Links
    thus turn into stars around the smallest node of each component, in a
    number of rounds that grows with the logarithm of the longest chain.
    """
    stars = written(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near")).distinct(), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.col("near").cast("decimal(38,0)")), F.count_distinct("node")).first()
        if state == before and state[0] == state[2]:
            return stars.select("node", F.col("near").alias("component"))
        before = state
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        both, least = _with_smallest(both)
        stars = _handed_on(both.where("near > node"), least)
        stars, least = _with_smallest(written(stars, "large-stars"))
        own = least.select(F.col("of").alias("node"), F.col("least").alias("near"))
        stars = written(_handed_on(stars, least).unionByName(own).distinct(), "small-stars")


def _with_smallest(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links, and each node's smallest neighbour or the node itself."""
    least = links.groupBy("node").agg(F.min("near").alias("near")).select(F.col("node").alias("of"), F.least("node", "near").alias("least"))
    return links, written(least, "smallest")


def _handed_on(links: DataFrame, least: DataFrame) -> DataFrame:
    """Link the neighbours of each node to the smallest one."""
    joined = links.join(least, F.col("node") == F.col("of"))
    return joined.select(F.col("near").alias("node"), F.col("least").alias("near")).where("node <> near").distinct()
