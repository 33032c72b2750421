"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.tables import shared_dir


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and itself: the larger ones only, or the smaller ones and itself."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if larger else both.where("b < a")
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = near.join(least, "a").where("b > a" if larger else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = least.where("a <> m").select("a", F.col("m").alias("b"))
    return (linked if larger else linked.unionByName(own)).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in `edges` (a, b); the component is its smallest node.

    Alternates two steps that hang neighbours under the smallest node around, until every
    component is one star. The edges never leave the cluster; each round is checkpointed.
    """
    shared_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
