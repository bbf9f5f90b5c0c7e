"""Connected components of an edge list that may not fit in one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolap.session import stored


def _to_smallest(edges: DataFrame, small: bool) -> DataFrame:
    """Each node links its neighbours to the smallest among them and itself.

    With ``small`` a node only moves neighbours below it (and itself), otherwise only
    those above it.  Minima are combined before the shuffle, so a node with millions of
    neighbours is no larger a task than any other.
    """
    if not small:
        edges = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    moved = edges.join(least, "u")
    if small:
        links = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.select("u", F.col("m").alias("v")))
    else:
        links = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return links.where(F.col("u") > F.col("v")).distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether each node has one link down or is only linked to, never both."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("_down"), F.lit(0).alias("_up")).unionByName(
        links.select(F.col("v").alias("node"), F.lit(0).alias("_down"), F.lit(1).alias("_up")))
    between = ends.groupBy("node").agg(F.sum("_down").alias("_down"), F.max("_up").alias("_up")).where(
        "_down > 1 or (_down = 1 and _up = 1)")
    return between.agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` that is not its component's smallest.

    ``edges`` has two columns of one orderable type; direction, loops and repeats do not
    matter.  Alternates the two steps above until the edges are stars around the smallest
    node of each component; edges that come as such stars take no step at all.  The number
    of rounds grows with the logarithm of the longest path.  The driver reads one number a
    round.
    """
    a, b = edges.columns
    links = stored(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    while not _are_stars(links):
        links = stored(_to_smallest(_to_smallest(links, small=False), small=True), "edges")
    return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
