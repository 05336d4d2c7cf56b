"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from starforge.session import materialize


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("high").alias("low"), F.col("low").alias("high")))


def _attach_to_smallest(neighbours: DataFrame, kept: str) -> DataFrame:
    """Link the chosen neighbours of each node (``low``) to the smallest of them and the node.

    The smallest neighbours are stored, so that the join can split a node with very
    many neighbours.  It could not above the aggregate itself.
    """
    smallest = materialize(neighbours.groupBy("low").agg(F.min("high").alias("smallest")), "smallest-neighbours")
    return (
        neighbours.join(smallest, "low")
        .withColumn("smallest", F.least("low", "smallest"))
        .where(kept)
        .select(F.col("smallest").alias("low"), "high")
        .where("low < high")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links (low, high)`` but the roots themselves.

    The root is the smallest node reachable.  Each round links every node's larger
    neighbours to its smallest neighbour, then does the same for the smaller ones.
    The links shrink to stars in a number of rounds that grows with the logarithm
    of the component size.  No component is ever gathered in one place.
    """
    links = materialize(
        links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
        .where("low < high")
        .distinct(),
        "links",
    )
    before = None
    while True:
        large = materialize(_attach_to_smallest(_both_ways(links), "high > low"), "larger-neighbours")
        # In the second half each node looks at its smaller neighbours only and joins them.
        smaller = large.select(F.col("high").alias("low"), F.col("low").alias("high"))
        small = _attach_to_smallest(smaller.unionByName(smaller.select("low", F.col("low").alias("high"))), "true")
        links = materialize(small, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
