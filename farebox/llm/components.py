"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import ensure_checkpoint_dir


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among it and them.

    With larger_only, the larger neighbours; else the node and its smaller ones.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return both.join(least, "a").where("b > a AND b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    near = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return near.unionByName(least.select("a", F.col("least").alias("b")))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b: long) the smallest node it is connected to: node, component.

    Alternates two steps that turn each component into a star around its
    smallest node (Kiveris et al. 2014).  Each step aggregates before it
    shuffles and joins on the node, so Spark can split the node of a very
    large component.  Links with a NULL end and links of a node to itself
    are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        links = _to_smallest(_to_smallest(links, True).distinct(), False).distinct().checkpoint()
