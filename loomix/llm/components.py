"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomix.session import work_dir


def _towards_least(links: DataFrame, both: bool) -> DataFrame:
    """One half of a round: link the neighbours of each node (``both``: the larger ones, else the smaller) to its least neighbour."""
    ends = links.select("a", "b")
    around = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else ends
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = around.join(least, "a")
    if both:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b: long); the component is its smallest node.

    Alternates two steps, each a join and an aggregate: every node links its
    larger neighbours to its least neighbour, then its smaller ones.  The links
    become stars around the smallest nodes after a few rounds, and their number never
    grows.  Each round is checkpointed.  Links to oneself, repeated links and an empty
    table are fine; nodes with no other link aren't returned.
    """
    work_dir(links.sparkSession)
    now = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    state = None
    while True:
        now = _towards_least(_towards_least(now, both=True), both=False).checkpoint()
        seen = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            break
        state = seen
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
