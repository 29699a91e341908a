"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffwise.session import materialize

# Rounds over few links are written by few tasks: at least so many, and one more for so many links.
LEAST_TASKS = 8
TASK_LINKS = 50_000


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (``a``, ``b``): the smallest node it reaches.

    Each round first links the larger neighbours of every node to its smallest
    one, then does the same with the smaller neighbours, until every node hangs
    on the smallest of its component directly. Links are never gathered per
    node: a round is two aggregates and two joins on the link table, whose
    partial aggregation takes the load off nodes with many links.
    """
    links = materialize(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _summary(links)
    while True:
        tasks = LEAST_TASKS + before[0] // TASK_LINKS
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m")).select("n", F.least("n", "m").alias("m"))
        large = both.join(least, both.a == least.n).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.distinct().coalesce(tasks))
        least = large.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("m"))
        small = large.join(least, large.a == least.n)
        small = small.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        following = materialize(small.select("l.*").where("a != b").distinct().coalesce(tasks))
        after = _summary(following)
        links = following
        if before == after:
            break
        before = after
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select(F.col("b").alias("node"), "b").distinct())


def _summary(links: DataFrame) -> tuple:
    """Row count and a checksum that does not depend on row order."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
