"""Connected components of a graph of any size, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.steps import Steps


def components(links: DataFrame, steps: Steps) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is its smallest node.

    Each round points all larger neighbours of a node at its smallest one, then all smaller
    ones, until nothing changes; paths shrink by halves, so rounds grow with the logarithm of
    the longest path. Links must not hold nulls. No links give no rows.
    """
    links = steps.keep("links-0", links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    mark, turn = _mark(links), 0
    while True:
        turn += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = steps.keep(f"large-{turn}", both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = steps.keep(f"links-{turn}a", large)
        least = steps.keep(f"small-{turn}", large.groupBy("a").agg(F.min("b").alias("least")))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
        links = steps.keep(f"links-{turn}", small.select("l.*").where("a <> b").distinct())
        if mark == (mark := _mark(links)):
            ends = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return ends.unionByName(ends.select(F.col("component").alias("node"), "component").distinct())


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
