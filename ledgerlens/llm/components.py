"""Connected components of a link table, without gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.scratch import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return (
        links.join(least, "a")
        .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        .select("link.*")
        .filter("a <> b")
    )


def smallest_reachable(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """For links (``a``, ``b``) of integer nodes: each node that can reach a smaller one, with the smallest (``node``, ``root``).

    Alternates the two star steps until every node hangs directly on its component's
    smallest node. Each round is a written table, as wide as the links; no links, no rows.
    """
    current = scratch.save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct(), f"{name}-0")
    step = 0
    while True:
        parents = current.select(F.col("b").alias("a")).distinct()
        tangled = current.groupBy("a").count().filter("count > 1").select("a").unionByName(current.join(parents, "a", "left_semi").select("a"))
        if tangled.isEmpty():
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
        step += 1
        following = scratch.save(_small_star(_large_star(current).distinct()).distinct(), f"{name}-{step}")
        scratch.release(f"{name}-{step - 1}")
        current = following
