"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tables import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its neighbours.

    The minimum is combined before the shuffle, so a hub costs one row per task.
    """
    return edges.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_to_smallest(both), both["a"] == F.col("node"))
            .where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _to_smallest(down)
    moved = down.join(low, down["a"] == low["node"]).select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("node", "low"))


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``edges`` has two columns of one ordered type, in either direction;
    repeats and self-links are harmless.  Returns ``node`` and ``label`` for
    each node with a link to another one, none for an empty table.  Rounds grow with
    the logarithm of the longest chain; each is a join on the node and is
    stored in the shared folder, and only a count and a checksum reach the
    driver.
    """
    left, right = edges.columns
    edges = stored(edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct())
    before = _mark(edges)
    while before[0]:
        edges = stored(_small_star(_large_star(edges)).where("a <> b").distinct())
        after = _mark(edges)
        if after == before:
            break
        before = after
    heads = edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(heads)
