"""Connected components of a stored table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: nodes hang their neighbours on the smallest node they know.

    The large star moves the larger neighbours of each node, the small star
    the smaller ones and the node itself.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("node"), F.least("a", "least").alias("least"))
    moved = both.where("b > a") if larger else both
    out = moved.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("x"), F.col("least").alias("y"))
    if not larger:
        out = out.union(least.select("node", "least"))
    return out.where("x <> y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Large-star and small-star steps alternate until the links are stars; the
    number of rounds grows with the logarithm of the longest chain.  Every
    round is written below ``folder``, so lost executors cost one round at most.
    """
    spark = links.sparkSession
    current = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        path = f"{folder}/round-{turn}"
        current.write.parquet(path)
        current = spark.read.parquet(path)
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before, turn = state, turn + 1
        current = _stars(_stars(current, True), False)
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
