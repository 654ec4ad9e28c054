"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import stage


def _stars(edges: DataFrame) -> DataFrame:
    """Tie every node's neighbours to the smallest node among them and itself."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    # Each node now points at smaller ones only; its smaller neighbours move to the smallest.
    lowest = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.union(lowest.select("a", "least")).where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest member of the component of every node that has an edge: (id, component).

    ``edges`` has two columns of node ids, without nulls. Stars are contracted until
    nothing changes, which takes about as many steps as the logarithm of the longest path.
    """
    edges = stage(edges.toDF("a", "b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, edges = now, stage(_stars(edges), "edges")
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())
