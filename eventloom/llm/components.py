"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.common import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Components of the undirected links ``(a, b)``: one row ``(id, component)`` per linked id.

    ``component`` is the smallest id that can be reached.  Every round connects
    each id's larger neighbours, then its smaller ones, to the smallest id next
    to it; a chain of n links is flat after about log n rounds.  A null or
    self link is ignored.  Rounds are stored in ``folder``.
    """
    edges = stored(links.where(F.col("a") != F.col("b"))
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   folder, "links-0")
    seen, step = None, 0
    while True:
        state = edges.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state.n == 0 or state == seen:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        seen, step = state, step + 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.where("a != b").distinct(), folder, f"larger-{step}")
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
        edges = stored(smaller.where("a != b").distinct(), folder, f"links-{step}")
