"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplylens.llm.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the links (``a``, ``b``).

    ``component`` is the smallest node that links lead to. Large-star and small-star steps replace
    each node's neighbours by the smallest one, which needs few rounds even for long chains.
    Without links the result is empty.
    """
    edges = checkpointed(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        edges = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = edges.distinct()
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        moved = edges.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = checkpointed(moved.unionByName(least.withColumnRenamed("least", "to")).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.withColumnRenamed("to", "component")
        before = now
