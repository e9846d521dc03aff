"""Connected components of a link table, however large, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for every node of
    ``links(a, b)``.

    Each round first links the larger neighbours of every node to the smallest of its
    neighbourhood, then the smaller ones. Chains halve with every round, and no node's
    neighbours are gathered: their minimum is combined before it is shuffled, and joined
    back. The links are done when a round leaves them as they are."""
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("to").alias("component")).union(
                edges.select("to", "to").distinct()
            )
        before = state
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select(
            F.col("node").alias("of"), F.least("least", "node").alias("least")
        )
        large = both.join(least, F.col("node") == F.col("of")).where("to > node").select(
            F.col("to").alias("node"), F.col("least").alias("to")
        ).distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least")).withColumnRenamed("node", "of")
        small = large.join(least, F.col("node") == F.col("of")).select(
            F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to")
        )
        edges = stored(small.where("node != to").distinct())
