"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activitylake.session import checkpoint_root


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """The smallest node of the component of every node that has an edge: ``node``, ``root``.

    Alternating star operations: every node hands its larger neighbours to its
    smallest one, then does the same with its smaller neighbours, until all
    that is left is a star around each component's smallest node. The number
    of rounds grows with the logarithm of the component's size. Each round is
    a checkpoint in the shared folder, so losing an executor costs one round.
    Loops and repeated edges are harmless, null ends are passed over.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(source), F.col(target)
    stars = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct().checkpoint()
    seen = None
    while (state := _state(stars)) != seen:
        seen = state
        both = stars.union(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = least.select("node", F.col("least").alias("root")).union(small).distinct().checkpoint()
    return stars


def _state(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
