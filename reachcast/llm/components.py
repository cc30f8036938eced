"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of ``links``.

    ``links`` has columns ``a`` and ``b``. Each pass ties every node's larger neighbours,
    then its smaller ones, to its smallest neighbour, until every component is a star
    around its smallest node. The links never outgrow their first number, and each pass is
    written to the shared folder.
    """
    edges = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = (both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"),
                                                             F.col("low").alias("b"))
                 .where("a <> b").distinct())
        lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
        tied = edges.join(lowest, "a")
        edges = materialize(tied.select("a", F.col("low").alias("b"))
                            .union(tied.where("b <> low").select("b", "low")).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
