"""Connected components of a graph of longs, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every node of ``edges(a, b)``.

    Alternates large-star and small-star contraction (Kiveris et al., 2014): each round links
    neighbours to the smallest node seen so far, until every component is a star. The number of
    edges never grows. Each round is written to the shared folder, so lineage stays short. Nodes
    without an edge, or only linked to themselves, are not returned.
    """

    def stars(pairs: DataFrame, kept: str) -> DataFrame:
        # u's neighbours of the kept kind are linked to the smallest of u and all its neighbours.
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        linked = pairs.join(least, "u").where(kept).select(F.col("v").alias("u"), F.col("m").alias("v"))
        own = least.select("u", F.col("m").alias("v"))
        return linked.union(own).where("u != v").distinct()

    both = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    state, seen = materialize(both.distinct(), "components"), None
    while True:
        print_now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38)"))).first()
        if print_now == seen:
            return state.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                state.select("v", "v").distinct()
            )
        seen = print_now
        around = state.union(state.select(F.col("v"), F.col("u")))
        larger = stars(around, "v > u")
        downward = larger.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        state = materialize(stars(downward, "v < u"), "components")
