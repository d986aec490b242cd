"""Connected components of a graph too large for one machine.

Alternating star steps (Kiveris et al., 2014): each node passes its smallest
neighbour to its other neighbours until every component is a star around its
smallest node. Minima are aggregated before the shuffle, so a hub with very
many neighbours is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.columns import settle


def _star(edges: DataFrame) -> DataFrame:
    """One large-star step and one small-star step over edges ``high`` > ``low``."""
    both = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    large = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    least = large.groupBy("node").agg(F.min("other").alias("least"))
    small = large.join(least, "node").where("other != least").select("other", "least")
    return small.union(least).toDF("high", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every node of edges ``a``, ``b``."""
    known = F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    edges = edges.where(known).select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    edges, before = settle(edges, "components"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
        edges = settle(_star(edges), "components")
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("id", "component")
