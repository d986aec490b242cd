"""Exact similarity join of sets in the metric space of the Jaccard distance.

Members meet in regions: whoever may be close shares one. Small regions are
joined directly. Large regions that share members form a cloud, and a cloud is
joined around pivots, some of its own members:

* every member's exact distance to the pivots is measured. Whoever lies within
  the radius of a pivot is linked to it, which settles most of a cloud of copies;
* members go to the cell of their nearest pivot (its Voronoi region). By the
  triangle inequality a close pair differs by at most one radius in its distance
  to every pivot, so a member is also copied to each cell within that window;
* cells are cut into blocks and joined block by block, and only members that no
  link connects yet are compared. Their parity sketches rule out nearly all
  pairs, and the exact distance decides the rest. A first round takes each
  member's closest candidate only, which connects most of a dense cloud; the
  second takes all candidates that are still unconnected.

No pair within the radius stays unconnected, and no group has to fit one task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.columns import settle
from tvpulse.llm.components import connected_components

SMALL = 32  #: members a region may have to be joined directly
PIVOTS = 8  #: pivots of a cloud
BLOCK = 2048  #: members of a block
BITS = 1024  #: size of a parity sketch

#: Takes pairs ``a``, ``b`` and returns them with their exact ``distance``.
Measure = Callable[[DataFrame], DataFrame]


def parity_sketch(members: np.ndarray) -> np.ndarray:
    """For each residue, whether an odd number of set members has it, as 16 longs.

    Two sketches differ in at most as many bits as the sets differ in members.
    """
    flags = np.bincount((members % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(flags.astype(np.uint8)).view(np.int64)


def most_differing(radius: float) -> float:
    """Share of the summed sizes of two sets by which sets within ``radius`` may differ."""
    return radius / (2 - radius)


def _pairs_of_small(members: DataFrame, radius: float) -> DataFrame:
    """Pairs within small regions whose sizes allow a link."""
    ranked = F.sort_array(F.collect_list(F.struct("size", "id")))  # at most SMALL members
    fits = lambda x, i, y, j: (j > i) & (y["id"] != x["id"]) & (x["size"] >= (1 - radius) * y["size"])
    pair = lambda x, y: F.struct(F.least(x["id"], y["id"]).alias("a"), F.greatest(x["id"], y["id"]).alias("b"))
    pairs = lambda all_: F.flatten(F.transform(all_, lambda x, i: F.transform(F.filter(all_, lambda y, j: fits(x, i, y, j)), lambda y: pair(x, y))))
    return members.groupBy("region").agg(ranked.alias("all")).select(F.inline(pairs(F.col("all")))).distinct()


def _not_ruled_out(pairs: DataFrame, sketches: DataFrame, radius: float) -> DataFrame:
    """Pairs whose parity sketches are close enough for a link."""
    differ = F.aggregate(F.zip_with("parity_a", "parity_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    return (
        pairs.join(sketches.select("id", "size", "parity").toDF("a", "size_a", "parity_a"), "a")
        .join(sketches.select("id", "size", "parity").toDF("b", "size_b", "parity_b"), "b")
        .where(differ <= most_differing(radius) * (F.col("size_a") + F.col("size_b")) + 1e-6)
        .select("a", "b")
        .distinct()
    )


def _block_pairs(radius: float, closest: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Joins one pair of blocks: unconnected members that sizes, pivots and sketches keep together."""

    def join(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["side"] != 1], group[group["side"] != 0]
        far = np.stack(right["near"].to_list())
        bits = np.stack(right["parity"].to_list()).view(np.uint64)
        ids, hubs, sizes = (right[c].to_numpy() for c in ("id", "hub", "size"))
        a, b = [], []
        for row in left.itertuples():
            at = np.flatnonzero((hubs != row.hub) & (np.minimum(sizes, row.size) >= (1 - radius) * np.maximum(sizes, row.size) - 1e-6))
            at = at[(np.abs(far[at] - np.asarray(row.near)) <= radius + 1e-9).all(axis=1)]
            differ = np.bitwise_count(bits[at] ^ np.asarray(row.parity).view(np.uint64)).sum(axis=1, dtype=np.int64)
            allowed = differ <= most_differing(radius) * (sizes[at] + row.size) + 1e-6
            at = at[allowed]
            if closest and len(at):
                at = at[[int(np.argmin(differ[allowed]))]]
            a.append(np.minimum(ids[at], row.id))
            b.append(np.maximum(ids[at], row.id))
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)}) if a else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return join


def _blocks(members: DataFrame) -> DataFrame:
    """Each member once for every pair of blocks of its cell that its own block is in."""
    count = F.greatest(F.ceil(F.col("held") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("id"), count).cast("int")
    sizes = members.groupBy("cell").agg(F.count("*").alias("held"))
    dealt = members.join(sizes, "cell").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    side: Column = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other"), "side": side}).drop("own", "other", "held")


def _join_clouds(members: DataFrame, sketches: DataFrame, links: DataFrame, measure: Measure, radius: float) -> DataFrame:
    """Links that large regions add."""
    first = members.groupBy("region").agg(F.min("id").alias("a"))
    clouds = connected_components(members.join(first, "region").select("a", F.col("id").alias("b"))).toDF("id", "cloud")
    bucket = F.pmod(F.xxhash64("id"), F.lit(PIVOTS))
    pivots = clouds.groupBy("cloud", bucket.alias("bucket")).agg(F.min("id").alias("pivot"))
    asked = settle(clouds.join(pivots, "cloud").withColumns({"a": F.least("id", "pivot"), "b": F.greatest("id", "pivot")}), "regions")
    known = settle(measure(asked.where("a != b").select("a", "b").distinct()), "regions")
    found = known.where(F.col("distance") <= radius).select("a", "b")
    distance = F.when(F.col("id") == F.col("pivot"), 0.0).otherwise(F.coalesce("distance", F.lit(1.0)))
    to_pivot = lambda k: F.coalesce(F.max(F.when(F.col("bucket") == k, distance)), F.lit(1.0))
    near = asked.join(known, ["a", "b"], "left").groupBy("cloud", "id").agg(F.array(*[to_pivot(k) for k in range(PIVOTS)]).alias("near"))
    placed = near.join(sketches.select("id", "size", "parity"), "id")
    # The pair's nearer pivot: the other member is at most one radius farther from it, so two from its own nearest.
    least = F.array_min("near")
    window = F.filter(F.transform("near", lambda d, k: F.when(d <= least + 2 * radius, k)), lambda k: k.isNotNull())
    cells = placed.withColumn("cell", F.explode(F.when(least > 1 - 2 * radius, F.array(F.lit(-1))).otherwise(window)))
    edge = placed.where((least > 1 - 3 * radius) & (least <= 1 - 2 * radius)).withColumn("cell", F.lit(-1))
    cells = settle(cells.union(edge).withColumn("cell", F.xxhash64("cloud", "cell")).drop("cloud"), "regions")
    for closest in (True, False):
        hubs = connected_components(links.union(found)).toDF("id", "hub")
        unlike = cells.join(hubs, "id", "left").withColumn("hub", F.coalesce("hub", "id"))
        mixed = unlike.groupBy("cell").agg(F.min("hub").alias("lo"), F.max("hub").alias("hi")).where("lo != hi").select("cell")
        blocks = _blocks(unlike.join(mixed, "cell")).groupBy("cell", "low", "high")
        pairs = settle(blocks.applyInPandas(_block_pairs(radius, closest), "a long, b long").distinct(), "regions")
        found = settle(found.union(measure(pairs).where(F.col("distance") <= radius).select("a", "b")), "regions")
    return found


def join_regions(members: DataFrame, sketches: DataFrame, measure: Measure, radius: float) -> DataFrame:
    """Links ``a``, ``b`` that connect all ids within ``radius`` of each other.

    ``members`` has ``region``, ``id`` and the set's ``size``; ids that share no
    region are never compared. ``sketches`` has ``id``, ``size`` and ``parity``.
    """
    shared = members.groupBy("region").agg(F.count("*").alias("members")).where("members > 1")
    members = settle(members.join(shared, "region"), "regions")
    pairs = _not_ruled_out(_pairs_of_small(members.where(F.col("members") <= SMALL), radius), sketches, radius)
    close = measure(settle(pairs, "regions")).where(F.col("distance") <= radius)
    links = settle(close.select("a", "b"), "regions")
    large = members.where(F.col("members") > SMALL)
    if large.isEmpty():
        return links
    return links.union(_join_clouds(large, sketches, links, measure, radius))
