"""Approximate nearest neighbours by largest inner product.

Vectors are dealt into shards of some thousand, each indexed by a hierarchical
navigable small-world graph: every vector has a random top level, each level links
its vectors to near but mutually distant neighbours, and a search walks from the few
vectors of the top level down. A graph is one row of flat arrays, so one task
holds one graph at a time. Queries visit every graph in blocks, and the best
of all shards are merged and scored exactly.

An extra coordinate makes all vectors of a shard equally long, so that the nearest
vector is the one with the largest inner product. Equal vectors are indexed once and
stand for their smallest ids, as many as one result can hold; the result is the
same as with all copies. Null or zero vectors, vectors with a null or non-finite
component and rows without an id take no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.llm.columns import settle

SHARD = 8192
LINKS = 24  #: links a vector chooses on a level; those of others come on top
DEGREE = 48  #: links a vector keeps on a level
NEAREST = 64  #: candidates among which it chooses
BEAM = 96  #: vectors a search keeps in view
STEPS = 4  #: vectors of the beam followed at once
QUERY_BLOCK = 1024
LEVEL_SHRINK = 16


def usable(vectors: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` in double precision of the rows that take part."""
    rows = vectors.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Each different ``vector`` with the ``k + 1`` smallest ``ids`` that have it."""
    copies = rows.withColumn("copy", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    return copies.where(F.col("copy") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def _neighbours(x: np.ndarray) -> np.ndarray:
    """Links of the vectors of one level; -1 fills unused places."""
    n = len(x)
    nearest = min(NEAREST, n - 1)
    chosen = np.full((n, DEGREE), -1, "i4")
    if nearest < 1:
        return chosen
    square = np.einsum("ij,ij->i", x, x)
    links = []
    for lo in range(0, n, 512):
        part = np.arange(lo, min(lo + 512, n))
        apart = square - 2 * (x[part] @ x.T)
        apart[np.arange(len(part)), part] = np.inf
        near = np.argpartition(apart, nearest - 1, axis=1)[:, :nearest]
        far = np.take_along_axis(apart, near, 1)
        order = np.argsort(far, axis=1)
        near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1) + square[part, None]
        among = x[near]
        between = square[near][:, :, None] + square[near][:, None, :] - 2 * among @ among.transpose(0, 2, 1)
        taken = np.zeros(near.shape, bool)
        for c in range(nearest):  # a candidate nearer to a chosen one than to the vector adds no new direction
            covered = (taken & (between[:, c] < far[:, c, None])).any(1)
            taken[:, c] = ~covered & (taken.sum(1) < LINKS)
        spare = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]  # chosen first, then the nearest of the rest
        links.append((np.repeat(part, spare.shape[1]), np.take_along_axis(near, spare, 1).ravel(), np.take_along_axis(far, spare, 1).ravel()))
    a, b, gap = (np.concatenate(column) for column in zip(*links))
    own = np.repeat([0, 1], len(a))
    a, b, gap = np.concatenate((a, b)), np.concatenate((b, a)), np.concatenate((gap, gap))
    _, first = np.unique(a.astype("i8") * n + b, return_index=True)
    first = first[np.lexsort((gap[first], own[first], a[first]))]  # own links first, then those of others, nearest first
    a, b = a[first], b[first]
    place = np.arange(len(a)) - np.searchsorted(a, a)
    kept = place < DEGREE
    chosen[a[kept], place[kept]] = b[kept]
    return chosen


def build_graph(x: np.ndarray, seed: int = 0) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level, from the top down: its vectors and their links, as places in the level."""
    top = np.random.default_rng(seed).geometric(1 - 1 / LEVEL_SHRINK, len(x)) - 1
    top[0] = top.max()
    length = np.einsum("ij,ij->i", x, x)
    x = np.column_stack((x, np.sqrt(length.max() - length))).astype("f4")
    levels = [np.flatnonzero(top >= level) for level in range(top.max(), -1, -1)]
    return [(members, _neighbours(x[members])) for members in levels]


def _walk(x: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> np.ndarray:
    """The vectors in view when each query's walk over one level ends, best first."""
    n, count = len(x), len(queries)
    row = np.arange(count)[:, None]
    x, links = np.vstack((x, np.zeros(x.shape[1], "f4"))), np.vstack((links, np.full(links.shape[1], -1)))  # place -1 is nothing
    seen = np.zeros((count, n + 1), bool)
    seen[:, n] = True
    view = np.full((count, beam), -1)
    view[:, : entry.shape[1]] = entry
    score = np.where(view >= 0, np.einsum("qd,qkd->qk", queries, x[view]), -np.inf)
    seen[row, view] = True
    followed = view < 0
    while True:
        open_score = np.where(followed, -np.inf, score)
        busy = np.flatnonzero(open_score.max(1) > -np.inf)
        if not len(busy):
            return view
        at = busy[:, None]
        best = np.argpartition(-open_score[busy], min(STEPS, beam) - 1, axis=1)[:, :STEPS]
        steps = np.where(open_score[at, best] > -np.inf, view[at, best], -1)
        followed[at, best] = True
        found = np.sort(links[steps].reshape(len(busy), -1), axis=1)
        fresh = ~seen[at, found]
        fresh[:, 1:] &= found[:, 1:] != found[:, :-1]
        seen[at, found] = True
        r, c = np.nonzero(fresh)
        gained = np.full(found.shape, -np.inf, "f4")
        gained[r, c] = np.einsum("id,id->i", queries[busy[r]], x[found[r, c]])
        all_scores = np.concatenate((score[busy], gained), axis=1)
        order = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        all_places = np.concatenate((view[busy], np.where(fresh, found, -1)), axis=1)
        all_followed = np.concatenate((followed[busy], ~fresh), axis=1)
        view[busy], score[busy] = np.take_along_axis(all_places, order, 1), np.take_along_axis(all_scores, order, 1)
        followed[busy] = np.take_along_axis(all_followed, order, 1)


def search_graph(x: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the places of the vectors found near it; -1 fills unused places."""
    x, queries = x.astype("f4"), queries.astype("f4")
    entry = np.zeros((len(queries), 1), "i8")
    for i, (members, links) in enumerate(levels):
        last = i == len(levels) - 1
        view = _walk(x[members], links, queries, entry, beam if last else 8)
        places = np.where(view >= 0, members[view], -1)
        if last:
            return places
        entry = np.where(places >= 0, np.searchsorted(levels[i + 1][0], places), -1)
    return entry


def build_index(distinct: DataFrame) -> DataFrame:
    """One row per shard: its vectors, their ids and the graph as flat arrays."""
    shards = max(1, -(-distinct.count() // SHARD))

    def pack(ids: list, vectors: list) -> pa.RecordBatch:
        x = np.array(vectors)
        levels = build_graph(x)
        row = {
            "width": x.shape[1],
            "vectors": x.tobytes(),
            "ids": ids,
            "members": [members.astype("i4").tobytes() for members, _ in levels],
            "links": [links.tobytes() for _, links in levels],
        }
        return pa.RecordBatch.from_pylist([row], schema)

    schema = pa.schema(
        [("width", pa.int32()), ("vectors", pa.binary()), ("ids", pa.list_(pa.list_(pa.int64()))), ("members", pa.list_(pa.binary())), ("links", pa.list_(pa.binary()))]
    )

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, tuple[list, list]] = {}  # by width: only vectors of one width compare
        for batch in batches:
            for ids, vector in zip(batch["ids"].to_pylist(), batch["vector"]):
                held = waiting.setdefault(len(vector), ([], []))
                held[0].append(ids)
                held[1].append(vector.values.to_numpy())
                if len(held[0]) == 2 * SHARD:
                    yield pack(*waiting.pop(len(vector)))
        for held in waiting.values():
            yield pack(*held)

    columns = "width int, vectors binary, ids array<array<long>>, members array<binary>, links array<binary>"
    return settle(distinct.select("ids", "vector").repartition(shards).mapInArrow(index, columns), "vector-search")


def nearest(
    vectors: DataFrame, queries: DataFrame, vector_id: str = "vec_id", vector: str = "embedding", k: int = 20, beam: int = BEAM
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found for each query.

    A query's own id is no answer; equal scores go by id. ``beam`` trades time for recall.
    """
    index = build_index(distinct_vectors(usable(vectors, vector_id, vector), k))
    asked = usable(queries, vector_id, vector).dropDuplicates(["id"])
    blocks = settle(
        asked.withColumn("block", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id())
        .groupBy(F.size("vector").alias("asked_width"), "block", F.floor((F.col("row") % (1 << 33)) / QUERY_BLOCK).alias("part"))
        .agg(F.collect_list(F.struct("id", "vector")).alias("asked")),  # at most QUERY_BLOCK queries
        "vector-search",
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch[name][at] for name in batch.schema.names}
                x = np.frombuffer(row["vectors"].as_py()).reshape(-1, row["width"].as_py())
                members = [np.frombuffer(m, "i4") for m in row["members"].as_py()]
                links = [np.frombuffer(part, "i4").reshape(len(m), -1) for m, part in zip(members, row["links"].as_py())]
                asked = row["asked"].values
                q = asked.field("vector").flatten().to_numpy().reshape(len(asked), -1)
                near = search_graph(x, list(zip(members, links)), q, max(beam, k + 1))
                owner, place = np.nonzero(near >= 0)
                found = near[owner, place]
                score = np.einsum("id,id->i", q[owner], x[found])
                best = np.lexsort((-score, owner))  # the k + 1 best different vectors hold the k best rows
                rank = np.arange(len(best)) - np.searchsorted(owner[best], owner[best])
                # Equal scores at the border stay together, as ids decide between them.
                border = np.full(len(q), -np.inf)
                border[owner[best][rank == k]] = score[best][rank == k]
                best = best[score[best] >= border[owner[best]]]
                yield pa.RecordBatch.from_arrays(
                    [asked.field("id").take(pa.array(owner[best])), row["ids"].values.take(pa.array(found[best])), pa.array(score[best])],
                    ["query_id", "ids", "score"],
                )

    graphs = index.repartition(max(1, index.count()))  # one graph a task, however small the files are
    met = graphs.crossJoin(blocks).where(F.col("width") == F.col("asked_width"))  # graphs with blocks of queries, not rows with rows
    found = met.mapInArrow(search, "query_id long, ids array<long>, score double")
    rows = found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
