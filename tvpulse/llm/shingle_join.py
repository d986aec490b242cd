"""Documents linked by the Jaccard similarity of their word shingles.

A document is the set of its distinct shingles: runs of ``width`` words in
lower-cased text, or its whole word sequence when it is shorter. Texts without
words are empty and linked with nothing. The join is exact.

Equal sets are one node, so copies cost nothing after the first step. Two sets
within the radius share at least one of their first few shingles in any common
order. The operator orders rare shingles first: counts over all documents mark
the common ones, and passages that many documents repeat then seldom bring
strangers together. Each such first shingle is a region (see ``regions``).

Rows that repeat a ``doc_id`` count as one document. Null ids are kept and
linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.columns import broadcast_if_small, settle
from tvpulse.llm.components import connected_components
from tvpulse.llm.regions import join_regions, parity_sketch
from tvpulse.llm.wordhash import find_words, mix, shingles, text_slices

COMMON = 8  #: documents above which a shingle counts as common
MAX_COMMON = 1_000_000  #: most common shingles kept for ordering; the order never affects the result
MAX_BROADCAST = 2_000_000
SLICE_BYTES = 1 << 20  #: text hashed at a time; the arrays for its words and shingles take some 60 times as much
PART_DOCUMENTS = 4096  #: documents whose shingles are counted together, on average
FILTER_BITS = 27  #: the filter for shared first shingles has two to this power bits, 16 MB
PAIR_ROWS = 256  #: pairs compared at a time


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted distinct shingles of each text) for runs of rows."""
    for row, data, offsets in text_slices(column, SLICE_BYTES):
        words = find_words(data, offsets, lower=True)
        hashes, begin = shingles(words.hashes(), words.first, width)
        sets = []
        for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
            part = np.sort(hashes[a:b])
            sets.append(part[np.append(True, part[1:] != part[:-1])] if b > a else part)
        yield row, sets


def deal_codes(codes: np.ndarray, bits: int, size: int) -> pa.RecordBatch:
    """Rows ``part``, ``codes``: the leading ``bits`` of sorted shingles, and the next ``size`` bytes packed, highest byte last."""
    codes = codes >> np.uint64(64 - 8 * size - bits)
    parts = (codes >> np.uint64(8 * size)).astype(np.int64)
    edges = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])) if len(parts) else parts
    planes = codes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size]
    # Byte by byte, as neighbours share their highest byte and then take less room.
    packed = [planes[a:b].T.tobytes() for a, b in zip(edges.tolist(), np.append(edges[1:], len(parts)).tolist(), strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(parts[edges]), pa.array(packed, pa.binary())], ["part", "codes"])


def dealt_codes(packed: pd.Series, size: int) -> np.ndarray:
    """The codes of one part from all its rows, sorted."""
    planes = np.concatenate([np.frombuffer(c, np.uint8).reshape(size, -1) for c in packed], axis=1)
    codes = np.zeros((planes.shape[1], 4), np.uint8)
    codes[:, :size] = planes.T
    return np.sort(codes.view("<u4").ravel())


def part_bits(docs: DataFrame) -> int:
    """Leading bits that deal the shingles of ``docs`` into parts."""
    return min(max((docs.count() // PART_DOCUMENTS).bit_length(), 6), 20)


def common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Leading bits of the shingles that many documents hold, sorted, and how far to shift for them.

    Every document counts. Shingles travel as packed arrays, dealt by their
    leading bits, so the count takes three bytes for each.
    """
    bits = part_bits(docs)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in shingle_sets(batch["text"], width):
                yield deal_codes(np.sort(np.concatenate(sets)), bits, 3)

    def count(part: pd.DataFrame) -> pd.DataFrame:
        codes = dealt_codes(part["codes"], 3)
        edges = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        documents = np.diff(np.append(edges, len(codes)))
        held = documents > COMMON
        return pd.DataFrame({"code": (int(part["part"].iloc[0]) << 24) + codes[edges[held]].astype(np.int64), "documents": documents[held]})

    counts = docs.select("text").mapInArrow(deal, "part long, codes binary").groupBy("part").applyInPandas(count, "code long, documents long")
    top = counts.orderBy(F.desc("documents"), "code").limit(MAX_COMMON)
    codes = top.select("code").toArrow()["code"].to_numpy()
    return np.sort(codes).astype(np.uint64), 40 - bits


def shared_members(drawn: DataFrame) -> DataFrame:
    """``region``, ``id`` and ``size`` for the first shingles that may be shared; most are their document's own.

    Four bytes of each shingle are compared. What is found twice sets a bit in a
    filter of fixed size, so nothing that is shared is lost, and a few others pass.
    """
    bits = part_bits(drawn)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.sort(batch["first"].flatten().to_numpy().view(np.uint64))
            third = np.append([False, False], codes[2:] == codes[:-2])[: len(codes)]
            yield deal_codes(codes[~third], bits, 4)  # two of a kind tell as much as many

    def mark(part: pd.DataFrame) -> pd.DataFrame:
        codes = dealt_codes(part["codes"], 4)
        flags = np.zeros(1 << (FILTER_BITS - bits), dtype=bool)
        flags[codes[1:][codes[1:] == codes[:-1]] >> np.uint32(32 + bits - FILTER_BITS)] = True
        return pd.DataFrame({"part": part["part"].iloc[:1], "flags": [np.packbits(flags).tobytes()]})

    marked = drawn.select("first").mapInArrow(deal, "part long, codes binary").groupBy("part").applyInPandas(mark, "part long, flags binary")
    held = np.zeros((1 << bits, 1 << (FILTER_BITS - bits - 3)), dtype=np.uint8)
    for part, flags in marked.toLocalIterator():
        held[part] = np.frombuffer(flags, np.uint8)
    shared = drawn.sparkSession.sparkContext.broadcast(held.ravel())

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = batch["first"]
            regions, rows = first.flatten().to_numpy(), pc.list_parent_indices(first).to_numpy()
            slots = regions.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            found = np.flatnonzero(shared.value[slots >> np.uint64(3)] >> (7 - (slots & np.uint64(7))).astype(np.uint8) & 1)
            at = pa.array(rows[found])
            yield pa.RecordBatch.from_arrays([pa.array(regions[found]), batch["id"].take(at), batch["size"].take(at)], ["region", "id", "size"])

    return drawn.select("id", "size", "first").mapInArrow(keep, "region long, id long, size long")


def sketches(docs: DataFrame, width: int, radius: float) -> DataFrame:
    """Per document: set size, fingerprint, first shingles in rare-first order, parity sketch."""
    codes, shift = common_shingles(docs, width)
    common = docs.sparkSession.sparkContext.broadcast(codes)  # at most MAX_COMMON numbers

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch["text"], width):
                sizes = np.array([len(s) for s in sets])
                flat = np.concatenate(sets)
                own = flat >> np.uint64(shift)
                at = np.searchsorted(common.value, own)
                frequent = at < len(common.value)
                frequent[frequent] = common.value[at[frequent]] == own[frequent]
                parts = np.split(frequent, np.cumsum(sizes)[:-1])
                first, parity = [], []
                for s, often in zip(sets, parts, strict=True):
                    take = len(s) - int(np.ceil((1 - radius) * len(s) - 1e-9)) + 1 if len(s) else 0
                    rare = s[~often][:take]
                    first.append(np.append(rare, s[often][: take - len(rare)]).view(np.int64))
                    parity.append(parity_sketch(s))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(row, len(sets)),
                        pa.array(sizes, pa.int64()),
                        pa.array([int(s.sum(dtype=np.uint64)) for s in sets], pa.uint64()).view(pa.int64()),
                        pa.array([int(mix(s).sum(dtype=np.uint64)) for s in sets], pa.uint64()).view(pa.int64()),
                        pa.array(first, pa.list_(pa.int64())),
                        pa.array(parity, pa.list_(pa.int64())),
                    ],
                    ["id", "size", "sum", "sum2", "first", "parity"],
                )

    schema = "id long, size long, sum long, sum2 long, first array<long>, parity array<long>"
    return settle(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema), "shingle-join")


def _common_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared, union = [], []
        for x, y in zip(batch["set_a"], batch["set_b"], strict=True):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            both = np.sort(np.concatenate([x, y]))
            n = int((both[1:] == both[:-1]).sum())
            shared.append(n)
            union.append(len(x) + len(y) - n)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(shared, pa.int64()), pa.array(union, pa.int64())], ["a", "b", "shared", "union"])


def pair_distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact Jaccard distances of pairs ``a``, ``b``, given ``id`` and ``set`` of each member."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b").select("a", "b", "set_a", "set_b")
    counted = both.mapInArrow(_common_counts, "a long, b long, shared long, union long")
    return counted.select("a", "b", (1 - F.col("shared") / F.col("union")).alias("distance"))


def text_distances(pairs: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Exact Jaccard distances of pairs ``a``, ``b``, given ``doc_id`` and ``text`` of each member.

    Texts travel, as they take less room than the hashes of their shingles.
    """

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(row, PAIR_ROWS) for row in range(0, batch.num_rows, PAIR_ROWS)):
                both = pa.concat_arrays([part["text_a"], part["text_b"]]).fill_null("").dictionary_encode()  # each text is hashed once
                sets = [s for _, run in shingle_sets(both.dictionary, width) for s in run]
                left, right = both.indices.to_numpy().reshape(2, -1).tolist()
                distances = []
                for x, y in ((sets[i], sets[j]) for i, j in zip(left, right, strict=True)):
                    merged = np.sort(np.concatenate([x, y]))
                    shared = int((merged[1:] == merged[:-1]).sum())
                    distances.append(1 - shared / max(len(merged) - shared, 1))
                yield pa.RecordBatch.from_arrays([part["a"], part["b"], pa.array(distances, pa.float64())], ["a", "b", "distance"])

    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(compare, "a long, b long, distance double")


def set_distances(docs: DataFrame, pairs: DataFrame, width: int) -> DataFrame:
    """Exact Jaccard distances of pairs ``a``, ``b`` of documents, from their whole texts."""
    ids = settle(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "shingle-join")
    count = ids.count()
    if not count:
        return pairs.withColumn("distance", F.lit(1.0))
    few = count <= MAX_BROADCAST
    wanted = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")
    return text_distances(pairs, settle(wanted, "shingle-join"), width)


def link_documents(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach."""
    radius = round(1 - similarity, 9)
    drawn = sketches(docs, width, radius)
    nodes = drawn.where("size > 0 and id is not null").groupBy("size", "sum", "sum2").agg(F.min("id").alias("node"))
    # Only numbers travel to find the copies; shingles and sketches stay where they were written.
    same = ["size", "sum", "sum2"]
    known = settle(drawn.select("id", *same).join(nodes, same, "left"), "shingle-join")
    copies = broadcast_if_small(known.where("id != node").select("id", *same).distinct(), F.lit(32))
    alone = drawn.where("size > 0 and id is not null").join(copies, ["id", *same], "left_anti")
    links = join_regions(shared_members(alone), alone, lambda pairs: set_distances(docs, pairs, width), radius + 1e-9)
    reach = connected_components(links).toDF("node", "component")
    return known.join(reach, "node", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "node", "id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without near duplicates: the smallest ``doc_id`` of each group stays.

    Of rows that share id and text, one stays. Texts that share an id cannot be
    told apart by links, so each of them stays once. Rows without an id all stay.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"), F.min(text).alias("least"), F.max(text).alias("most"))
    repeated = settle(repeated.where("rows > 1").select("doc_id", (F.col("least") != F.col("most")).alias("mixed")), "shingle-join")
    extra = link_documents(docs, width, similarity).where("component_id != doc_id").select("doc_id").distinct()
    extra = extra.join(repeated.where("mixed"), "doc_id", "left_anti")
    kept = docs.join(settle(extra, "shingle-join"), "doc_id", "left_anti").select(*docs.columns)
    if not repeated.limit(1).count():
        return kept
    single = kept.join(repeated, "doc_id", "left_anti")
    again = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])  # whole texts, of repeated ids only
    return single.select(*docs.columns).union(again.select(*docs.columns))
