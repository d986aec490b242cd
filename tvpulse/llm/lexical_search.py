"""Ranked lexical search over an inverted index, by block-max MaxScore.

The index is built once and holds every term of every document. It is cut into
segments of some million words, one row each. A segment keeps, for every term,
blocks of at most 128 postings, packed as small as their numbers allow, with the
greatest term count and the shortest text of the block beside them: together they
bound what the block can add to a score, whatever the corpus statistics.

A search takes each segment on its own. Terms that together cannot lift a text into the
best k are not essential: only texts with an essential term are candidates. The
other terms are then taken from the strongest down, and a block is unpacked only if
its bound could still bring one of its candidates in. The best k of all segments
are merged at the end, so the result is exact.

Scores are BM25 with k1 = 0.8 and b = 0.75, in whole numbers. Null texts have no
terms; documents without an id are left out; repeated rows rank one by one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tvpulse.llm.columns import settle

BLOCK = 128
SEGMENT_WORDS = 2_000_000
SEGMENT_DOCS = 1 << 16
QUERY_CHARS = 8_000_000  #: query text searched for in one pass over the index
WIDTHS = ("u1", "u2", "u4")

#: Letters and digits of ASCII, A-Z lower-cased, and all bytes of other characters; the rest separates.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

_PACKED = [f"{part}_{w}" for part in ("gaps", "counts") for w in WIDTHS]
_BLOCK_COLUMNS = {"first": "i4", "last": "i4", "size": "i4", "most": "i8", "shortest": "i8", "width": "i1", "at": "i8"}
_BINARY = ["vocabulary", "ids", "lengths", "starts", *_BLOCK_COLUMNS, *_PACKED]
SCHEMA = pa.schema([("texts", pa.int64()), ("words", pa.int64()), *[(name, pa.binary()) for name in _BINARY]])


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


def pack_segment(ids: list[int], lengths: list[int], codes: list[int], known: dict[bytes, int]) -> dict:
    """One index row from documents with ``lengths`` terms each, coded by ``known``."""
    vocabulary = sorted(known)
    order = np.empty(len(known), "i8")
    order[[known[t] for t in vocabulary]] = np.arange(len(known))
    n = np.array(lengths, "i8")
    places = order[np.array(codes, "i8")] << 32 | np.repeat(np.arange(len(n)), n)
    places, count = np.unique(places, return_counts=True)
    term, doc = places >> 32, places & 0xFFFFFFFF

    begins = np.searchsorted(term, np.arange(len(vocabulary) + 1))
    inside = np.arange(len(term)) - begins[term] if len(term) else term
    start = np.flatnonzero(inside % BLOCK == 0)
    size = np.diff(np.append(start, len(term)))
    gap = np.diff(doc, prepend=0)
    gap[start] = 0
    row = {
        "texts": int((n > 0).sum()),
        "words": int(n.sum()),
        "vocabulary": b" ".join(vocabulary),
        "ids": np.array(ids, "i8"),
        "lengths": n,
        "starts": np.searchsorted(start, begins).astype("i4"),
    }
    blocks = {"first": doc[start], "last": doc[start + size - 1], "size": size}
    if len(start):
        blocks |= {"most": np.maximum.reduceat(count, start), "shortest": np.minimum.reduceat(n[doc], start)}
        largest = np.maximum(blocks["most"], np.maximum.reduceat(gap, start))
        width = np.searchsorted([1 << 8, 1 << 16], largest, "right")
    else:
        blocks |= {"most": start, "shortest": start}
        width = start
    at = np.zeros(len(start), "i8")
    for code, kind in enumerate(WIDTHS):
        chosen = width == code
        at[chosen] = np.cumsum(size[chosen]) - size[chosen]
        member = np.repeat(chosen, size)
        row |= {f"gaps_{kind}": gap[member].astype(kind), f"counts_{kind}": count[member].astype(kind)}
    row |= {name: values.astype(_BLOCK_COLUMNS[name]) for name, values in (blocks | {"width": width, "at": at}).items()}
    return {name: v.tobytes() if isinstance(v, np.ndarray) else v for name, v in row.items()}


def build_index(docs: DataFrame) -> DataFrame:
    """The index of all ``docs``, one row per segment, written to the shared folder."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, codes, known = [], [], [], {}
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                terms = terms_of(text.as_py() or b"")
                ids.append(doc_id.as_py())
                lengths.append(len(terms))
                codes.extend([known.setdefault(t, len(known)) for t in terms])
                if len(codes) >= SEGMENT_WORDS or len(ids) >= SEGMENT_DOCS:
                    yield pa.RecordBatch.from_pylist([pack_segment(ids, lengths, codes, known)], SCHEMA)
                    ids, lengths, codes, known = [], [], [], {}
        if ids:
            yield pa.RecordBatch.from_pylist([pack_segment(ids, lengths, codes, known)], SCHEMA)

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return settle(texts.mapInArrow(index, from_arrow_schema(SCHEMA)), "lexical-search")


class Segment:
    """One row of the index, opened for searching."""

    def __init__(self, row: dict):
        self.texts, self.words = row["texts"], row["words"]
        self.known = {t: i for i, t in enumerate(row["vocabulary"].split())}
        self.ids, self.lengths = np.frombuffer(row["ids"], "i8"), np.frombuffer(row["lengths"], "i8")
        self.starts = np.frombuffer(row["starts"], "i4")
        self.blocks = {name: np.frombuffer(row[name], kind) for name, kind in _BLOCK_COLUMNS.items()}
        self.packed = {name: np.frombuffer(row[name], name[-2:]) for name in _PACKED}

    def blocks_of(self, term: bytes) -> range:
        code = self.known.get(term)
        return range(0) if code is None else range(self.starts[code], self.starts[code + 1])

    def holders(self, term: bytes) -> int:
        blocks = self.blocks_of(term)
        return int(self.blocks["size"][blocks.start : blocks.stop].sum())

    def unpack(self, blocks: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        """Documents and term counts of some blocks, in order."""
        docs, counts = [np.empty(0, "i8")], [np.empty(0, "i8")]
        for b in blocks:
            at, kind = self.blocks["at"][b], WIDTHS[self.blocks["width"][b]]
            part = slice(at, at + self.blocks["size"][b])
            docs.append(self.blocks["first"][b] + np.cumsum(self.packed[f"gaps_{kind}"][part], dtype="i8"))
            counts.append(self.packed[f"counts_{kind}"][part].astype("i8"))
        return np.concatenate(docs), np.concatenate(counts)


def gain(weight: int, count: np.ndarray, length: np.ndarray, texts: int, words: int) -> np.ndarray:
    """What ``count`` uses of a term add to the score of texts of ``length`` terms."""
    norm = 25 + 75 * length * texts // words
    return weight * (1_000_000_000 * count // (1000 * count + 8 * norm))


def search_segment(segment: Segment, query: dict[bytes, int], texts: int, words: int, k: int, floor: int) -> list[tuple[int, int]]:
    """The best ``k`` (score, doc_id) of a segment with a score of at least ``floor``.

    ``query`` maps terms to weights, repeats included.
    """
    lists = []
    for term, weight in query.items():
        blocks = segment.blocks_of(term)
        if blocks:
            part = slice(blocks.start, blocks.stop)
            bounds = gain(weight, segment.blocks["most"][part], segment.blocks["shortest"][part], texts, words)
            lists.append((int(bounds.max()), weight, blocks, bounds))
    lists.sort(key=lambda entry: -entry[0])
    rest = np.append(np.cumsum([entry[0] for entry in lists][::-1])[::-1], 0)  # bound of this list and all weaker ones
    score = np.zeros(len(segment.ids), "i8")
    found = np.empty(0, "i8")

    def kth(values: np.ndarray) -> int:
        return max(floor, int(np.partition(values, -k)[-k])) if len(values) >= k else floor

    for i, (_, weight, blocks, bounds) in enumerate(lists):
        if rest[i] >= floor:  # essential: a text with only this and weaker terms can still get in
            docs, counts = segment.unpack(blocks)
            score[docs] += gain(weight, counts, segment.lengths[docs], texts, words)
            found = np.union1d(found, docs)
        else:
            found = found[score[found] + rest[i] >= floor]
            last = segment.blocks["last"][blocks.start : blocks.stop]
            place = np.searchsorted(last, found)
            inside = place < len(last)
            inside[inside] = segment.blocks["first"][blocks.start + place[inside]] <= found[inside]
            hopeful = np.zeros(len(found), bool)
            hopeful[inside] = score[found[inside]] + bounds[place[inside]] + rest[i + 1] >= floor
            found = found[hopeful | (score[found] + rest[i + 1] >= floor)]
            docs, counts = segment.unpack(blocks.start + np.unique(place[hopeful]))
            score[docs] += gain(weight, counts, segment.lengths[docs], texts, words)
        floor = kth(score[found])
    found = found[score[found] >= floor]
    best = np.lexsort((segment.ids[found], -score[found]))[:k]
    return [(int(score[d]), int(segment.ids[d])) for d in found[best]]


def _passes(queries: DataFrame) -> Iterator[list[tuple[int, Counter]]]:
    """The queries' terms, as many queries at a time as one pass over the index takes."""
    some, size = [], 0
    for row in queries.where("item_id is not null").select("item_id", "text").toLocalIterator():
        text = (row["text"] or "").encode()
        some.append((row["item_id"], Counter(terms_of(text))))
        size += len(text)
        if size >= QUERY_CHARS:
            yield some
            some, size = [], 0
    if some:
        yield some


def rank(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents of each query.

    Only scores above 0 count; equal scores go by ``doc_id``. Queries without terms
    or an id find nothing.
    """
    spark = index.sparkSession
    size = index.agg(F.sum("texts").alias("texts"), F.sum("words").alias("words")).first()
    texts, words = size["texts"] or 0, size["words"] or 0
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for some in _passes(queries):
        wanted = spark.sparkContext.broadcast(sorted({t for _, terms in some for t in terms}))

        def count(batches: Iterable[pa.RecordBatch], wanted=wanted) -> Iterator[pa.RecordBatch]:
            held = Counter()
            for batch in batches:
                for row in range(batch.num_rows):
                    segment = Segment(batch.slice(row, 1).to_pylist()[0])
                    held.update({t: segment.holders(t) for t in wanted.value if t in segment.known})
            yield pa.RecordBatch.from_pydict({"term": pa.array(list(held), pa.binary()), "held": pa.array(list(held.values()), pa.int64())})

        holders = index.mapInArrow(count, "term binary, held long").groupBy("term").agg(F.sum("held").alias("held"))
        weight = {bytes(r["term"]): math.floor(1000 * math.log((2 * texts + 2) / (2 * r["held"] + 1))) for r in holders.collect()}  # terms of the queries only
        weighted = [(item, {t: weight[t] * n for t, n in terms.items() if weight.get(t)}) for item, terms in some]
        asked = spark.sparkContext.broadcast([(item, terms) for item, terms in weighted if terms])

        def search(batches: Iterable[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            best = {}
            for batch in batches:
                for row in range(batch.num_rows):
                    segment = Segment(batch.slice(row, 1).to_pylist()[0])
                    for at, (_, terms) in enumerate(asked.value):
                        heap = best.get(at, [])
                        floor = heap[-1][0] if len(heap) == k else 1
                        heap = heap + search_segment(segment, terms, texts, words, k, floor)
                        best[at] = sorted(heap, key=lambda hit: (-hit[0], hit[1]))[:k]
            rows = [(asked.value[at][0], doc, score) for at, heap in best.items() for score, doc in heap]
            columns = list(zip(*rows)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

        found = found.union(settle(index.mapInArrow(search, found.schema), "lexical-search"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
