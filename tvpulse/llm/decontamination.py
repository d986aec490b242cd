"""Finds test items inside documents, with a budget of edit errors.

An item matched with at most k errors contains at least one of any k + 1 pieces
of it unchanged. An automaton finds all pieces of all items in one pass over a
text. A hit is then confirmed outwards: any run of p pieces has a budget of p - 1
errors, so when a run matches within budget, one of its two halves does too. Each
step is a Myers bit-parallel search in the text around the hit, and most false
hits end at the first, shortest one.

Texts are compared in lower case with runs of white space as one space. Null or
empty documents and items match nothing. Items shorter than two pieces match
only exactly, and as whole words: "yes" is not found in "yesterday".
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 12  #: characters of an item for each piece; the budget is one error less than the pieces
BLOCK_CHARS = 8_000_000  #: item text searched for in one pass over the documents


def normalised(text: str | None) -> str:
    return " ".join(text.lower().split()) if text else ""


def pieces_of(item: str) -> int:
    """Into how many pieces of ``PIECE`` characters or more an item is cut."""
    return max(len(item) // PIECE, 1)


@functools.cache
def runs_around(part: int, parts: int) -> tuple[tuple[int, int], ...]:
    """Runs of pieces that hold piece ``part``, by repeated halving: from two or three pieces up to all."""
    low, high, runs = 0, parts, []
    while high - low > 1:
        runs.append((low, high))
        middle = (low + high) // 2
        low, high = (low, middle) if part < middle else (middle, high)
    return tuple(reversed(runs))


def best_distance(pattern: str, text: str) -> int:
    """Fewest edits that turn ``pattern`` into some part of ``text`` (Myers, 1999)."""
    size = len(pattern)
    at: dict[str, int] = {}
    for i, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best = size
    for c in text:
        same = at.get(c, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        if right_up & top:
            score += 1
        elif right_down & top:
            score -= 1
            best = min(best, score)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        vertical = same | down
        up, down = right_down | ~(vertical | right_up) & full, right_up & vertical
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether a part of ``text`` neither begins nor ends inside a word."""
    inside = lambda at: 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()
    return not inside(start) and not inside(end)


class ItemFinder:
    """All test items of one block and the automaton of their pieces."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        self.items = items
        pieces: dict[str, list[tuple[int, int, int]]] = {}
        for k, (_, item) in enumerate(items):
            parts = pieces_of(item)
            bounds = [len(item) * i // parts for i in range(parts + 1)]
            for i in range(parts):
                pieces.setdefault(item[bounds[i] : bounds[i + 1]], []).append((k, i, bounds[i]))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def _confirm(self, text: str, item: str, part: int, at: int, shift: int) -> int | None:
        """Distance of ``item`` around a hit of its piece ``part``; ``shift`` is where its start would lie."""
        parts, distance = pieces_of(item), 0
        for low, high in runs_around(part, parts):
            budget = high - low - 1
            a, b = len(item) * low // parts, len(item) * high // parts
            around = text[max(shift + a - budget, 0) : shift + b + budget]
            distance = best_distance(item[a:b], around)
            if distance > budget:
                return None
        return distance

    def find(self, text: str | None) -> dict[int, int]:
        """Item ids in ``text`` with their distances."""
        text = normalised(text)
        found: dict[int, int] = {}
        for end, (size, places) in self.automaton.iter(text):
            for k, part, at in places:
                key, item = self.items[k]
                if found.get(key) != 0:
                    if size == len(item) and not stands_alone(text, end + 1 - size, end + 1):
                        continue
                    distance = self._confirm(text, item, part, at, end + 1 - size - at)
                    if distance is not None:
                        found[key] = min(distance, found.get(key, distance))
        return found


@functools.lru_cache(maxsize=1)
def _finder(items: tuple[tuple[int, str], ...]) -> ItemFinder:
    return ItemFinder(items)


def item_blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The test items in blocks of bounded size, read one partition at a time."""
    block, chars = [], 0
    for key, text in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        item = normalised(text)
        if item and key is not None:
            block.append((key, item))
            chars += len(item)
        if chars >= BLOCK_CHARS:
            yield tuple(block)
            block, chars = [], 0
    if block:
        yield tuple(block)


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``errors`` for every test item found in a document."""
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, errors long"
    found = spark.createDataFrame([], schema)
    for block in item_blocks(benchmark):
        items = spark.sparkContext.broadcast(block)  # at most BLOCK_CHARS

        def search(batches: Iterable[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            finder = _finder(items.value)
            for batch in batches:
                rows = [
                    (key.as_py(), item, errors)
                    for key, text in zip(batch["doc_id"], batch["text"], strict=True)
                    for item, errors in finder.find(text.as_py()).items()
                ]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 3, ["doc_id", "item_id", "errors"])

        found = found.union(docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(search, schema))
    return found


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any test item, with all their columns; nothing is shuffled."""
    spark = docs.sparkSession
    for block in item_blocks(benchmark):
        items = spark.sparkContext.broadcast(block)  # at most BLOCK_CHARS

        def clean(batches: Iterable[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            finder = _finder(items.value)
            for batch in batches:
                yield batch.filter(pa.array([not finder.find(text.as_py()) for text in batch["text"]], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
