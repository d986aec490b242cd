"""Packing of tokenised documents into training sequences of one length.

Documents are cut only where they exceed a sequence. What remains is a
cutting-stock problem: find few sequences that hold pieces of given lengths.
The histogram of lengths is bounded by the sequence length, however many
documents there are, so the plan is made from the histogram alone. A linear
program over packing patterns is solved by column generation: its prices go to
a knapsack, which proposes the pattern worth most, until no pattern pays. The
patterns are rounded down to whole sequences, the few pieces left over are
placed one by one, and the ranked pieces of each length fill the patterns.

Null and empty texts give the end-of-document token alone. Repeated rows are
packed like any others.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.llm.columns import settle
from tvpulse.llm.vocabulary import UnitTable
from tvpulse.llm.wordhash import find_words, merged, text_slices

SEQUENCE = 2048
END = 1  #: closes every document
GRAIN = 16  #: lengths are planned in steps of this many tokens
SLICE_BYTES = 1 << 18  #: text tokenised at a time; the arrays for its words and ids take many times as much
_BUCKETS = 64

# --- token ids ---------------------------------------------------------------

_PLAIN = re.compile(r"[a-zß-öø-ÿ]+")
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SIGN = np.zeros(256, dtype=bool)
_SIGN[33:127] = True
_SIGN &= ~_LETTER
_SIGN[ord("'")] = False


class WordTokenizer:
    """Ids of a word-level BPE tokenizer that drops white space and lower-cases."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks are the parallelism
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.spell = lambda word: letters.pre_tokenize_str(word)[0][0]
        self.table = UnitTable(self._encode)

    def _encode(self, units: list[str]) -> list[list[int]]:
        """Ids of each unit; plain lower-case words go straight to the merges."""
        merge, out, rest = self.tokenizer.model.tokenize, [], []
        for unit in units:
            word = unit.lower()
            if _PLAIN.fullmatch(word) and unit.isalpha():
                out.append([t.id for t in merge(word if word.isascii() else self.spell(word))])
            else:
                rest.append((len(out), unit))
                out.append([])
        encoded = self.tokenizer.encode_batch_fast([u for _, u in rest], add_special_tokens=False)
        for (i, _), e in zip(rest, encoded, strict=True):
            out[i] = e.ids
        return out

    def ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of several texts, each closed by ``END``, and the first id of each."""
        words = find_words(data, offsets)
        starts, ends = words.starts, words.ends
        letter, sign = _LETTER[data], _SIGN[data]
        cuts = np.flatnonzero((letter[:-1] & sign[1:]) | (sign[:-1] & letter[1:])) + 1
        special = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        if len(special):  # words that may hold a special token stay whole
            whole = np.searchsorted(starts, special, "right") - 1
            cuts = cuts[~np.isin(np.searchsorted(starts, cuts, "right") - 1, whole) | np.isin(cuts, starts)]
        starts, ends = merged(starts, cuts, len(data)), merged(ends, cuts, len(data))
        slots = self.table.lookup(data, starts, ends)
        sizes = self.table.sizes[slots]
        ahead = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[np.searchsorted(starts, offsets)]
        first = ahead + np.arange(len(offsets))
        out = np.full(first[-1], END, dtype=np.uint32)
        body = np.ones(len(out), dtype=bool)
        body[first[1:] - 1] = False
        out[body] = self.table.concatenated(slots)
        return out, first


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most ``sequence`` tokens; ``ids`` are kept on request."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # one tokenizer file, a few megabytes at most
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition.value)  # its memory ends with the task
        for batch in batches:
            keys = batch["doc_id"]
            for row, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                ids, first = tokenizer.ids(data, offsets)
                sizes = np.diff(first)
                pieces = -(-sizes // sequence)
                text = np.repeat(np.arange(len(sizes)), pieces)
                start = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * sequence
                length = np.minimum(sizes[text] - start, sequence)
                begin = first[text] + start
                spans = [ids[a : a + n] for a, n in zip(begin.tolist(), length.tolist(), strict=True)]
                crc = np.fromiter((zlib.crc32(s) for s in spans), dtype=np.int64, count=len(spans))
                columns = [keys.take(pa.array(row + text)), pa.array(start), pa.array(length), pa.array(crc), pa.array(sizes[text])]
                if with_ids:
                    # Pieces follow each other without gaps, so they share one array.
                    columns.append(pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, schema)


# --- patterns ----------------------------------------------------------------


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of pieces worth most within ``capacity`` (unbounded knapsack)."""
    price = np.full(capacity + 1, -np.inf)  # by size; a step may also stay empty
    price[sizes] = prices
    price[1] = max(price[1], 0.0)
    kind = np.full(capacity + 1, -1)
    kind[sizes] = np.where(prices > 0, np.arange(len(sizes)), -1)
    worth, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        values = price[1 : room + 1] + worth[room - 1 :: -1]
        choice[room] = best = int(values.argmax())
        worth[room] = values[best]
    choice += 1
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        size = int(choice[room])
        if kind[size] >= 0:
            pattern[kind[size]] += 1
        room -= size
    return float(worth[capacity]), pattern


def solve_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 2e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each.

    A revised simplex method that starts from one pattern per size. It ends
    within ``gap``, or within one sequence, of a lower bound on the optimum.
    """
    m = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1.0 / np.diag(basis))
    amount = inverse @ demand
    bound = 0.0
    for _ in range(40 * m):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(np.maximum(prices, 0), sizes, capacity)
        bound = max(bound, float(prices @ demand) / worth)
        if amount.sum() - bound <= max(gap * bound, 1.0) or worth <= 1 + 1e-9:
            break
        direction = inverse @ pattern
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = np.where(direction > 1e-9, amount / direction, np.inf)
        out = int(np.argmin(ratio))
        step = ratio[out]
        amount = np.maximum(amount - step * direction, 0)
        amount[out] = step
        inverse[out] /= direction[out]
        others = np.arange(m) != out
        inverse[others] -= np.outer(direction[others], inverse[out])
        basis[:, out] = pattern
    return basis.astype(np.int64), amount


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Whole patterns as (times used, {size: pieces}) that hold exactly the histogram's pieces."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram), dtype=np.int64)
    left = np.array([histogram[s] for s in sizes.tolist()], dtype=np.int64)
    patterns, amounts = solve_patterns(sizes, left.astype(float), capacity)
    plan = []
    for pattern, amount in zip(patterns.T, amounts, strict=True):
        held = pattern > 0
        times = min(int(amount + 1e-6), int((left[held] // pattern[held]).min()))
        if times > 0:
            left = left - times * pattern
            plan.append((times, {int(s): int(n) for s, n in zip(sizes[held], pattern[held], strict=True)}))
    # Rounding leaves at most one pattern's pieces for each size: largest first, each where it fits closest.
    rooms, fills = np.zeros(0, dtype=np.int64), []
    for size, count in zip(sizes[::-1].tolist(), left[::-1].tolist(), strict=True):
        for _ in range(count):
            fitting = np.where(rooms >= size, rooms, capacity + 1)
            k = int(np.argmin(fitting)) if len(rooms) else -1
            if k < 0 or fitting[k] > capacity:
                rooms, k = np.append(rooms, capacity), len(rooms)
                fills.append({})
            rooms[k] -= size
            fills[k][size] = fills[k].get(size, 0) + 1
    return plan + [(1, f) for f in fills]


# --- assignment --------------------------------------------------------------


def _ranked(pieces: DataFrame, size: Column) -> DataFrame:
    """Add ``size`` and ``rank``, 0 upwards within each size; a frequent size is ranked in parts."""
    pieces = pieces.withColumn("size", size).withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(_BUCKETS)).cast("int"))
    ahead = Window.partitionBy("size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("size", "bucket").count().select("size", "bucket", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("ahead"))
    inside = F.row_number().over(Window.partitionBy("size", "bucket").orderBy("doc_id", "start", "ids_crc32", "doc_tokens"))
    # At most one row for each size and bucket.
    return pieces.join(F.broadcast(starts), ["size", "bucket"]).withColumn("rank", F.col("ahead") + inside - 1).drop("bucket", "ahead")


def pack(docs: DataFrame, tokenizer_path: str, sequence: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their ``sequence_id`` and ``offset`` in it."""
    spark = docs.sparkSession
    pieces = settle(token_pieces(docs, tokenizer_path, sequence, with_ids), "packing")
    full, partial = pieces.where(F.col("length") == sequence), pieces.where(F.col("length") < sequence)
    size = F.ceil(F.col("length") / GRAIN).cast("int")
    histogram = {r[0]: r[1] for r in partial.groupBy(size.alias("size")).count().collect()}  # at most sequence / GRAIN rows
    rows, used, taken = [], 0, dict.fromkeys(histogram, 0)
    for times, pattern in plan_sequences(histogram, sequence // GRAIN):
        place = 0
        for s, n in pattern.items():
            rows.append((s, taken[s], taken[s] + times * n, n, used, place))
            taken[s] += times * n
            place += n
        used += times
    plan = spark.createDataFrame(rows, "size int, from_rank long, to_rank long, each long, first_sequence long, place long")
    nth = F.col("rank") - F.col("from_rank")
    inside = (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    ranked = _ranked(partial, size).alias("piece")
    slots = F.broadcast(plan.withColumnRenamed("size", "planned"))  # a few rows for each size
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    packed = (
        ranked.join(slots, (F.col("size") == F.col("planned")) & inside)
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(nth / F.col("each")))
        .withColumn("slot", F.col("place") + nth % F.col("each"))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .select(*pieces.columns, "sequence_id", "offset")
    )
    alone = full.withColumn("sequence_id", F.monotonically_increasing_id() + used).withColumn("offset", F.lit(0).cast("long"))
    return packed.unionByName(alone)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces packed ``with_ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))  # at most one sequence of tokens
    return packed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
