"""Finds passages that repeat across documents and chooses which copies to remove.

Passages repeat in two ways:

* A run of ``RUN`` equal words or more is found wherever it lies, inside a line or
  across lines. Every window of ``RUN`` words has a seed, the run of ``SEED`` words
  in it with the smallest hash, so equal windows have equal seeds. Only windows
  whose seed occurs twice are compared. Windows that follow each other are joined
  to stretches. The first occurrence of each window stays.
* A line may also repeat with small edits. Each line is a paragraph, a set of
  five-word shingles. MinHash values in bands bring similar paragraphs together; the
  bands are tuned so that a pair at the threshold is missed less than once in a
  thousand times. Paragraphs that share a band are compared exactly (see
  ``regions``), and connected paragraphs form a cluster. The first occurrence
  stays, the others are removals.

Every removal has an earlier original, so what both ways remove together still
stands somewhere. A line that repeats word for word may be reported by both.

Equal paragraphs are one node, so a line in very many documents costs no more than
any other. Paragraphs under ``MIN_WORDS`` words are left alone. Case does not matter.
Null and empty texts have no passages. Repeated rows count as repeated passages.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.llm.columns import broadcast_if_small, settle
from tvpulse.llm.components import connected_components
from tvpulse.llm.regions import BITS, join_regions
from tvpulse.llm.shingle_join import pair_distances
from tvpulse.llm.wordhash import find_words, merged, mix, run_hashes, shingles, text_slices

WIDTH = 5
SIMILARITY = 0.8
MIN_WORDS = 30
ROWS = 3  #: MinHash values in a band
MISS = 1e-3
MAX_BROADCAST = 2_000_000
RUN = 50  #: equal words that make a passage
COMMON = 1000  #: places above which a run is joined by broadcast
SEED = 25  #: words of a window's seed
FILTER_LONGS = 1 << 21  #: size of the filter of repeated seeds; more seeds let more windows through, never fewer


def bands_for(similarity: float, rows: int = ROWS, miss: float = MISS) -> int:
    """Bands needed so that a pair of this similarity shares none with chance ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - similarity**rows))


def line_hash(data: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def paragraph_shingles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, line number, first word, words, hash of the bytes, shingles, first shingle) of all long enough lines."""
    for row, data, offsets in text_slices(column):
        lines = merged(offsets, np.flatnonzero(data == 10) + 1, len(data))
        if len(lines) < 2:
            continue
        words = find_words(data, lines, lower=True)
        counts = np.diff(words.first)
        hashes, begin = shingles(words.hashes(), words.first, WIDTH)
        long = np.flatnonzero(counts >= MIN_WORDS)
        if not len(long):
            continue
        text = np.searchsorted(offsets, lines[long], "right") - 1
        top = np.searchsorted(lines, offsets[text])
        sizes = np.diff(begin)[long]
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(begin[long] - first[:-1], sizes) + np.arange(first[-1])
        own = np.array([line_hash(data[a:b]) for a, b in zip(lines[long].tolist(), lines[long + 1].tolist(), strict=True)], dtype=np.int64)
        yield row + text, long - top, words.first[long] - words.first[top], counts[long], own, hashes[at], first


def distinct_sets(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct members of consecutive sets, where each set starts, and one number for equal sets."""
    hashes = hashes.copy()
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.append(True, hashes[1:] != hashes[:-1])
    new[first[:-1]] = True
    first = np.concatenate([[0], np.cumsum(np.add.reduceat(new.astype(np.int64), first[:-1]))])
    members = hashes[new]
    ids = mix(np.add.reduceat(mix(members), first[:-1]) ^ np.diff(first).astype(np.uint64))
    return members, first, ids.view(np.int64)


def _parities(members: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The parity sketches (see ``regions``) of consecutive sets, one row each."""
    residue = (members % np.uint64(BITS)).astype(np.int64)
    byte = np.repeat(np.arange(len(first) - 1) * (BITS // 8), np.diff(first)) + (residue >> 3)
    flags = np.zeros((len(first) - 1) * (BITS // 8), dtype=np.uint8)
    np.bitwise_xor.at(flags, byte, (128 >> (residue & 7)).astype(np.uint8))
    return flags.view(np.int64).reshape(len(first) - 1, -1)


def _lists(values: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def paragraphs(docs: DataFrame) -> DataFrame:
    """One row per paragraph with its set's ``id``, ``size``, band values and parity sketch, and the hash of its bytes."""
    bands = bands_for(SIMILARITY)
    factors = mix(np.arange(1, bands * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, number, word, counts, own, hashes, first in paragraph_shingles(batch["text"]):
                members, first, ids = distinct_sets(hashes, first)
                least = np.stack([np.minimum.reduceat(members * f, first[:-1]) for f in factors], axis=1).reshape(len(rows), bands, ROWS)
                values = mix(mix(least[:, :, 0] + np.arange(bands, dtype=np.uint64)) + least[:, :, 1]) + least[:, :, 2]
                numbers = [pa.array(x.astype(np.int64)) for x in (number, word, counts, own, ids, np.diff(first))]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows)), *numbers, _lists(values.view(np.int64)), _lists(_parities(members, first))],
                    ["doc_id", "line", "word", "n_words", "line_hash", "id", "size", "bands", "parity"],
                )

    schema = "doc_id long, line long, word long, n_words long, line_hash long, id long, size long, bands array<long>, parity array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, schema)


def _chosen_lines(column: pa.Array, known: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(shingles, first shingle) of the lines whose hash is in ``known``, or of all long enough lines."""
    if known is None:
        yield from (found[-2:] for found in paragraph_shingles(column))
        return
    for _, data, offsets in text_slices(column):
        lines = merged(offsets, np.flatnonzero(data == 10) + 1, len(data))
        long = np.flatnonzero(np.diff(lines) >= 2 * MIN_WORDS - 1)  # bytes that so many words take at least
        own = np.array([line_hash(data[a:b]) for a, b in zip(lines[long].tolist(), lines[long + 1].tolist(), strict=True)], dtype=np.int64)
        kept = long[np.isin(own, known)]
        if len(kept):
            ends = np.concatenate([[0], np.cumsum(lines[kept + 1] - lines[kept])])
            words = find_words(np.concatenate([data[lines[i] : lines[i + 1]] for i in kept.tolist()]), ends, lower=True)
            yield shingles(words.hashes(), words.first, WIDTH)


def _paragraph_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The shingle sets of the paragraphs in ``wanted`` (``id`` and ``line_hash``); other lines are only hashed."""
    known = None
    if wanted.count() <= MAX_BROADCAST:
        known = docs.sparkSession.sparkContext.broadcast(np.unique(wanted.select("line_hash").toArrow()["line_hash"].to_numpy()))

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes, first in _chosen_lines(batch["text"], known.value if known else None):
                members, first, ids = distinct_sets(hashes, first)
                sets = pa.ListArray.from_arrays(first.astype(np.int32), members.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(ids), sets], ["id", "set"])

    return docs.select("text").mapInArrow(collect, "id long, set array<long>").join(wanted, "id", "left_semi").dropDuplicates(["id"])


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that occur more than once, with or without edits."""
    found = settle(paragraphs(docs), "passages")
    nodes = found.groupBy("id").agg(*[F.first(c).alias(c) for c in ("size", "bands", "parity", "line_hash")])
    nodes = settle(nodes, "passages")

    def measure(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        wanted = settle(nodes.select("id", "line_hash").join(ids, "id"), "passages")
        return pair_distances(pairs, settle(_paragraph_sets(docs, wanted), "passages"))

    links = join_regions(nodes.select(F.explode("bands").alias("region"), "id", "size"), nodes, measure, round(1 - SIMILARITY, 9) + 1e-9)
    clusters = connected_components(links).toDF("id", "cluster")
    grouped = settle(found.select("doc_id", "line", "word", "n_words", "id").join(clusters, "id", "left").withColumn("cluster_id", F.coalesce("cluster", "id")), "passages")
    place = F.struct("doc_id", "line")
    repeated = grouped.groupBy("cluster_id").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    return grouped.join(repeated, "cluster_id").select("doc_id", "line", "word", "n_words", "cluster_id", (place != F.col("first")).alias("remove"))


def _first_least(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the first smallest value in each window of ``width`` values."""
    at, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        have += step
    return at


def _windows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, line number, first word, hash, seed, position of the seed) of all windows of ``RUN`` words."""
    for row, data, offsets in text_slices(column):
        words = find_words(data, offsets, lower=True)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        at = np.flatnonzero(np.arange(len(text)) + RUN <= words.first[text + 1])
        if not len(at):
            continue
        hashes, text = words.hashes(), text[at]
        seeds = run_hashes(hashes, SEED)
        seeded = _first_least(seeds, RUN - SEED + 1)[at]
        breaks = np.flatnonzero(data == 10)
        line = np.searchsorted(breaks, words.starts[at]) - np.searchsorted(breaks, offsets)[text]
        yield row + text, line, at - words.first[text], run_hashes(hashes, RUN)[at], seeds[seeded], seeded


def _repeated_seeds(docs: DataFrame) -> np.ndarray:
    """Bits of all seeds that occur at two places or more."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *_, seeds, seeded in _windows(batch["text"]):
                once = seeds[np.append(True, seeded[1:] != seeded[:-1])]
                yield pa.RecordBatch.from_arrays([pa.array(once.view(np.int64))], ["seed"])

    seeds = docs.select("text").mapInArrow(collect, "seed long").groupBy("seed").agg(F.count("*").alias("places")).where("places > 1")
    slot = F.shiftright("seed", 6).bitwiseAND(F.lit(FILTER_LONGS - 1))
    held = seeds.groupBy(slot.alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(seed & 63 as int)))").alias("bits"))
    held = settle(held, "passages").toArrow()  # FILTER_LONGS rows at most
    bits = np.zeros(FILTER_LONGS, dtype=np.int64)
    bits[held["slot"].to_numpy()] = held["bits"].to_numpy()
    return bits.view(np.uint64)


def _overlaps(doc: str, word: str) -> Column:
    """Whether a place lies inside the first copy of its run."""
    return F.col(doc).eqNullSafe(F.col("first_doc_id")) & (F.col(word) - F.col("first_word")).between(1, RUN - 1)


def _with_first(windows: DataFrame) -> DataFrame:
    """The windows whose run has several places, with its first place.

    Runs at very many places are few and reach their windows by broadcast, so no task gathers one.
    """
    place = F.struct("doc_id", "word")
    runs = windows.groupBy("run").agg(F.count("*").alias("copies"), F.min(place).alias("first"), F.max(place).alias("last")).where("copies > 1")
    runs = runs.select("run", "copies", *[F.col(end)[c].alias(f"{end}_{c}") for end in ("first", "last") for c in ("doc_id", "word")])
    # Inside one document, a copy counts from where its original ends.
    runs = settle(runs.where(~_overlaps("last_doc_id", "last_word")).drop("last_doc_id", "last_word"), "passages")
    common = broadcast_if_small(runs.where(F.col("copies") > COMMON), F.lit(64))
    rest = windows.join(common, "run", "left_anti").join(runs.where(F.col("copies") <= COMMON), "run")
    return windows.join(common, "run").union(rest)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Stretches of ``RUN`` words or more that occur more than once, word for word."""
    known = docs.sparkSession.sparkContext.broadcast(_repeated_seeds(docs))

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, line, word, run, seeds, _ in _windows(batch["text"]):
                bits = known.value[(seeds >> np.uint64(6)) & np.uint64(FILTER_LONGS - 1)]
                held = np.flatnonzero(bits >> (seeds & np.uint64(63)) & np.uint64(1))
                numbers = [pa.array(x[held].astype(np.int64)) for x in (line, word)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(rows[held])), *numbers, pa.array(run[held].view(np.int64))], ["doc_id", "line", "word", "run"]
                )

    windows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(collect, "doc_id long, line long, word long, run long")
    placed = _with_first(settle(windows, "passages")).where(~_overlaps("doc_id", "word"))
    same = F.col("doc_id").eqNullSafe(F.col("first_doc_id")) & (F.col("word") == F.col("first_word"))
    placed = placed.select("doc_id", "line", "word", "first_doc_id", "first_word", (~same).alias("remove"))

    source = ["doc_id", "first_doc_id", "remove"]
    island = F.col("word") - F.dense_rank().over(Window.partitionBy(*source).orderBy("word"))
    stretches = placed.withColumn("island", island).groupBy(*source, "island")
    found = settle(
        stretches.agg(F.min("line").alias("line"), F.min("word").alias("word"), F.max("word").alias("end"), F.min_by("first_word", "word").alias("first_word")),
        "passages",
    )
    kept = found.where("not remove").select(F.col("doc_id").alias("kept_id"), F.col("word").alias("kept_word"), F.col("end").alias("kept_end"))
    holds = F.col("first_doc_id").eqNullSafe(F.col("kept_id")) & F.col("first_word").between(F.col("kept_word"), F.col("kept_end"))
    cluster = F.xxhash64("kept_id", "kept_word").alias("cluster_id")
    return found.join(kept, holds).select("doc_id", "line", "word", (F.col("end") - F.col("word") + RUN).alias("n_words"), cluster, "remove")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages that occur more than once, and the copies to remove.

    A passage starts in ``line`` of ``doc_id``, at ``word`` of the whole text, and has
    ``n_words``. Passages of one ``cluster_id`` are copies; ``remove`` is false for
    the first.
    """
    return repeated_runs(docs).union(repeated_lines(docs))
