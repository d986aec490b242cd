"""Token counts of whole texts under a SentencePiece BPE model.

The tokenizer is compiled into a transducer over text segments. The model
writes each space as a mark (U+2581) and no piece continues past a mark that
follows other text, so pieces never cross from one segment into the next. A segment is
a word with the spaces before it, less the first one. The transducer's state is
the segment read so far; the transition that completes a segment emits that
segment's token count. Transitions are compiled when a segment first occurs.

A chunk of text acts on the state as a map: it completes the segment it was
handed, emits the count of its inner segments, and hands on its last piece of
text. Such maps compose associatively, so texts longer than a chunk are read in
chunks and combined by a scan, with memory bounded by the chunk.

Null text is empty and has no tokens.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tvpulse.llm.vocabulary import UnitTable
from tvpulse.llm.wordhash import SLICE_BYTES, text_slices

SPACE = 32


def mark_positions(data: np.ndarray) -> np.ndarray:
    """Spaces that end a segment: those after anything but a space or a mark itself."""
    space = data == SPACE
    ends = space.copy()
    ends[:1] = False
    ends[1:] &= ~space[:-1]
    at = np.flatnonzero(ends)
    written = (at >= 3) & (data[at - 1] == 0x81) & (data[at - 2] == 0x96) & (data[at - 3] == 0xE2)
    return at[~written]


@dataclass(frozen=True)
class ChunkMap:
    """What a chunk does: ``head`` ends the open segment, ``tail`` begins the next.

    ``tail`` is None when no segment ends within the chunk.
    """

    head: bytes
    tokens: int
    tail: bytes | None


class Transducer:
    """Counts tokens segment by segment."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.table = UnitTable(self._emissions)

    def _emissions(self, segments: list[str]) -> list[list[int]]:
        # An empty segment is a lone mark at the end of a text: one piece.
        counts = map(len, self.library.encode(segments, num_threads=1))
        return [[n if s else 1] for s, n in zip(segments, counts, strict=True)]

    def emit(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slots = self.table.lookup(data, starts, ends)
        return self.table.pool[self.table.begins[slots]].astype(np.int64)

    def count_texts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each of several texts that lie one after the other."""
        if not len(data):
            return np.zeros(len(offsets) - 1, dtype=np.int64)
        filled = np.flatnonzero(np.diff(offsets))
        marks = mark_positions(data)
        text = np.searchsorted(offsets, marks, "right") - 1
        inner = offsets[text] != marks
        marks, text = marks[inner], text[inner]
        starts = np.concatenate([offsets[filled], marks + 1])
        # A mark that ends a text opens an empty segment where the next text starts.
        text = np.concatenate([filled, text])
        order = np.lexsort((starts, text))
        starts, text = starts[order], text[order]
        ends = np.append(starts[1:] - 1, offsets[-1])
        last = np.append(text[1:] != text[:-1], True)
        ends[last] = offsets[text[last] + 1]
        return np.bincount(text, self.emit(data, starts, ends), len(offsets) - 1).astype(np.int64)

    def read_chunk(self, chunk: bytes, before: bytes) -> ChunkMap:
        """The map of one chunk; ``before`` holds up to three bytes ahead of it in its text."""
        data = np.frombuffer(before + chunk, dtype=np.uint8)
        marks = mark_positions(data)
        marks = marks[marks >= len(before)]
        if not len(marks):
            return ChunkMap(chunk, 0, None)
        tokens = int(self.emit(data, marks[:-1] + 1, marks[1:]).sum()) if len(marks) > 1 else 0
        return ChunkMap(data[len(before) : marks[0]].tobytes(), tokens, data[marks[-1] + 1 :].tobytes())

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.tail is None:
            return ChunkMap(a.head + b.head, b.tokens, b.tail)
        if b.tail is None:
            return ChunkMap(a.head, a.tokens, a.tail + b.head)
        return ChunkMap(a.head, a.tokens + b.tokens + self._one(a.tail + b.head), b.tail)

    def _one(self, segment: bytes) -> int:
        return self._emissions([segment.decode()])[0][0]

    def count_long(self, text: np.ndarray, chunk_bytes: int = SLICE_BYTES) -> int:
        """Tokens of one text, read chunk by chunk."""
        cuts = range(0, len(text), chunk_bytes)
        maps = (self.read_chunk(text[i : i + chunk_bytes].tobytes(), text[max(i - 3, 0) : i].tobytes()) for i in cuts)
        whole = functools.reduce(self.compose, maps, ChunkMap(b"", 0, None))
        if whole.tail is None:
            return self._one(whole.head) if whole.head else 0
        return self._one(whole.head) + whole.tokens + self._one(whole.tail)


@functools.lru_cache(maxsize=1)
def _transducer(model: bytes) -> Transducer:
    return Transducer(model)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document, by the model file at ``model_path``."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())  # one model file, a few megabytes at most

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(model.value)
        for batch in batches:
            tokens, sizes = np.zeros(len(batch), dtype=np.int64), np.zeros(len(batch), dtype=np.int64)
            for row, data, offsets in text_slices(batch["text"]):
                rows = slice(row, row + len(offsets) - 1)
                sizes[rows] = np.diff(offsets)
                long = len(data) > 2 * SLICE_BYTES
                tokens[rows] = transducer.count_long(data) if long else transducer.count_texts(data, offsets)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
