"""Packing documents into training sequences of a fixed length.

Documents keep their order.  Within a partition their tokens form one stream,
and a dynamic program chooses where to cut it: at the end of a document, or,
for a penalty, at the end of a sentence.  It minimises padding plus penalties
over all ways to cut.  The best earlier cut for each position is the least
element of a sliding window, which a monotone queue gives in constant time.

Nothing is shuffled: each partition packs the rows it reads, in blocks of
bounded size.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ..session import ship_package
from .tokens import ID_BYTES, word_tokenizer

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
)
#: Penalties in tokens of padding: what ending a sequence there may cost instead.
SENTENCE_PENALTY = 4
WORD_PENALTY = 16
#: Sequences chosen at a time.
BLOCK_SEQUENCES = 256


def choose_cuts(points: list[int], penalties: list[int], length: int) -> list[int]:
    """The cuts of least padding plus penalties, as positions from ``points``.

    ``points`` rise from 0 by at most ``length``; ``penalties`` are theirs.
    The last cut lies less than ``length`` before the last point; what
    follows it is left for later.
    """
    # With paid[j] = cost[j] + points[j], a sequence from i to j makes paid[j] = paid[i] + length + penalties[j].
    paid, back, queue = [0], [0], deque([0])
    for j in range(1, len(points)):
        while points[j] - points[queue[0]] > length:
            queue.popleft()
        i = queue[0]
        paid.append(paid[i] + length + penalties[j])
        back.append(i)
        while queue and paid[queue[-1]] >= paid[j]:
            queue.pop()
        queue.append(j)
    last = min((j for j in range(len(points)) if points[j] > points[-1] - length), key=lambda j: (paid[j] - points[j], -j))
    cuts = []
    while last:
        cuts.append(points[last])
        last = back[last]
    return cuts[::-1]


def cut_points(ids: np.ndarray, doc_ends: np.ndarray, sentence_ends: np.ndarray, length: int) -> tuple[list[int], list[int]]:
    """Positions where a sequence may end, and the penalty of each.

    A sentence longer than an eighth of a sequence may also be cut inside, for a
    higher penalty.
    """
    ends = np.union1d(np.flatnonzero(sentence_ends[ids]) + 1, doc_ends)
    ends = np.concatenate(([0], ends[ends > 0]))
    longest, step = max(1, length // 8), max(1, length // 64)
    inner = [np.arange(ends[k] + step, ends[k + 1], step) for k in np.flatnonzero(np.diff(ends) > longest)]
    inside = np.concatenate(inner) if inner else np.empty(0, dtype=ends.dtype)
    points = np.concatenate((ends, inside))
    penalties = np.concatenate((np.full(len(ends), SENTENCE_PENALTY), np.full(len(inside), WORD_PENALTY)))
    penalties[np.isin(points, doc_ends)] = 0
    order = np.argsort(points, kind="stable")
    return points[order].tolist(), penalties[order].tolist()


def powers_of_two(n: int) -> list[int]:
    """Cuts that divide ``n`` tokens into sequences whose lengths are powers of two."""
    cuts, at = [], 0
    while at < n:
        at += 1 << ((n - at).bit_length() - 1)
        cuts.append(at)
    return cuts


class _Stream:
    """The tokens of a partition that are not yet in a sequence."""

    def __init__(self, length: int, sentence_ends: np.ndarray, first_sequence: int):
        self.length, self.sentence_ends, self.sequence = length, sentence_ends, first_sequence
        self.docs: list[tuple[int | None, int, int]] = []  # id, tokens before these, tokens in all
        self.parts: list[bytes] = []
        self.waiting = 0

    def add(self, doc_id: int | None, packed: bytes) -> None:
        n = len(packed) // ID_BYTES
        self.docs.append((doc_id, 0, n))
        self.parts.append(packed)
        self.waiting += n

    def pieces(self, last: bool) -> Iterator[pa.RecordBatch]:
        """The pieces of all sequences that can be chosen now; with ``last``, of every token."""
        data = b"".join(self.parts)
        ids = np.frombuffer(data, dtype="<u4")
        doc_ends = np.cumsum([total - before for _, before, total in self.docs])
        cuts = choose_cuts(*cut_points(ids, doc_ends, self.sentence_ends, self.length), self.length)
        if last:
            done = cuts[-1] if cuts else 0
            cuts += [done + c for c in powers_of_two(len(ids) - done)]
        if not cuts:
            return
        breaks = np.union1d(doc_ends[doc_ends < cuts[-1]], cuts)
        starts = np.concatenate(([0], breaks[:-1]))
        doc = np.searchsorted(doc_ends, starts, side="right")
        sequence = np.searchsorted(cuts, starts, side="right")
        doc_starts = np.concatenate(([0], doc_ends[:-1]))
        before = np.array([d[1] for d in self.docs])
        offsets = (np.concatenate((starts, breaks[-1:])) * ID_BYTES).astype("<i4")
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([self.docs[k][0] for k in doc], pa.int64()),
                pa.array(starts - doc_starts[doc] + before[doc], pa.int64()),
                pa.array(breaks - starts, pa.int64()),
                pa.array([self.docs[k][2] for k in doc], pa.int64()),
                pa.array(sequence + self.sequence, pa.int64()),
                pa.array(starts - np.concatenate(([0], cuts))[sequence], pa.int64()),
                pa.Array.from_buffers(pa.binary(), len(breaks), [None, pa.py_buffer(offsets), pa.py_buffer(data)]),
            ],
            names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )
        self.sequence += len(cuts)
        rest = int(np.searchsorted(doc_ends, cuts[-1], side="right"))
        inside = cuts[-1] - int(doc_starts[rest]) if rest < len(self.docs) else 0
        self.docs = self.docs[rest:]
        if self.docs:
            doc_id, done, total = self.docs[0]
            self.docs[0] = (doc_id, done + inside, total)
        self.parts = [data[cuts[-1] * ID_BYTES :]]
        self.waiting = len(self.parts[0]) // ID_BYTES


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096) -> DataFrame:
    """Packs every document of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id``; ``start`` and ``length``, its place
    among the tokens of the document; ``doc_tokens``, their number with the
    closing ``end_id``; ``sequence_id`` and ``offset``, its place in a sequence;
    ``ids``, its tokens as little-endian unsigned 32-bit integers.

    Each token lies in exactly one piece.  What is left at the end of a
    partition goes into sequences whose lengths are powers of two, which need
    no padding.  A control string of the vocabulary in a text keeps its own id.
    A null or empty text is a document of one token, ``end_id``.
    Rows that repeat are packed each time, an empty table gives no pieces, and
    other columns are ignored.  ``docs`` should come from storage, so that a
    partition that is computed again has the same rows in the same order.
    """
    if length < 1:
        raise ValueError("length must be positive")
    ship_package(docs.sparkSession)
    closing = int(end_id).to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer_path, control=True)
        stream = _Stream(length, words.sentence_ends(), TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                stream.add(doc_id, words.packed(text.as_py()) + closing)
                if stream.waiting >= BLOCK_SEQUENCES * length:
                    yield from stream.pieces(last=False)
        if stream.waiting:
            yield from stream.pieces(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)
