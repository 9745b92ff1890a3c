"""Removing long passages that stand more than once in a corpus.

The texts are dealt into blocks.  Each block orders the hashes of its own
passages once; the ordered lists of all blocks are then merged range by range,
and each block is told which of its passages other blocks have too.  Nothing
but these answers comes back, one bit per passage.

This happens twice.  The first merge compares a sample of shorter passages,
chosen by their content.  A long passage can only repeat if all the sampled
ones inside it do, so the second merge has to compare few of all positions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import Workspace, broadcast_if_small
from .words import mixed

PASSAGE = 400
#: Length of the passages compared first; one position in so many has one.
SAMPLED, SPACING = 160, 32
BLOCK_BYTES = 1 << 20
#: Passages of which the merge has one range of hashes; a task takes up to 100 bytes for each.
RANGE_PASSAGES = 2 << 20
#: Bytes of answers that are sent to every executor at most.
BROADCAST_BYTES = 64 << 20
_FACTOR = 0x5851F42D4C957F2D
_VALUES = np.random.default_rng(9).integers(1 << 63, size=256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    factors = (np.full(n, f, dtype=np.uint64) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    return tuple(np.cumprod(f) for f in factors)


def passage_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position at which so many are left."""
    if len(data) < length:
        return np.empty(0, dtype=np.uint64)
    up, down = _powers(1 << (len(data) - 1).bit_length())
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(_VALUES[data] * up[: len(data)])))
    return mixed((sums[length:] - sums[:-length]) * down[: len(data) - length + 1])


class Block:
    """Texts side by side, with the passages that lie within one of them."""

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        self.ends = np.cumsum([len(t) for t in texts])
        self.room = np.repeat(self.ends, [len(t) for t in texts]) - np.arange(len(self.data))

    def sampled(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the sampled passages."""
        hashes = passage_hashes(self.data, SAMPLED)
        at = np.flatnonzero((hashes % np.uint64(SPACING) == 0) & (self.room[: len(hashes)] >= SAMPLED))
        return at, hashes[at]

    def long(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the long passages in which every sampled one is ``repeated``."""
        hashes = passage_hashes(self.data, PASSAGE)
        single = self.sampled()[0][~repeated]
        change = np.zeros(len(self.data) + 2, dtype=np.int32)
        np.add.at(change, np.maximum(single - (PASSAGE - SAMPLED), 0), 1)
        np.add.at(change, single + 1, -1)
        at = np.flatnonzero((np.cumsum(change)[: len(hashes)] == 0) & (self.room[: len(hashes)] >= PASSAGE))
        return at, hashes[at]

    def removed(self, starts: np.ndarray) -> np.ndarray:
        """Which bytes lie in a long passage that starts at one of ``starts``."""
        change = np.zeros(len(self.data) + 1, dtype=np.int32)
        change[starts] += 1
        change[starts + PASSAGE] -= 1
        return np.cumsum(change)[:-1] > 0


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one by one, as a batch may hold many blocks."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pylist()[0]


def _answered(hashes: np.ndarray, answers: bytes | None) -> np.ndarray:
    """Which of a block's passages repeat, in the block itself or by the merge's answers."""
    _, number, n = np.unique(hashes, return_inverse=True, return_counts=True)
    elsewhere = np.unpackbits(np.frombuffer(answers or b"", dtype=np.uint8))[: len(n)]
    return ((n > 1) | (elsewhere == 1))[number]


def _merge_range(frame: pd.DataFrame) -> pd.DataFrame:
    """For each block, which of its hashes in this range another block has too."""
    lists = [np.frombuffer(h, dtype="<u8") for h in frame["hashes"]]
    _, number, n = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    shared = np.split((n > 1)[number], np.cumsum([len(x) for x in lists])[:-1])
    return pd.DataFrame({"block": frame["block"], "part": frame["part"], "bits": [x.astype(np.uint8).tobytes() for x in shared]})


def _merged(blocks: DataFrame, passages: Callable[[Block, dict], np.ndarray], ranges: int, work: Workspace, name: str) -> DataFrame:
    """``blocks`` with a column ``name``: a bit for each different hash of ``passages``, in order."""
    columns = blocks.columns
    bounds = [(k << 64) // ranges for k in range(1, ranges)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.array(bounds, dtype=np.uint64)
        for row in _rows(batches):
            own = np.unique(passages(Block(row["texts"]), row))
            parts = np.split(own, np.searchsorted(own, edges))
            kept = [(row["block"], k, p.astype("<u8").tobytes()) for k, p in enumerate(parts) if len(p)]
            if kept:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*kept, strict=True)], names=["block", "part", "hashes"])

    dealt = blocks.mapInArrow(deal, "block long, part long, hashes binary")
    answers = dealt.groupBy("part").applyInPandas(_merge_range, "block long, part long, bits binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(np.frombuffer(b"".join(p["bits"] for p in parts), dtype=np.uint8)).tobytes() for parts in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], names=["block", name])

    gathered = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "bits"))).alias("parts"))
    answers = work.store(gathered.mapInArrow(pack, f"block long, {name} binary"), name)
    size = answers.agg(F.coalesce(F.sum(F.octet_length(name)), F.lit(0))).first()[0]
    return blocks.join(F.broadcast(answers) if size <= BROADCAST_BYTES else answers, "block", "left").select(*columns, name)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Takes out of every text each byte of a 400-byte string that also starts anywhere else.

    Texts are seen as UTF-8; null counts as empty.  Strings are judged on the
    texts as given, within the same one too, and never cross from one text to
    another.  Returns one row per row of ``docs`` (doc_id, text): ``doc_id``;
    ``n_bytes``; ``spans``, the removed (start, end) without gaps between them;
    ``kept``, the bytes that stay, which may end within a character.

    Only the first of equal texts is compared; the others are repeats as a whole.  A block takes about 80
    bytes of memory per byte of text, and a text is never divided, so texts
    beyond some 10 MB need larger executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = Workspace(spark, "repeats")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    copied = texts.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first")).filter("copies > 1")
    copied = broadcast_if_small(work.store(copied, "copied"))
    marked = texts.join(copied, "text_hash", "left")
    alone = F.col("first").isNull() | F.col("first").eqNullSafe(F.col("doc_id"))
    single = marked.filter(alone).select("doc_id", "text", F.coalesce("copies", F.lit(1)).alias("copies"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int | None, bytes, int]] = []
        numbers = count(TaskContext.get().partitionId() << 32)

        def block() -> pa.RecordBatch:
            keys, texts, copies = zip(*held, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([next(numbers)]), pa.array([keys], pa.list_(pa.int64())), pa.array([texts], pa.list_(pa.binary())), pa.array([copies], pa.list_(pa.int64()))],
                names=["block", "keys", "texts", "copies"],
            )

        size = 0
        for batch in batches:
            for key, text, copies in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                held.append((key, text.as_py().encode(), copies))
                size += len(held[-1][1])
                if size >= BLOCK_BYTES:
                    yield block()
                    held, size = [], 0
        if held:
            yield block()

    blocks = work.store(single.mapInArrow(gather, "block long, keys array<long>, texts array<binary>, copies array<long>"), "blocks")
    total = blocks.agg(F.sum(F.aggregate("texts", F.lit(0).cast("long"), lambda n, t: n + F.octet_length(t)))).first()[0] or 0

    def ranges(spacing: int) -> int:
        return math.ceil((total + 1) / spacing / RANGE_PASSAGES)

    def long(block: Block, row: dict) -> tuple[np.ndarray, np.ndarray]:
        return block.long(_answered(block.sampled()[1], row["sampled"]))

    blocks = _merged(blocks, lambda block, row: block.sampled()[1], ranges(SPACING), work, "sampled")
    blocks = _merged(blocks, lambda block, row: long(block, row)[1], ranges(1), work, "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            block = Block(row["texts"])
            at, hashes = long(block, row)
            removed = block.removed(at[_answered(hashes, row["long"])])
            spans, kept, start = [], [], 0
            for text, copies, end in zip(row["texts"], row["copies"], block.ends.tolist(), strict=True):
                own = removed[start:end] if copies == 1 or len(text) < PASSAGE else np.ones(len(text), dtype=bool)
                edges = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])))).tolist()
                spans.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
                kept.append(block.data[start:end][~own].tobytes())
                start = end
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["keys"], pa.int64()), pa.array([len(t) for t in row["texts"]], pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "spans", "kept"],
            )

    result = blocks.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    data = F.encode("text", "UTF-8")
    copies = marked.filter(~alone).select("doc_id", F.octet_length(data).cast("long").alias("n_bytes"), data.alias("data"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))
    repeated = F.col("n_bytes") >= PASSAGE
    return result.union(
        copies.select("doc_id", "n_bytes", F.when(repeated, whole).otherwise(F.slice(whole, 1, 0)), F.when(repeated, F.lit(b"")).otherwise(F.col("data")))
    )
