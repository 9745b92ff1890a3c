"""Similarity join of documents by the Jaccard index of their word shingles.

The join follows chosen paths.  All sets start in one bucket.  A bucket is
split on a sampled token, so that sets that share the token stay together;
a small bucket is compared by brute force.  Similar sets may be parted, so the
whole is repeated in independent runs until the target recall is reached.

Tokens are sampled from a min-hash sketch of each set, which makes the chance
that two sets agree on a token equal to their similarity.  What sketches
bring together is then compared exactly, shingle by shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .components import components, local_components
from .tables import Workspace, broadcast_if_small
from .words import STEP, WordHashes, mixed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.99
#: Tokens in a sketch.
SKETCH = 64
#: Most splits of one path; what is still together then is alike or shares a long passage.
DEPTH = 3
#: Sets in a bucket that is compared at once.
BUCKET = 256
#: Sets of one group that a task compares with as many others.
BLOCK = 512
#: How far an estimate from sketches may lie below the similarity asked for: three standard deviations.
SLACK = 3 * math.sqrt(SIMILARITY * (1 - SIMILARITY) / SKETCH)
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(1 << 62, size=SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(1 << 63, size=SKETCH, dtype=np.uint64)


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the different runs of five words, regardless of case.

    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint32)
    h = hashes.of(words)
    width = min(SHINGLE_WORDS, len(words))
    run = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        run = run * STEP + h[k : k + len(run)]
    return np.unique((mixed(run) >> np.uint64(32)).astype(np.uint32))


def sketch(found: np.ndarray) -> np.ndarray:
    """The least of the shingles under each of ``SKETCH`` hash functions."""
    least = np.full(SKETCH, np.iinfo(np.uint32).max, dtype=np.uint32)
    spread = mixed(found.astype(np.uint64) + np.uint64(1))
    for at in range(0, len(found), 2048):
        drawn = (spread[at : at + 2048, None] * _FACTORS + _TERMS) >> np.uint64(32)
        least = np.minimum(least, drawn.min(axis=0).astype(np.uint32))
    return least


def paths(sketches: np.ndarray, runs: int) -> np.ndarray:
    """For each sketch and run the buckets that it passes, as numbers.

    The bucket decides which token splits it next.
    """
    at = np.arange(len(sketches))
    out = np.empty((len(sketches), runs, DEPTH), dtype=np.uint64)
    for run in range(runs):
        node = np.full(len(sketches), run + 1, dtype=np.uint64)
        for level in range(DEPTH):
            token = (mixed(node * STEP) >> np.uint64(20)) % np.uint64(SKETCH)
            node = mixed(node * STEP + (token << np.uint64(32)) + sketches[at, token.astype(int)])
            out[:, run, level] = node
    return out.view(np.int64)


def linked_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets have at least that Jaccard index; a set is not linked with itself."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = n[token] > 1  # other tokens add nothing to an intersection
    owner, token = owner[shared], token[shared]
    columns = np.cumsum(n > 1) - 1
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    token = columns[token]
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    width = 8192
    for first in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        lo, hi = np.searchsorted(token, (first, first + width))
        held = np.zeros((len(sets), width), dtype=np.float32)
        held[owner[lo:hi], token[lo:hi] - first] = 1
        common += held @ held.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    linked &= common > 0
    np.fill_diagonal(linked, False)
    return linked


def _described(docs: DataFrame, runs: int) -> DataFrame:
    """Each document's set: a number for it, its sketch, paths and shingles; and a hash of the text."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, row = WordHashes(), TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = [shingles(t.as_py(), hashes) for t in part.column(1)]
                sketches = np.array([sketch(s) for s in sets])
                passed = paths(sketches, runs)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).cast(pa.int64()),
                        pa.array(np.arange(row, row + len(part))),
                        pa.array(np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64)),
                        pa.array([s.tobytes() for s in sketches], pa.binary()),
                        pa.array([list(p) for p in passed], pa.list_(pa.list_(pa.int64()))),
                        pa.array([s.tobytes() for s in sets], pa.binary()),
                        part.column(2),
                    ],
                    names=["doc_id", "row", "set_id", "sketch", "paths", "shingles", "text_hash"],
                )
                row += len(part)

    schema = "doc_id long, row long, set_id long, sketch binary, paths array<array<long>>, shingles binary, text_hash long"
    return docs.select("doc_id", "text", F.xxhash64("text")).mapInArrow(describe, schema)


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links each set of a bucket to the first of those it is connected with by their sketches."""
    for batch in batches:
        a, b = [], []
        for ids, sketches in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            known = np.frombuffer(b"".join(sketches), dtype="<u4").reshape(len(ids), SKETCH)
            alike = np.array([(known == own).mean(axis=1) for own in known]) >= SIMILARITY - SLACK
            for k, first in enumerate(local_components(alike)):
                if k != first:
                    a.append(ids[first])
                    b.append(ids[k])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _candidates(sets: DataFrame, work: Workspace) -> DataFrame:
    """Links (a, b) that connect all sets whose sketches look alike in some bucket."""
    waiting = sets.select("set_id", F.explode("paths").alias("path"))
    for level in range(DEPTH):
        placed = waiting.select("set_id", "path", F.get("path", F.lit(level)).alias("node"))
        sizes = placed.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("set_id").alias("first")).filter("n > 1")
        placed = work.store(placed.join(sizes, "node").select("set_id", "path", "node", "n", "first"), f"level{level}")
        small = placed.filter(F.col("n") <= BUCKET).select("set_id", "node")
        buckets = small.join(sets.select("set_id", "sketch"), "set_id").groupBy("node").agg(F.collect_list(F.struct("set_id", "sketch")).alias("held"))
        compared = buckets.select("held.set_id", "held.sketch").mapInArrow(_compare_buckets, "a long, b long")
        work.store(compared.distinct(), f"candidates/level={level}")
        waiting = placed.filter(F.col("n") > BUCKET).select("set_id", "path", "first")
        if waiting.isEmpty():
            break
    # Sets that agree on every token drawn from them are compared exactly, whatever their sketches say.
    rest = waiting.select(F.col("first").alias("a"), F.col("set_id").alias("b"))
    return work.spark.read.parquet(f"{work.folder}/candidates").select("a", "b").union(rest).distinct()


def _compare_exactly(frame: pd.DataFrame) -> pd.DataFrame:
    """How many documents each set of two blocks is linked with, and the first set it is connected with."""
    linked = linked_pairs([np.frombuffer(s, dtype="<u4") for s in frame["shingles"]], SIMILARITY)
    side = frame["block"].to_numpy()
    if frame["low"].iat[0] != frame["high"].iat[0]:
        linked &= side[:, None] != side[None, :]
    ids = frame["set_id"].to_numpy()
    return pd.DataFrame({"set_id": ids, "first": ids[local_components(linked)], "n_links": linked @ frame["copies"].to_numpy()})


def _classes(docs: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """The described rows of ``docs``, and for each set its ``component``, copies and links."""
    ship_package(docs.sparkSession)
    runs = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**DEPTH))
    rows = work.store(_described(docs, runs), "documents")
    counted = rows.groupBy("set_id").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc"))
    counted = work.store(counted, "counted")
    sets = work.store(rows.select("row", "sketch", "paths").join(counted, "row"), "sets")

    groups = components(_candidates(sets, work), f"{work.folder}/groups")
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    grouped = groups.withColumnRenamed("node", "set_id").join(sizes, "component").withColumn("block", block)
    wanted = work.store(grouped.join(counted.select("set_id", "row", "copies"), "set_id"), "wanted")
    held = rows.select("row", "shingles").join(broadcast_if_small(wanted), "row")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = held.select("component", "set_id", "copies", "shingles", "block", other).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )
    compared = dealt.groupBy("component", "low", "high").applyInPandas(_compare_exactly, "set_id long, first long, n_links long")
    compared = work.store(compared, "compared")

    classes = components(compared.select(F.col("first").alias("a"), F.col("set_id").alias("b")), f"{work.folder}/classes").toDF("set_id", "component")
    links = compared.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    classed = counted.join(classes, "set_id", "left").join(links, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    return rows, classed


def similar_documents(docs: DataFrame) -> DataFrame:
    """The class of near-duplicates of every document of ``docs`` (doc_id, text), and its number of links.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    index of 0.8 or more.  Linked documents, and those linked with them in turn,
    form a class.  Returns one row per row of ``docs``: ``doc_id``; ``class_id``,
    the least ``doc_id`` of the class; ``n_links``, the number of other documents
    it is linked with, copies included.

    Texts without words are copies of each other.  Copies are compared once, so
    their number does not matter.  A large group is compared in blocks, and no
    task or row holds its pairs.  Other columns are ignored.
    """
    rows, classed = _classes(docs, Workspace(docs.sparkSession, "similar"))
    named = classed.groupBy("component").agg(F.min("first_doc").alias("class_id"))
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    labels = classed.join(named, "component").select("set_id", "class_id", n_links.alias("n_links"))
    return rows.select("doc_id", "set_id").join(labels, "set_id").select("doc_id", "class_id", "n_links")


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates, the one with the least ``doc_id``.

    A null ``doc_id`` comes last.  All columns stay.  Rows that share a ``doc_id`` are told apart by their text,
    and among equal rows one stays.
    """
    work = Workspace(docs.sparkSession, "similar")
    rows, classed = _classes(docs, work)
    told_apart = rows.groupBy("set_id", "doc_id", "text_hash").agg((F.count(F.lit(1)) > 1).alias("repeated"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "repeated")).alias("row")
    of_sets = told_apart.groupBy("set_id").agg(least).join(classed.select("set_id", "component"), "set_id")
    keep = work.store(of_sets.groupBy("component").agg(F.min("row").alias("row")).select("row.*"), "kept")
    keep = keep.select(*(F.col(c).alias(f"__{c}") for c in ("doc_id", "text_hash", "repeated")))
    kept = docs.join(keep, (F.xxhash64(docs["text"]) == F.col("__text_hash")) & docs["doc_id"].eqNullSafe(F.col("__doc_id")))
    once = kept.filter("__repeated").dropDuplicates(["__doc_id", "__text_hash"])
    return kept.filter("not __repeated").union(once).select(docs.columns)
