"""Finding the documents of flat token files that have no index.

Such a file is only a run of fixed-width token ids; a separator id closes each
document.  Blocks of a file are searched on their own, all ids at once.  A
document that began in an earlier block gets its start from a prefix scan over
the blocks' last separators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package


def scan_token_files(
    spark: SparkSession, path: str, separator: int, id_bytes: int = 2, block_ids: int = 1 << 20
) -> DataFrame:
    """One row per document in the files at ``path``: ``file``, ``document``, ``start``, ``n_tokens``, ``closed``.

    Ids are little-endian and unsigned, ``id_bytes`` wide.  ``document`` counts
    from 0 in its file, ``start`` is the position of its first token and
    ``n_tokens`` leaves the separator out, so two separators in a row enclose a
    document of 0 tokens.  Tokens after the last separator form a document that
    is not ``closed``.  An empty file has no documents; a file that ends within
    an id raises an error.  A file is read as one value, so it must be under 2 GB
    and fit in an executor.
    """
    if id_bytes not in (1, 2, 4):
        raise ValueError("ids are 1, 2 or 4 bytes wide")
    ship_package(spark)
    width = block_ids * id_bytes
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    blocks = files.select(
        F.col("path").alias("file"),
        "length",
        F.inline(
            F.transform(
                F.sequence(F.lit(0), (F.col("length") - 1).cast("int"), F.lit(width)),
                lambda at: F.struct(at.alias("at"), F.substr(F.col("content"), at + 1, F.lit(width)).alias("block")),
            )
        ),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, files = [], batch.column(0)
            for size, at, block in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3), strict=True):
                if size % id_bytes:
                    raise ValueError(f"a token file of {size} bytes ends within an id of {id_bytes} bytes")
                ids = np.frombuffer(block.as_buffer(), dtype=f"<u{id_bytes}")
                found = np.flatnonzero(ids == separator) + at // id_bytes
                n = size // id_bytes
                if at + len(ids) * id_bytes == size and (ids[-1] != separator):
                    found = np.append(found, n)  # the file ends where a separator would stand
                ends.append(found)
            yield pa.RecordBatch.from_arrays(
                [files, pa.array([n // id_bytes for n in batch.column(1).to_pylist()], pa.int64()), batch.column(2).cast(pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                names=["file", "ids", "at", "ends"],
            )

    found = blocks.mapInArrow(search, "file string, ids long, at long, ends array<long>")
    earlier = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.withColumns(
        {
            "before": F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(earlier) + 1, F.lit(0)),
            "first": F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)),
        }
    )
    start = lambda k: F.when(k == 0, F.col("before")).otherwise(F.get("ends", k - 1) + 1)
    document = lambda end, k: F.struct(
        (F.col("first") + k).alias("document"),
        start(k).alias("start"),
        (end - start(k)).alias("n_tokens"),
        (end < F.col("ids")).alias("closed"),
    )
    return stitched.select("file", F.inline(F.transform("ends", document)))
