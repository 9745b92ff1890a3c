"""How far the sources of each language differ in the words they use.

Each language gets a vocabulary of its own: every term that enough of its
documents hold.  The exact term counts of the documents are summed by source,
as sparse entries, and the smoothed shares of two sources are compared over
blocks of terms whose partial distances are then added up.

All shares are integers, so the results do not depend on the order of addition.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..session import ship_package
from .tables import Workspace

#: By byte of UTF-8: ASCII letters in lower case, the rest of ASCII as spaces; other characters stay.
BYTES = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
#: Stands in every document, so that a language without terms has a vocabulary too; no term holds a space.
ALWAYS = " "
#: Added to each count; what a share of 1 is as an integer.
ADDED, SCALE = 5, 1_000_000_000
#: Terms compared at a time.
BLOCK = 1024


@F.arrow_udf(StringType())
def _spaced(texts: pa.Array) -> pa.Array:
    """The texts with :data:`BYTES` applied to all of them at once."""
    valid, offsets, data = texts.buffers()
    plain = pa.py_buffer((data.to_pybytes() if data else b"").translate(BYTES))
    return pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, plain], offset=texts.offset)


def terms(text: Column) -> Column:
    """The terms of a text in order: runs of letters and of anything beyond ASCII, with ASCII letters in lower case."""
    return F.array_remove(F.split(_spaced(text), " "), "")


def share(count: str, total: str, size: str) -> Column:
    """The smoothed share of a term, counted from 1; exact for any counts."""
    wide = f"cast({SCALE} as decimal(10, 0)) * cast({count} + {ADDED} as decimal(19, 0))"
    return F.expr(f"1 + ({wide}) div cast({total} + {ADDED} * {size} as decimal(19, 0))")


def _term_sums(rows: DataFrame, min_docs: int) -> tuple[DataFrame, int]:
    """``source``, ``term``, its number ``index`` and its ``count`` there, and how many terms the language keeps."""
    spark = rows.sparkSession
    model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=(1 << 31) - 1).fit(rows)
    vector = F.unwrap_udt("vector")
    entries = model.transform(rows).select("source", F.explode(F.arrays_zip(vector["indices"], vector["values"])).alias("e"))
    sums = entries.groupBy("source", F.col("e.indices").alias("index")).agg(F.sum("e.values").cast("long").alias("count"))
    known = model.vocabulary
    names = spark.createDataFrame(pa.table({"index": pa.array(range(len(known)), pa.int32()), "term": known}))
    return sums.join(names, "index").filter(F.col("term") != ALWAYS).select("source", "index", "term", "count"), len(known) - 1


def _distances(block: pd.DataFrame) -> pd.DataFrame:
    """Partial distances of all pairs of sources over the terms of one block.

    Rows without an index give each source's share of a term that it lacks.
    """
    absent = block[block["index"] < 0].sort_values("source")
    held = block[block["index"] >= 0]
    columns, at = np.unique(held["index"], return_inverse=True)
    shares = np.repeat(absent["share"].to_numpy()[:, None], len(columns), axis=1)
    names = absent["source"].to_numpy()
    shares[pd.Index(names).get_indexer(held["source"]), at] = held["share"]
    a, b = np.triu_indices(len(names), 1)
    sums = [np.abs(shares[k + 1 :] - shares[k]).sum(axis=1) for k in range(len(names) - 1)]
    part = np.concatenate(sums) if sums else np.empty(0, dtype=np.int64)
    return pd.DataFrame({"lang": block["lang"].iloc[0], "source": names[a], "item": names[b], "value": part})


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """How the sources of a language differ: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    Part ``pair`` lists every other source of the language by the distance
    between the two; part ``term`` the ``top`` terms that the source uses more than
    its language does.  Only terms in at least ``min_docs`` documents of the
    language count.

    A null text, lang or source is ''.  Sources without any term stand among the
    pairs; in a language without kept terms all distances are 0.  Repeated rows
    count each time, and an empty table gives no rows.  The vocabulary of a
    language passes through the driver; documents never do.
    """
    ship_package(docs.sparkSession)
    work = Workspace(docs.sparkSession, "divergence")
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = work.store(rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("docs")), "groups")
    large = groups.groupBy("lang").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
    langs = [r["lang"] for r in large.select("lang").orderBy("lang").collect()]
    tables, sizes = [], []
    if langs:
        number = F.array_position(F.lit(langs), F.col("lang")).cast("int")
        split = rows.select("source", F.array_append(terms(F.col("text")), F.lit(ALWAYS)).alias("terms"), number.alias("number")).filter("number > 0")
        split.write.partitionBy("number").parquet(f"{work.folder}/terms")
    for k, lang in enumerate(langs, 1):
        sums, size = _term_sums(work.spark.read.parquet(f"{work.folder}/terms/number={k}"), min_docs)
        tables.append(work.store(sums.withColumn("lang", F.lit(lang)), f"sums{k}"))
        sizes.append((lang, size))
    empty = work.spark.createDataFrame([], "source string, index int, term string, count long, lang string")
    sums = reduce(DataFrame.unionByName, tables, empty)
    kept = work.spark.createDataFrame(sizes, "lang string, size long").filter("size > 0")

    totals = sums.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = groups.join(totals, ["lang", "source"], "left").join(kept, "lang", "left").fillna(0).select("lang", "source", "total", "size")
    groups = work.store(groups, "totals")
    shares = work.store(sums.join(groups, ["lang", "source"]).withColumn("share", share("count", "total", "size")), "shares")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", F.col("part"), "item", "value", F.row_number().over(order).alias("rank")]
    whole = shares.groupBy("lang", "term", "size").agg(F.sum("count").alias("count"))
    all_terms = groups.groupBy("lang").agg(F.sum("total").alias("total"))
    whole = whole.join(all_terms, "lang").select("lang", "term", share("count", "total", "size").alias("usual"))
    more = shares.join(whole, ["lang", "term"]).withColumn("value", F.col("share") - F.col("usual")).filter("value > 0")
    more = more.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value").select(*columns).filter(F.col("rank") <= top)

    last = F.floor((F.col("size") - 1) / BLOCK).cast("int")
    absent = groups.filter("size > 0").select(
        "lang", "source", F.explode(F.sequence(F.lit(0), last)).alias("block"), F.lit(-1).alias("index"), share("0", "total", "size").alias("share")
    )
    held = shares.select("lang", "source", F.pmod("index", last + 1).alias("block"), "index", "share")
    partial = held.unionByName(absent).groupBy("lang", "block").applyInPandas(_distances, "lang string, source string, item string, value long")
    found = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = found.union(found.select("lang", "item", "source", "value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
    pairs = pairs.join(both, ["lang", "source", "item"], "left").fillna(0, ["value"]).withColumn("part", F.lit("pair"))
    return pairs.select(*columns).union(more)
