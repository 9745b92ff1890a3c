"""Dealing records out to weighted shards by rendezvous hashing.

Every shard draws a score for a record from the hash of the record's key and
the shard's number; the best score wins.  Scores do not depend on the other
shards, so a new shard takes rows only into itself and a lost shard's rows
spread over those that stay.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of a shard that are numbered on their own.
SLICES = 64


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of ``key``, in proportion to the positive ``weights``.

    The draw of a shard is exponential with its weight as the rate, and the
    least draw wins.  Null keys all fall in one shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("at least one shard is needed, and weights must be positive")
    drawn = []
    for shard, weight in weights.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(int(shard))), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        drawn.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(int(shard)).alias("shard")))
    return F.array_min(F.array(*drawn))["shard"]


def shard_records(df: DataFrame, key: str, weights: Mapping[int, float]) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's place in its shard, counted from 0 without gaps.

    Slots are counted in slices of each shard, so no task orders a whole
    shard; the table of slice sizes has at most ``len(weights) * SLICES`` rows
    and is broadcast.  Rows with equal keys share a shard and get slots of their
    own.  Columns named ``shard`` or ``slot`` are replaced; an empty table stays
    empty.
    """
    by, cut = F.col(f"`{key}`"), F.pmod(F.xxhash64(F.col(f"`{key}`"), F.lit("slice")), F.lit(SLICES))
    dealt = df.drop("shard", "slot") if key not in ("shard", "slot") else df
    dealt = dealt.withColumns({"__shard": rendezvous_shard(by, weights), "__slice": cut})
    before = Window.partitionBy("__shard").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("__shard", "__slice").agg(F.count(F.lit(1)).alias("__rows"))
    firsts = sizes.select("__shard", "__slice", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__first"))
    within = F.row_number().over(Window.partitionBy("__shard", "__slice").orderBy(by))
    return (
        dealt.withColumn("__within", within)
        .join(F.broadcast(firsts), ["__shard", "__slice"])
        .withColumns({"shard": F.col("__shard"), "slot": F.col("__first") + F.col("__within") - 1})
        .drop("__shard", "__slice", "__first", "__within")
    )
