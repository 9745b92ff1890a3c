"""Numbering and top-n helpers that stay distributed.

``number_rows`` gives 1-based consecutive numbers in the order of a unique
key without a window over the whole table (which would move every row into one
task).  Rows are cut into key-range buckets, numbered inside each bucket, and
shifted by the sizes of the buckets before them; the bucket-size table has one
row per bucket and is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(
    df: DataFrame,
    order_col: str,
    name: str,
    by: Sequence[str] = (),
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Adds ``name``: 1, 2, ... in ascending ``order_col`` within each ``by`` group.

    ``order_col`` must be a unique integer key within a group.  Buckets are
    ranges of ``bucket_width`` key values, so keys that run roughly densely
    (arrival counters, roster numbers) give buckets of similar size.
    """
    by = list(by)
    bucketed = df.withColumn("__nr_bucket", F.floor(F.col(order_col) / F.lit(bucket_width)))
    local = bucketed.withColumn(
        "__nr_local",
        F.row_number().over(Window.partitionBy(*by, "__nr_bucket").orderBy(order_col)),
    )
    sizes = bucketed.groupBy(*by, "__nr_bucket").agg(F.count(F.lit(1)).alias("__nr_n"))
    before = Window.partitionBy(*by).orderBy("__nr_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *by, "__nr_bucket", F.coalesce(F.sum("__nr_n").over(before), F.lit(0)).alias("__nr_offset")
    )
    if not by:
        # One row per bucket: bounded by the key range over the bucket width.
        offsets = F.broadcast(offsets)
    return (
        local.join(offsets, [*by, "__nr_bucket"])
        .withColumn(name, (F.col("__nr_offset") + F.col("__nr_local")).cast("long"))
        .drop("__nr_bucket", "__nr_local", "__nr_offset")
    )


def running_total(
    df: DataFrame, order: Sequence[Column], weight: Column, name: str, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Adds ``name``: the sum of ``weight`` over all rows that come earlier in ``order``.

    The order may use several columns of any type, with nulls.  Rows are dealt
    to ranges whose borders Spark samples, summed inside their range, and
    shifted by the totals of the ranges before it (one row per range,
    broadcast).  ``store`` writes the dealt rows and returns them read back, so
    that both sums see the same ranges.
    """
    dealt = store(df.withColumn("__rt_weight", weight).repartitionByRange(*order).withColumn("__rt_range", F.spark_partition_id()))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy("__rt_range").agg(F.sum("__rt_weight").alias("__rt_total"))
    ranges = ranges.select("__rt_range", F.coalesce(F.sum("__rt_total").over(before.orderBy("__rt_range")), F.lit(0)).alias("__rt_offset"))
    within = F.coalesce(F.sum("__rt_weight").over(before.partitionBy("__rt_range").orderBy(*order)), F.lit(0))
    return (
        dealt.withColumn("__rt_within", within)
        .join(F.broadcast(ranges), "__rt_range")
        .withColumn(name, F.col("__rt_offset") + F.col("__rt_within"))
        .drop("__rt_weight", "__rt_range", "__rt_within", "__rt_offset")
    )


GROUP_LIMIT_CONF = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    n: int | None,
    rank_name: str = "rank",
    dense: bool = False,
    salts: int = 64,
) -> DataFrame:
    """Keeps the first ``n`` rows of each group in ``order`` and adds their rank.

    With ``n`` up to Spark's window group-limit threshold (1,000 by default)
    the optimizer cuts each group to ``n`` rows on the map side before the
    shuffle, so a hot group costs no more than a cold one.  Above it, the
    group is first cut to ``n`` rows within each of ``salts`` hash slices of
    its rows, so no task ranks more than ``n * salts`` rows of one group; a
    row within the first ``n`` of its group is within the first ``n`` of its
    slice, so the result is the same.  ``dense`` ranks ties equally, which
    keeps distinct values when rows repeat.
    """
    rank = F.dense_rank() if dense else F.row_number()
    threshold = int(df.sparkSession.conf.get(GROUP_LIMIT_CONF, "1000"))
    if n is not None and n > threshold and salts > 1:
        salt = F.pmod(F.hash(*[F.col(c) for c in df.columns]), F.lit(salts))
        sliced = df.withColumn("__top_salt", salt)
        part = sliced.withColumn(
            "__top_rank", rank.over(Window.partitionBy(*by, "__top_salt").orderBy(*order))
        ).filter(F.col("__top_rank") <= F.lit(n))
        df = part.drop("__top_salt", "__top_rank")
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn(rank_name, rank.over(w))
    if n is not None:
        out = out.filter(F.col(rank_name) <= F.lit(n))
    return out
