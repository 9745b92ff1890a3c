"""The roster file: scan, quarantine bad lines, clean, select, batch, merge.

A roster is headerless text, one ``idx,region,screen_name`` line per admitted
user.  Files written by hand or by several collector runs carry blanks, case
changes, carriage returns, a stray header, repeated lines and extra fields;
the scan keeps every line and the cleaning step decides what is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BATCH_SIZE, MAX_BATCHES
from ..functions.ranking import number_rows, top_n


def _strip(c):
    """Trims white space of every kind, carriage returns included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def read_roster(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: line, idx, region, screen_name, n_fields."""
    fields = F.transform(F.split(F.col("line"), ",", -1), _strip)
    first = F.get(F.col("_f"), 0)
    idx = F.when(first.rlike(r"^-?[0-9]+$"), first.try_cast("bigint"))
    return (
        lines.filter(_strip(F.col("line")) != F.lit(""))
        .withColumn("_f", fields)
        .select(
            "line",
            idx.alias("idx"),
            F.get(F.col("_f"), 1).alias("region"),
            F.get(F.col("_f"), 2).alias("screen_name"),
            F.size("_f").cast("int").alias("n_fields"),
        )
    )


def roster_line_errors(scanned: DataFrame) -> DataFrame:
    """Lines that cannot name a user, or carry extra fields, with the first reason."""
    reason = (
        F.when(F.col("idx").isNull(), F.lit("not_a_number"))
        .when(F.col("n_fields") < 3, F.lit("too_few_fields"))
        .when((F.col("region") == "") | (F.col("screen_name") == ""), F.lit("empty_field"))
        .when(F.col("n_fields") > 3, F.lit("extra_fields"))
    )
    return scanned.select("line", reason.alias("reason")).filter(F.col("reason").isNotNull())


def clean_roster(scanned: DataFrame) -> DataFrame:
    """One entry per (lower-cased region, screen_name), keeping the smallest idx."""
    usable = scanned.filter(
        F.col("idx").isNotNull()
        & F.col("region").isNotNull()
        & F.col("screen_name").isNotNull()
        & (F.col("region") != "")
        & (F.col("screen_name") != "")
    )
    return (
        usable.groupBy(F.lower("region").alias("region"), "screen_name")
        .agg(F.min("idx").alias("idx"))
        .select("idx", "region", "screen_name")
    )


def filter_roster_regions(roster: DataFrame, regions: Sequence[str]) -> DataFrame:
    """Roster entries of the named regions, names compared without case."""
    wanted = sorted({r.lower() for r in regions})
    return roster.filter(F.lower("region").isin(wanted))


def assign_batches(
    roster: DataFrame, batch_size: int = BATCH_SIZE, max_batches: int | None = MAX_BATCHES
) -> DataFrame:
    """Numbers each region's users from 0 by idx and cuts them into batches.

    Users past the last batch are dropped.  With ``max_batches`` set, each
    region keeps at most ``batch_size * max_batches`` rows, and the optimizer
    applies that limit before the shuffle; unset, the numbering runs over
    idx-range buckets so no region has to sit in one task.
    """
    if max_batches is None:
        numbered = number_rows(roster, "idx", "_n", by=["region"])
        numbered = numbered.withColumn("position", F.col("_n") - 1)
    else:
        limit = batch_size * max_batches
        numbered = top_n(roster, ["region"], [F.col("idx")], limit, rank_name="_n")
        numbered = numbered.withColumn("position", (F.col("_n") - 1).cast("long"))
    return numbered.select(
        "region",
        "screen_name",
        "idx",
        "position",
        F.floor(F.col("position") / F.lit(batch_size)).cast("int").alias("batch_no"),
    )


def take_batch(roster: DataFrame, region: str, n: int = BATCH_SIZE) -> DataFrame:
    """The ``n`` entries of one region with the smallest idx."""
    one = roster.filter(F.lower("region") == F.lit(region.lower()))
    return one.orderBy("idx").limit(n).select("idx", "region", "screen_name")


def roster_region_sizes(scanned: DataFrame) -> DataFrame:
    """Lines, distinct users and repeats per lower-cased region."""
    rows = scanned.filter(
        F.col("idx").isNotNull() & F.col("region").isNotNull() & F.col("screen_name").isNotNull()
    )
    return (
        rows.groupBy(F.lower("region").alias("region"))
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.countDistinct("screen_name").alias("n_users"),
            F.min("idx").alias("min_idx"),
            F.max("idx").alias("max_idx"),
        )
        .select(
            "region",
            "n_lines",
            "n_users",
            (F.col("n_lines") - F.col("n_users")).alias("n_repeats"),
            "min_idx",
            "max_idx",
        )
    )


def merge_roster_runs(stored: DataFrame, new_run: DataFrame) -> DataFrame:
    """Upserts a collection run into a stored roster without repeating a user.

    A (region, screen_name) pair already stored keeps its idx and source; a pair
    only in the new run is added with source ``new``.  ``stored`` may already
    carry a ``source`` column (a previous merge); otherwise its rows are
    ``stored``.  Merging the same run twice changes nothing.
    """
    if "source" not in stored.columns:
        stored = stored.withColumn("source", F.lit("stored"))
    stored = stored.select("idx", "region", "screen_name", "source")
    fresh = (
        new_run.select("idx", "region", "screen_name")
        .join(stored.select("region", "screen_name"), ["region", "screen_name"], "left_anti")
        .withColumn("source", F.lit("new"))
        .select("idx", "region", "screen_name", "source")
    )
    return stored.unionByName(fresh)


def roster_lines(roster: DataFrame) -> DataFrame:
    """Headerless ``idx,region,screen_name`` text lines, no quoting or spaces."""
    return roster.select(
        F.concat_ws(",", F.col("idx").cast("string"), "region", "screen_name").alias("line")
    )
