"""From the tagged feed to a roster of public authors per region.

Two admission policies:

* ``priority`` (the collector's own rule): boxes fill in ascending priority;
  each takes the first ``quota`` public authors, ordered by their first
  sighting in that box, who were not admitted by an earlier box.  A user who
  missed one box's quota can still join a later box.
* ``first_seen``: each author belongs to the box of their first public
  sighting anywhere; each box keeps its first ``quota`` authors.  One pass, for
  many boxes.

Names compare case-sensitively, so ``Ann`` and ``ann`` are two users, and a
protected message never admits its author.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MAX_BROADCAST_ROWS, QUOTA
from ..functions.ranking import top_n
from .messages import DEFAULT_BUCKET_WIDTH, number_arrivals
from .regions import MAX_LITERAL_BOXES, first_box_test, tag_points, usable_boxes, valid_box_rows


def sightings(parsed: DataFrame, boxes: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Public usable messages inside a valid box, with their arrival number.

    One row per (message, box): seq, idx, priority, region, screen_name, post_id,
    created_at, lon, lat.
    """
    numbered = number_arrivals(parsed, bucket_width)
    public = numbered.filter(F.col("protected") == F.lit(False)).select(
        "seq", "idx", "screen_name", "post_id", "created_at", "lon", "lat"
    )
    return tag_points(public, boxes)


def first_seen_users(sights: DataFrame) -> DataFrame:
    """Each author's first public sighting in any box; two boxes: lower priority.

    ``sights`` has a row per (message, box).  Rows are ordered by (seq,
    priority); see :func:`first_seen_from_messages` for the single-row form.
    """
    first = F.min(F.struct("seq", "priority", "region", "idx")).alias("f")
    return sights.groupBy("screen_name").agg(first).select(
        "screen_name",
        F.col("f.seq").alias("first_seq"),
        F.col("f.idx").alias("idx"),
        F.col("f.priority").alias("priority"),
        F.col("f.region").alias("region"),
    )


def first_seen_from_messages(parsed: DataFrame, boxes: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """:func:`first_seen_users` computed from messages with one row each.

    Each public message is labelled with its lowest-priority box by an inlined
    test, so no row is duplicated and the per-author minimum is a hash
    aggregate of fixed-width columns (``min_by``).  The box name is looked up
    afterwards from the small box table.
    """
    rows = valid_box_rows(boxes, MAX_LITERAL_BOXES)
    if rows is None:
        raise ValueError(f"more than {MAX_LITERAL_BOXES} valid boxes to inline")
    numbered = number_arrivals(parsed, bucket_width).filter(F.col("protected") == F.lit(False))
    labelled = numbered.select("screen_name", "seq", "idx", first_box_test(rows).alias("priority")).filter(
        F.col("priority").isNotNull()
    )
    firsts = labelled.groupBy("screen_name").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("idx", "seq").alias("idx"),
        F.min_by("priority", "seq").alias("priority"),
    )
    names = parsed.sparkSession.createDataFrame([(r["priority"], r["region"]) for r in rows], "priority int, region string")
    return firsts.join(F.broadcast(names), "priority").select("screen_name", "first_seq", "idx", "priority", "region")


def cap_per_region(first_seen: DataFrame, quota: int | None = QUOTA) -> DataFrame:
    """The first ``quota`` users of each region by first sighting, with rank."""
    ranked = top_n(first_seen, ["region"], [F.col("first_seq")], quota)
    return ranked.select(
        "region", "screen_name", "first_seq", F.col("rank").cast("long").alias("rank"), "idx", "priority"
    )


def roster_first_seen(first_seen: DataFrame, quota: int | None = QUOTA) -> DataFrame:
    """The first-seen policy roster from :func:`first_seen_users` rows."""
    capped = cap_per_region(first_seen, quota)
    return capped.select("idx", "region", "screen_name")


def first_seen(parsed: DataFrame, boxes: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """First sightings, by the single-row path when the boxes can be inlined."""
    if valid_box_rows(boxes, MAX_LITERAL_BOXES) is not None:
        return first_seen_from_messages(parsed, boxes, bucket_width)
    return first_seen_users(sightings(parsed, boxes, bucket_width))


def first_sighting_per_box(sights: DataFrame) -> DataFrame:
    """One row per (box, author): the author's first sighting in that box."""
    return sights.groupBy("priority", "region", "screen_name").agg(
        F.min("seq").alias("first_seq"), F.min_by("idx", "seq").alias("idx")
    )


def roster_priority(
    per_box: DataFrame,
    priorities: list[int],
    quota: int = QUOTA,
    persist=None,
) -> DataFrame:
    """Fills boxes in the given priority order, skipping users admitted earlier.

    ``per_box`` is :func:`first_sighting_per_box` output, ideally stored (and
    partitioned by priority) so each step reads one box.  ``persist`` stores
    the users that a box admits and returns them read back (for example
    ``DataFrame.checkpoint``), so no step repeats an earlier one.  At most
    ``quota * len(priorities)`` users are admitted; they are broadcast into
    the anti-join when that bound is small.
    """
    admitted = None
    small = quota * max(1, len(priorities)) <= MAX_BROADCAST_ROWS
    for p in priorities:
        cand = per_box.filter(F.col("priority") == F.lit(p))
        if admitted is not None:
            names = admitted.select("screen_name")
            cand = cand.join(F.broadcast(names) if small else names, "screen_name", "left_anti")
        take = cand.orderBy("first_seq").limit(quota).select("idx", "region", "screen_name")
        if persist is not None:
            take = persist(take)
        admitted = take if admitted is None else admitted.unionByName(take)
    if admitted is None:
        spark = per_box.sparkSession
        return spark.createDataFrame([], "idx bigint, region string, screen_name string")
    return admitted


def box_priorities(boxes: DataFrame) -> list[int]:
    """Priorities of the valid boxes, ascending.

    The priority policy takes one step per box; for thousands of boxes the
    first-seen policy, a single pass, is the faster one.
    """
    rows = usable_boxes(boxes).select("priority").distinct().orderBy("priority").collect()
    return [r["priority"] for r in rows]


def users_in_several_regions(sights: DataFrame) -> DataFrame:
    """Authors seen in two or more valid boxes, boxes listed by priority."""
    grouped = sights.groupBy("screen_name").agg(
        F.sort_array(F.collect_set(F.struct("priority", "region"))).alias("_boxes"),
        F.count(F.lit(1)).alias("n_sightings"),
    )
    return grouped.filter(F.size("_boxes") >= 2).select(
        "screen_name",
        F.size("_boxes").cast("long").alias("n_regions"),
        F.transform("_boxes", lambda b: b["region"]).alias("regions"),
        "n_sightings",
    )


def policy_roster_diff(priority_roster: DataFrame, first_seen_roster: DataFrame) -> DataFrame:
    """(region, user) pairs present under exactly one policy, with the side."""
    a = priority_roster.select("region", "screen_name").distinct().withColumn("_a", F.lit(True))
    b = first_seen_roster.select("region", "screen_name").distinct().withColumn("_b", F.lit(True))
    both = a.join(b, ["region", "screen_name"], "full_outer")
    return both.filter(F.col("_a").isNull() | F.col("_b").isNull()).select(
        "region",
        "screen_name",
        F.when(F.col("_b").isNull(), F.lit("priority_only")).otherwise(F.lit("first_seen_only")).alias("side"),
    )
