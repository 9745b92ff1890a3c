"""The roster collected from the feed as a stream that may arrive in parts.

Boxes have an order: an author seen in several goes to the first of them that
has room.  A name seen in a late box can therefore be claimed by an earlier one
as long as that is not full.  The job reads the feed once.  It keeps each
author's first sighting in each box and writes a roster line as soon as no
earlier box can still claim the name; these lines never change.  When the feed
is drained, the other places are given out as things stand, in a new version
that replaces the one before.

A box never needs more sightings than there are places in it and all boxes
before it, so what is kept does not grow with the feed.  Below the roster
folder lie ``sightings`` and ``settled``, in one partition per box and
micro-batch that is replaced whole if the micro-batch is repeated, and the
versions of ``open``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import QUOTA
from ..functions.ranking import top_n
from ..operators.collection import box_priorities, roster_priority
from ..operators.regions import tag_points
from ..operators.roster import roster_lines
from ..sources.sinks import path_exists, upsert_partitions, versions, write_table
from .feed_streams import _run, read_arrivals_stream

SIGHTINGS = "screen_name string, region string, idx long, priority int, batch long"
ROSTER = "idx bigint, region string, screen_name string"


def stored_lines(spark: SparkSession, folder: str) -> DataFrame | None:
    """The roster lines written so far with their box and micro-batch, or None if there are none."""
    if not path_exists(spark, folder):
        return None
    raw = spark.read.text(folder)
    if "box" not in raw.columns:
        return None
    scanned = raw.select(F.col("value").alias("line"), "box", "batch")
    parts = F.split(F.col("line"), ",", 3)
    return scanned.select(
        F.get(parts, 0).cast("bigint").alias("idx"),
        F.get(parts, 1).alias("region"),
        F.get(parts, 2).alias("screen_name"),
        F.col("box").cast("int").alias("box"),
        F.col("batch").cast("long").alias("batch"),
    )


def _sightings(spark: SparkSession, folder: str) -> DataFrame:
    if not path_exists(spark, f"{folder}/sightings"):
        return spark.createDataFrame([], SIGHTINGS)
    return spark.read.schema(SIGHTINGS).parquet(f"{folder}/sightings")


def stored_roster(spark: SparkSession, folder: str) -> DataFrame:
    """The roster as it stands: idx, region, screen_name."""
    settled = stored_lines(spark, f"{folder}/settled")
    settled = spark.createDataFrame([], ROSTER) if settled is None else settled.select("idx", "region", "screen_name")
    done = versions(spark, folder, "open")
    if not done:
        return settled
    open_places = spark.read.schema(ROSTER).parquet(f"{folder}/version={done[-1]}/open")
    # Lines may have been settled since, if a run was stopped before it gave out the open places.
    return settled.unionByName(open_places.join(settled, "screen_name", "left_anti"))


def keep_sightings(arrivals: DataFrame, batch_id: int, boxes: DataFrame, folder: str, quota: int) -> None:
    """Stores the authors that a micro-batch shows for the first time in a box which may need them."""
    known = _sightings(arrivals.sparkSession, folder).filter(F.col("batch") < batch_id)
    held = {r["priority"]: r["count"] for r in known.groupBy("priority").count().collect()}
    priorities = box_priorities(boxes)
    wanted = [p for k, p in enumerate(priorities, 1) if held.get(p, 0) < k * quota]
    public = arrivals.filter(~F.col("protected")).select("idx", "screen_name", "lon", "lat")
    seen = tag_points(public, boxes.filter(F.col("priority").isin(wanted)))
    firsts = seen.groupBy("priority", "region", "screen_name").agg(F.min("idx").alias("idx"))
    new = firsts.join(known.select("priority", "screen_name"), ["priority", "screen_name"], "left_anti")
    new = top_n(new, ["priority"], [F.col("idx")], quota * len(priorities)).withColumn("batch", F.lit(batch_id).cast("long"))
    upsert_partitions(new.select("screen_name", "region", "idx", "priority", "batch"), f"{folder}/sightings", ["priority", "batch"])


def settle_places(spark: SparkSession, batch_id: int, boxes: DataFrame, folder: str, quota: int) -> None:
    """Writes the roster lines that no later message can change, box by box up to the first with room."""
    lines = stored_lines(spark, f"{folder}/settled")
    before = None if lines is None else lines.filter(F.col("batch") != batch_id)
    held = {} if before is None else {r["box"]: r["count"] for r in before.groupBy("box").count().collect()}
    names = None if before is None else before.select("screen_name")
    for priority in box_priorities(boxes):
        room = quota - held.get(priority, 0)
        if not room:
            continue
        seen = _sightings(spark, folder).filter((F.col("priority") == priority) & (F.col("batch") <= batch_id))
        if names is not None:
            seen = seen.join(names, "screen_name", "left_anti")
        admitted = seen.orderBy("idx").limit(room).select("idx", "region", "screen_name").persist()
        written = roster_lines(admitted).withColumns({"box": F.lit(priority), "batch": F.lit(batch_id)})
        written.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("box", "batch").text(f"{folder}/settled")
        full = admitted.count() == room
        admitted.unpersist()
        if not full:
            break
        # A repeated micro-batch finds its own lines for later boxes, which it has yet to decide.
        lines = stored_lines(spark, f"{folder}/settled").filter((F.col("batch") != batch_id) | (F.col("box") <= priority))
        names = lines.select("screen_name")


def give_open_places(spark: SparkSession, boxes: DataFrame, folder: str, quota: int) -> None:
    """Stores who would get the places not yet settled if the feed ended here."""
    seen = _sightings(spark, folder)
    last = seen.agg(F.max("batch")).first()[0]
    if last is None or last in versions(spark, folder, "open"):
        return
    version = f"{folder}/version={last}"
    firsts = seen.withColumn("first_seq", F.col("idx"))
    roster = roster_priority(firsts, box_priorities(boxes), quota, lambda admitted: write_table(admitted, f"{version}/boxes"))
    settled = stored_lines(spark, f"{folder}/settled")
    if settled is not None:
        roster = roster.join(settled, "screen_name", "left_anti")
    roster.select("idx", "region", "screen_name").write.mode("overwrite").parquet(f"{version}/open")


def collect_roster_stream(
    spark: SparkSession,
    arrivals_folder: str,
    boxes: DataFrame,
    roster_folder: str,
    checkpoint_root: str,
    quota: int = QUOTA,
    state_partitions: int | None = None,
) -> DataFrame:
    """Takes in the numbered arrivals that are new and returns the roster over all of them.

    It equals the roster of a batch job over the same messages, in however many
    parts they arrived, as long as they arrived in order of their numbers.
    """

    def admit(batch: DataFrame, batch_id: int) -> None:
        keep_sightings(batch, batch_id, boxes, roster_folder, quota)
        settle_places(spark, batch_id, boxes, roster_folder, quota)

    _run(read_arrivals_stream(spark, arrivals_folder).writeStream.foreachBatch(admit), f"{checkpoint_root}/admission", True, state_partitions)
    give_open_places(spark, boxes, roster_folder, quota)
    return stored_roster(spark, roster_folder)
