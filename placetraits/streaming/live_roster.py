"""The roster collected from a running feed, one region at a time.

Boxes take turns in ascending priority.  A box admits every new public author
seen in it until it holds its quota; the next one starts with the message after
that, which may lie in the middle of a micro-batch.  What a box admits goes
into a ``box=<priority>/batch=<id>`` folder of the roster, replaced whole if the
micro-batch is repeated.

The stored roster is the only state: it tells whose turn it is, how many names
are missing, and after which message the turn began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import QUOTA
from ..operators.regions import tag_points, usable_boxes
from ..operators.roster import roster_lines
from .feed_streams import ingest_feed
from .roster_stream import stored_lines


def live_roster(spark: SparkSession, out: str) -> DataFrame:
    """The users admitted so far: idx, region, screen_name."""
    stored = stored_lines(spark, f"{out}/roster")
    if stored is None:
        return spark.createDataFrame([], "idx bigint, region string, screen_name string")
    return stored.select("idx", "region", "screen_name")


def admit_arrivals(arrivals: DataFrame, batch_id: int, boxes: DataFrame, folder: str, quota: int) -> None:
    """Gives the boxes their turns over one micro-batch of numbered arrivals."""
    spark = arrivals.sparkSession
    stored = stored_lines(spark, folder)
    names, held, began = None, {}, 0
    if stored is not None:
        stored = stored.filter(F.col("batch") != batch_id)
        names = stored.select("screen_name")
        held = {r["box"]: (r["n"], r["last"]) for r in stored.groupBy("box").agg(F.count(F.lit(1)).alias("n"), F.max("idx").alias("last")).collect()}
    public = arrivals.filter(~F.col("protected")).select("idx", "screen_name", "lon", "lat")
    sights = tag_points(public, boxes).select("priority", "region", "idx", "screen_name").persist()
    for box in usable_boxes(boxes).select("priority").orderBy("priority").collect():
        priority = box["priority"]
        n, last = held.get(priority, (0, 0))
        if n < quota:
            seen = sights.filter((F.col("priority") == priority) & (F.col("idx") > began))
            if names is not None:
                seen = seen.join(names, "screen_name", "left_anti")
            new = seen.groupBy("region", "screen_name").agg(F.min("idx").alias("idx")).orderBy("idx").limit(quota - n)
            lines = roster_lines(new).withColumns({"box": F.lit(priority), "batch": F.lit(batch_id)})
            lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("box", "batch").text(folder)
            stored = stored_lines(spark, folder)
            added = None if stored is None else stored.filter((F.col("box") == priority) & (F.col("batch") == batch_id))
            count, last = (0, None) if added is None else added.agg(F.count(F.lit(1)), F.max("idx")).first()
            if n + count < quota:
                break
            names = added.select("screen_name") if names is None else names.union(added.select("screen_name"))
        began = last
    sights.unpersist()


def collect_roster_live(
    feed: DataFrame,
    boxes: DataFrame,
    out: str,
    checkpoint: str,
    quota: int = QUOTA,
    available_now: bool = True,
    state_partitions: int | None = None,
):
    """Numbers the feed, sets bad messages aside and admits users, micro-batch by micro-batch.

    Messages must arrive in ascending ``seq``.  With ``available_now`` unset the
    query keeps running until it is stopped; started again with the same
    folders, it goes on where it was, also in the middle of a turn.
    """

    def admit(arrivals: DataFrame, batch_id: int) -> None:
        admit_arrivals(arrivals, batch_id, boxes, f"{out}/roster", quota)

    return ingest_feed(feed, out, checkpoint, available_now, state_partitions, admit)
