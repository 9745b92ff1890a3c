"""Streaming jobs over a folder of input tables, run until the feed is drained.

Each job replays ``feed_messages`` as a stream (trigger ``availableNow``),
keeps its checkpoints and outputs below the job folder of that input, and
returns the final output read back as a table.  Running a job again resumes
from its checkpoints: with no new input it changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import QUOTA, job_dir
from ..sources.sinks import is_folder, stored_bytes
from ..sources.tables import read_table, table_path
from ..streaming import feed_streams as fst
from ..streaming import live_roster as live
from ..streaming import roster_stream as rst


#: Bytes of feed files for which a query gets a shuffle and state partition.
PARTITION_BYTES = 32 << 20


def _parts(spark: SparkSession, tables_dir: str) -> int:
    """Shuffle and state partitions: one per core of the cluster, and more for a large feed.

    A query keeps the number it first starts with, when some executors may not
    have joined yet, so what a task reads must not depend on the cores alone.
    """
    size = stored_bytes(spark, table_path(tables_dir, "feed_messages"))
    return max(spark.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed table as a stream, whether it is one file or a folder of them."""
    path = table_path(tables_dir, "feed_messages")
    if is_folder(spark, path):
        return fst.read_feed_stream(spark, path)
    return fst.read_feed_stream(spark, tables_dir, glob="feed_messages.parquet")


def _boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geo_boxes")


def _ingest(spark: SparkSession, tables_dir: str) -> str:
    work = job_dir(spark, tables_dir, "stream_ingest")
    fst.ingest_feed(_feed(spark, tables_dir), work, f"{work}/_checkpoint", state_partitions=_parts(spark, tables_dir))
    return work


def stream_tag_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = job_dir(spark, tables_dir, "stream_tag_regions")
    fst.stream_tag_regions(_feed(spark, tables_dir), _boxes(spark, tables_dir), work, f"{work}/_checkpoint", state_partitions=_parts(spark, tables_dir))
    return spark.read.parquet(f"{work}/tagged").select("seq", "priority", "region", "screen_name", "lon", "lat")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = job_dir(spark, tables_dir, "stream_quarantine")
    fst.stream_quarantine(_feed(spark, tables_dir), f"{work}/quarantine", f"{work}/_checkpoint", state_partitions=_parts(spark, tables_dir))
    return spark.read.parquet(f"{work}/quarantine").select("seq", "received_at", "reason", "value")


def stream_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    ingest = _ingest(spark, tables_dir)
    work = job_dir(spark, tables_dir, "stream_first_seen")
    arrivals = fst.read_arrivals_stream(spark, f"{ingest}/arrivals")
    fst.stream_first_seen(arrivals, _boxes(spark, tables_dir), f"{work}/first_seen", f"{work}/_checkpoint", state_partitions=_parts(spark, tables_dir))
    return spark.read.parquet(f"{work}/first_seen")


def stream_cap_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream_first_seen(spark, tables_dir)
    first = job_dir(spark, tables_dir, "stream_first_seen")
    work = job_dir(spark, tables_dir, "stream_cap_per_region")
    firsts = spark.readStream.schema(fst.FIRST_SEEN).parquet(f"{first}/first_seen")
    fst.stream_cap_per_region(firsts, f"{work}/capped", f"{work}/_checkpoint", QUOTA, state_partitions=_parts(spark, tables_dir))
    return spark.read.parquet(f"{work}/capped")


def stream_region_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    ingest = _ingest(spark, tables_dir)
    work = job_dir(spark, tables_dir, "stream_region_hourly_volume")
    arrivals = fst.read_arrivals_stream(spark, f"{ingest}/arrivals")
    fst.stream_region_hourly_volume(arrivals, _boxes(spark, tables_dir), f"{work}/counts", f"{work}/_checkpoint", state_partitions=_parts(spark, tables_dir))
    return spark.read.parquet(f"{work}/counts")


def stream_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = job_dir(spark, tables_dir, "stream_feed_quality")
    fst.stream_feed_quality(_feed(spark, tables_dir), _boxes(spark, tables_dir), f"{work}/counts", f"{work}/_checkpoint", state_partitions=_parts(spark, tables_dir))
    return spark.read.parquet(f"{work}/counts")


def collect_roster_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ingest = _ingest(spark, tables_dir)
    work = job_dir(spark, tables_dir, "collect_roster_stream")
    return rst.collect_roster_stream(
        spark, f"{ingest}/arrivals", _boxes(spark, tables_dir), f"{work}/roster", f"{work}/_checkpoint", QUOTA, _parts(spark, tables_dir)
    ).select("idx", "region", "screen_name")


def collect_roster_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roster as a collector fills it from a running feed, one region after the other."""
    work = job_dir(spark, tables_dir, "collect_roster_live")
    live.collect_roster_live(_feed(spark, tables_dir), _boxes(spark, tables_dir), work, f"{work}/_checkpoint", QUOTA, state_partitions=_parts(spark, tables_dir))
    return live.live_roster(spark, work)
