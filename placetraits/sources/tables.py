"""Input tables, one Parquet dataset per name inside a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "feed_messages",
    "geo_boxes",
    "roster_lines",
    "timeline_pages",
    "score_responses",
    "score_attempts",
    "lexicon",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recorded feed: seq, received_at, value."""
    return read_table(spark, tables_dir, "feed_messages").select("seq", "received_at", "value")


def read_roster_text(spark: SparkSession, path: str) -> DataFrame:
    """Roster lines from headerless text files (any Hadoop-compatible path)."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_message_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw feed messages from text files with one message per line (column ``value``)."""
    return spark.read.text(path).select("value")
