"""Intermediate tables of the operators, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MAX_BROADCAST_ROWS, shared_dir


class Workspace:
    """A new folder for the tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Writes ``df`` and returns it read back, so that a lost executor costs no earlier step."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")


def broadcast_if_small(stored: DataFrame, most: int = MAX_BROADCAST_ROWS // 4) -> DataFrame:
    """Marks a stored table of narrow rows for broadcast unless it has more than ``most`` rows."""
    return F.broadcast(stored) if stored.count() <= most else stored
