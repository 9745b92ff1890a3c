"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_components(linked: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the least member of each row's component."""
    labels = np.arange(len(linked))
    while True:
        least = np.minimum(labels, np.where(linked, labels, len(linked)).min(axis=1, initial=len(linked)))
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (a, b); a component's name is one of its nodes.

    In each pass every node joins the least node beside it, and nodes that
    joined count as one from then on.  Nodes should be numbered at random, as
    hashes are; long chains then shrink by a good part per pass.  Passes are
    written below ``folder``.
    """
    spark = links.sparkSession
    links.select("a", "b").filter("a != b").distinct().write.parquet(f"{folder}/links0")
    found = None
    for k in count():
        links = spark.read.parquet(f"{folder}/links{k}")
        if k and links.isEmpty():
            return found
        both = links.union(links.select("b", "a"))
        joined = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        joined.write.parquet(f"{folder}/joined{k}")
        joined = spark.read.parquet(f"{folder}/joined{k}")
        top = joined.join(joined.select(F.col("a").alias("to"), F.col("to").alias("top")), "to").select(F.col("a").alias("node"), "top")
        if found is None:
            step = top.withColumnRenamed("top", "component")
        else:
            step = found.join(top.withColumnRenamed("node", "component"), "component", "left").select(
                "node", F.coalesce("top", "component").alias("component")
            )
        step.write.parquet(f"{folder}/found{k}")
        found = spark.read.parquet(f"{folder}/found{k}")
        ends = links.join(top.toDF("a", "ta"), "a").join(top.toDF("b", "tb"), "b")
        ends.filter("ta != tb").select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct().write.parquet(f"{folder}/links{k + 1}")
