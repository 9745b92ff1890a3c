"""Writers: tables, single-file records, append-only roster folders, upserts.

Every write goes through Spark's commit protocol, so a failed or retried job
leaves either all of its files or none.  Appends check what is already stored
so that a rerun adds nothing twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..operators.roster import read_roster, roster_lines
from .tables import read_roster_text


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files below a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes a Parquet table below ``path`` and returns it read back (lineage cut).

    Every call writes a folder of its own, so earlier results stay readable.
    """
    path = f"{path}/{uuid.uuid4().hex}"
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def versions(spark: SparkSession, folder: str, last: str = "") -> list[int]:
    """The numbers of the folders ``version=N`` below ``folder``, ascending.

    With ``last``, only versions in which the table of that name is complete.
    """
    pattern = f"{folder}/version=*" + (f"/{last}/_SUCCESS" if last else "")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().toString().rsplit("version=", 1)[1].split("/")[0]) for f in found or [])


def write_single_json(df: DataFrame, path: str) -> None:
    """Writes a small result (one record per region) into one JSON-lines file."""
    df.coalesce(1).write.mode("overwrite").json(path)


def stored_roster(spark: SparkSession, folder: str) -> DataFrame | None:
    """The roster lines already in a roster folder, or None if there are none."""
    if not path_exists(spark, folder):
        return None
    try:
        return read_roster(read_roster_text(spark, folder))
    except AnalysisException:
        return None


def append_roster(roster: DataFrame, folder: str) -> DataFrame:
    """Appends ``idx,region,screen_name`` lines for users not yet in the folder.

    Users already written (by name, case kept) are skipped, so a rerun of the
    same collection never repeats a user.  Returns the lines written.
    """
    spark = roster.sparkSession
    existing = stored_roster(spark, folder)
    fresh = roster
    if existing is not None:
        names = existing.select("screen_name").filter(F.col("screen_name").isNotNull()).distinct()
        fresh = roster.join(names, "screen_name", "left_anti")
    lines = roster_lines(fresh.select("idx", "region", "screen_name"))
    lines.write.mode("append").text(folder)
    return lines


def upsert_partitions(df: DataFrame, path: str, keys: list[str]) -> None:
    """Replaces exactly the ``keys`` partitions present in ``df``; others stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(path)
    )
