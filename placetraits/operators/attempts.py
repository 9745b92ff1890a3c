"""The log of scoring batches: progress, retries, pending users, the next batch.

The log has one row per attempt to score a roster user.  A user is done once
an attempt ends ``ok``, ``not_found``, ``error`` or ``empty``; a
``rate_limited`` user stays pending and is tried again after users never
tried, so a user the service keeps refusing cannot starve the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BATCH_SIZE
from ..functions.ranking import top_n

FINAL_OUTCOMES = ["ok", "not_found", "error", "empty"]
LOG_COLUMNS = ["attempt_id", "idx", "region", "screen_name", "batch_no", "attempted_at", "outcome"]


def clean_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt id, region lower-cased."""
    return attempts.dropDuplicates(["attempt_id"]).withColumn("region", F.lower("region"))


def batch_progress_report(attempts: DataFrame) -> DataFrame:
    return (
        clean_attempts(attempts)
        .groupBy("region", "batch_no", "outcome")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.min("attempted_at").alias("first_at"),
            F.max("attempted_at").alias("last_at"),
        )
    )


def retry_queue(attempts: DataFrame) -> DataFrame:
    """Roster users whose every attempt so far hit the rate limit."""
    grouped = clean_attempts(attempts).groupBy("idx", "region").agg(
        F.bool_and(F.col("outcome") == F.lit("rate_limited")).alias("_all"),
        F.max("screen_name").alias("screen_name"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.max("attempted_at").alias("last_at"),
    )
    return grouped.filter(F.col("_all")).select("idx", "region", "screen_name", "n_attempts", "last_at")


def pending_users(roster: DataFrame, attempts: DataFrame) -> DataFrame:
    """Roster users that no logged attempt covered, whatever its outcome."""
    tried = clean_attempts(attempts).select("idx", "region").distinct()
    return roster.join(tried, ["idx", "region"], "left_anti").select("idx", "region", "screen_name")


def next_batch(roster: DataFrame, attempts: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Each region's next ``batch_size`` pending users and their batch number.

    Never-tried users come before users whose attempts were all rate-limited,
    then ascending idx.  The batch number is one more than the region's
    highest logged batch (0 for a region with no log).
    """
    log = clean_attempts(attempts)
    state = log.groupBy("idx", "region").agg(
        F.bool_or(F.col("outcome").isin(FINAL_OUTCOMES)).alias("_done")
    )
    last = log.groupBy("region").agg(F.max("batch_no").alias("_last"))
    users = roster.join(state, ["idx", "region"], "left").filter(~F.coalesce(F.col("_done"), F.lit(False)))
    users = users.withColumn("_tried", F.col("_done").isNotNull())
    chosen = top_n(users, ["region"], [F.col("_tried"), F.col("idx")], batch_size)
    return chosen.join(last, "region", "left").select(
        "idx",
        "region",
        "screen_name",
        (F.coalesce(F.col("_last") + 1, F.lit(0))).cast("int").alias("batch_no"),
    )


def score_next_batch(roster: DataFrame, attempts: DataFrame, statuses: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """The next batch with each user's outcome from their profile status."""
    batch = next_batch(roster, attempts, batch_size)
    return batch.join(statuses.select("region", "screen_name", F.col("status").alias("outcome")), ["region", "screen_name"], "left").select(
        "idx", "region", "screen_name", "batch_no", "outcome"
    )


def as_log_rows(batch: DataFrame) -> DataFrame:
    """Batch rows in the attempts-log shape; the id is a hash of (idx, region, batch_no)."""
    return batch.select(
        F.xxhash64("idx", "region", "batch_no").alias("attempt_id"),
        "idx",
        "region",
        "screen_name",
        "batch_no",
        F.current_timestamp().alias("attempted_at"),
        "outcome",
    )
