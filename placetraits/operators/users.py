"""One profile and status per roster user, from timelines and scoring replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scoring import extract_facets, profile_maps, replies_used, score_status
from .timelines import timeline_lookup_status


def user_profiles(roster: DataFrame, pages: DataFrame, posts: DataFrame, recent: DataFrame, responses: DataFrame) -> DataFrame:
    """Roster rows with status, recent-post count and facet map.

    The status is ``not_fetched`` without any timeline lookup, the timeline
    status when that is not ``ok``, ``not_scored`` without a scoring reply, and
    otherwise the reply's status.  All inputs are reduced to one row per user
    before they meet, and every join is on screen_name.
    """
    looked = timeline_lookup_status(pages, posts).select("screen_name", F.col("status").alias("_t"))
    scored = score_status(replies_used(responses))
    trees = scored.filter(F.col("status") == "ok").select("screen_name", "traits")
    maps = profile_maps(extract_facets(trees))
    counts = recent.groupBy("screen_name").agg(F.count(F.lit(1)).cast("int").alias("n_posts"))
    joined = (
        roster.select("idx", "region", "screen_name")
        .join(looked, "screen_name", "left")
        .join(scored.select("screen_name", F.col("status").alias("_s")), "screen_name", "left")
        .join(counts, "screen_name", "left")
        .join(maps, "screen_name", "left")
    )
    status = (
        F.when(F.col("_t").isNull(), F.lit("not_fetched"))
        .when(F.col("_t") != F.lit("ok"), F.col("_t"))
        .when(F.col("_s").isNull(), F.lit("not_scored"))
        .otherwise(F.col("_s"))
    )
    empty = F.create_map().cast("map<string,double>")
    return joined.withColumn("status", status).select(
        "idx",
        "region",
        "screen_name",
        "status",
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("int").alias("n_posts"),
        F.when(F.col("status") == "ok", F.coalesce(F.col("facets"), empty)).alias("facets"),
    )
