"""The public operators, by the names a caller composes them with.

Each function takes and returns DataFrames (or a session and a path for
sources and sinks).  They are the building blocks the jobs in
``placetraits.plans`` are made of, collected here in workflow order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .config import BATCH_SIZE, FACET_POSITIONS, MAX_BATCHES, PAGE_SIZE, PAGES, QUOTA, SOURCE_ID
from .functions.columns import exact_ratio
from .operators import attempts, collection, messages, model_scoring, profiles, regions, roster, scoring, timelines, users
from .operators import lexicon as lex
from .sources import sinks
from .sources.tables import read_roster_text
from .streaming import feed_streams, roster_stream

# ---------------------------------------------------------------- sources and sinks


def read_posts(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed messages (seq, received_at, value) as typed post rows with their outcome.

    A batch read drops rows the recorder wrote twice; a stream drops them
    within the watermark delay.
    """
    if streaming:
        feed = feed_streams.read_feed_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
        return messages.parse_messages(feed_streams.distinct_stream(feed))
    return messages.parse_feed_messages(spark.read.parquet(path))


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Headerless roster text files as (line, idx, region, screen_name, n_fields)."""
    return roster.read_roster(read_roster_text(spark, path))


def write_roster(df: DataFrame, path: str) -> DataFrame:
    """Appends roster lines for users not yet in the folder; returns the lines written."""
    return sinks.append_roster(df, path)


def write_profiles(df: DataFrame, path: str) -> None:
    """Writes region profiles as one JSON record per region into a single file."""
    sinks.write_single_json(profiles.region_profile_records(df), path)


# ---------------------------------------------------------------- projections and filters


def split_bad_messages(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable messages, quarantined messages with their reason)."""
    return messages.usable_messages(posts), messages.quarantine_bad_messages(posts)


def filter_public(posts: DataFrame) -> DataFrame:
    return messages.public_posts(posts)


def filter_region(roster_df: DataFrame, names: list[str]) -> DataFrame:
    return roster.filter_roster_regions(roster_df, names)


def to_content_items(posts: DataFrame, source_id: str = SOURCE_ID, legacy_reply: bool = False) -> DataFrame:
    return timelines.content_items(posts, source_id, legacy_reply)


def classify_lookups(responses: DataFrame) -> DataFrame:
    """Scoring replies labelled ok, not_found, rate_limited or error, one per user."""
    return scoring.score_lookup_status(responses)


def rekey_by_region(values: DataFrame) -> DataFrame:
    """Drops roster number and name, keeping (region, facet, percentage)."""
    return values.select("region", "facet", "percentage")


# ---------------------------------------------------------------- joins


def tag_regions(posts: DataFrame, boxes: DataFrame) -> DataFrame:
    return regions.tag_regions(posts, boxes)


def join_timelines(roster_df: DataFrame, posts: DataFrame, how: str = "inner") -> DataFrame:
    """Roster users with their posts; ``how="left"`` keeps users with none."""
    return roster_df.join(posts, "screen_name", how)


def pending_users(roster_df: DataFrame, done: DataFrame) -> DataFrame:
    return attempts.pending_users(roster_df, done)


# ---------------------------------------------------------------- aggregations and numbering


def first_seen_users(sights: DataFrame) -> DataFrame:
    return collection.first_seen_users(sights)


def bundle_content(items: DataFrame) -> DataFrame:
    return timelines.bundle_content(items)


def sum_traits(values: DataFrame, by: str = "region") -> DataFrame:
    """Per (group, facet): the users counted and the sum of their values."""
    return values.groupBy(by, "facet").agg(F.count(F.lit(1)).alias("n_users"), F.sum("percentage").alias("total"))


def mean_traits(totals: DataFrame, denominator: int | None = None) -> DataFrame:
    """Adds ``mean``: total over the user count, or over a fixed ``denominator``."""
    den = F.col("n_users") if denominator is None else F.lit(float(denominator))
    return totals.withColumn("mean", exact_ratio(F.col("total"), den))


def number_arrivals(posts: DataFrame) -> DataFrame:
    return messages.number_arrivals(posts)


def assign_batches(roster_df: DataFrame, batch_size: int = BATCH_SIZE, max_batches: int | None = MAX_BATCHES) -> DataFrame:
    return roster.assign_batches(roster_df, batch_size, max_batches)


def cap_per_region(users_df: DataFrame, quota: int | None = QUOTA) -> DataFrame:
    return collection.cap_per_region(users_df, quota)


def take_batch(roster_df: DataFrame, region: str, n: int = BATCH_SIZE) -> DataFrame:
    return roster.take_batch(roster_df, region, n)


def timeline_page(posts: DataFrame, cursors: DataFrame | None = None, page_size: int = PAGE_SIZE) -> DataFrame:
    return timelines.cursor_page(posts, cursors, page_size)


def recent_posts(posts: DataFrame, page_size: int = PAGE_SIZE, pages: int = PAGES) -> DataFrame:
    return timelines.recent_posts(posts, page_size, pages)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """All rows of all inputs, duplicates kept, columns matched by name."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


# ---------------------------------------------------------------- nested data


def explode_timelines(pages: DataFrame) -> DataFrame:
    return timelines.parse_timeline_pages(pages)


def flatten_traits(responses: DataFrame) -> DataFrame:
    return scoring.flatten_traits(scoring.usable_trees(responses))


def extract_facets(responses: DataFrame, facet_index: dict[str, int] = FACET_POSITIONS) -> DataFrame:
    return scoring.extract_facets(scoring.usable_trees(responses), facet_index)


# ---------------------------------------------------------------- scoring


def score_with(bundles: DataFrame, scorer=model_scoring.WritingStyleModel) -> DataFrame:
    return model_scoring.score_with(bundles, scorer)


def score_lexicon(recent: DataFrame, lexicon: DataFrame) -> DataFrame:
    return lex.score_lexicon(recent, lexicon)


# ---------------------------------------------------------------- end to end


def build_roster(posts: DataFrame, boxes: DataFrame, quota: int = QUOTA, policy: str = "priority", persist=None) -> DataFrame:
    """Parsed feed to roster (idx, region, screen_name) under either admission policy.

    ``persist`` materialises the users that each box of the priority policy
    admits (for example a function writing it to shared storage and reading it
    back); without it ``DataFrame.checkpoint`` is used.
    """
    if policy == "first_seen":
        return collection.roster_first_seen(collection.first_seen(posts, boxes), quota)
    if policy != "priority":
        raise ValueError(f"unknown policy {policy!r}")
    sights = collection.sightings(posts, boxes)
    per_box = collection.first_sighting_per_box(sights).checkpoint()
    keep = persist or (lambda df: df.checkpoint())
    return collection.roster_priority(per_box, collection.box_priorities(boxes), quota, keep)


def user_profiles(roster_df: DataFrame, pages: DataFrame, responses: DataFrame) -> DataFrame:
    posts = timelines.parse_timeline_pages(pages)
    return users.user_profiles(roster_df, pages, posts, timelines.recent_posts(posts), responses)


def region_profiles(
    roster_df: DataFrame,
    responses: DataFrame,
    batch_size: int = BATCH_SIZE,
    max_batches: int | None = MAX_BATCHES,
    denominator: int | None = None,
) -> DataFrame:
    """Mean of each selected facet over each region's batched, scored users."""
    batched = roster.assign_batches(roster_df, batch_size, max_batches)
    return profiles.region_profiles(profiles.profile_values(batched, responses), denominator)


def score_pending(roster_df: DataFrame, done: DataFrame, statuses: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Each region's next batch of unscored users with their outcome."""
    return attempts.score_next_batch(roster_df, done, statuses, batch_size)


def compare_regions(profiles_df: DataFrame) -> DataFrame:
    return profiles.compare_regions(profiles_df)


# ---------------------------------------------------------------- streams


stream_tag_regions = feed_streams.stream_tag_regions
stream_first_seen = feed_streams.first_seen_stream
stream_cap_per_region = feed_streams.cap_stream
stream_roster = roster_stream.collect_roster_stream
