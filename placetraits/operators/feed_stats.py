"""Descriptive jobs over the feed: volume, authors, quality, lateness, identity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import exact_ratio, utc_day, utc_hour
from ..functions.ranking import top_n
from .messages import MALFORMED, MISSING_USER, USABLE, usable_messages
from .regions import flag_in_any_box


def region_hourly_volume(sights: DataFrame) -> DataFrame:
    """Distinct posts and authors per region and UTC creation hour."""
    return sights.groupBy("region", utc_hour(F.col("created_at")).alias("hour")).agg(
        F.countDistinct("post_id").alias("n_posts"), F.countDistinct("screen_name").alias("n_users")
    )


def top_posters_per_region(sights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with most distinct posts in each region; ties by name."""
    per_author = sights.groupBy("region", "screen_name").agg(F.countDistinct("post_id").alias("n_posts"))
    ranked = top_n(per_author, ["region"], [F.col("n_posts").desc(), F.col("screen_name")], k)
    return ranked.select("region", F.col("rank").cast("int").alias("rank"), "screen_name", "n_posts")


def author_activity(parsed: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per account: messages, distinct posts, public and tagged messages, feed share.

    Counts are first reduced per (account, screen name), a hash aggregate, so
    picking the name of the latest message only touches those few pairs.
    """
    usable = flag_in_any_box(usable_messages(parsed), boxes)
    per_name = usable.groupBy("user_id", "screen_name").agg(
        F.max("seq").alias("_last_seq"),
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("protected") == F.lit(False)).cast("long")).alias("_pub"),
        F.sum(F.col("in_box").cast("long")).alias("_tag"),
    )
    per_user = per_name.groupBy("user_id").agg(
        F.max_by("screen_name", "_last_seq").alias("last_name"),
        F.sum("_n").alias("n_messages"),
        F.sum("_pub").alias("n_public"),
        F.sum("_tag").alias("n_tagged"),
    )
    posts = usable.select("user_id", "post_id").distinct().groupBy(F.col("user_id").alias("_id")).agg(F.count("post_id").alias("n_posts"))
    total = per_name.agg(F.sum("_n").alias("n")).first()["n"] or 0
    return per_user.join(posts, F.equal_null("user_id", "_id"), "left").select(
        "user_id",
        "last_name",
        F.col("n_messages").cast("long").alias("n_messages"),
        F.coalesce(F.col("n_posts"), F.lit(0)).cast("long").alias("n_posts"),
        F.coalesce(F.col("n_public"), F.lit(0)).cast("long").alias("n_public"),
        F.coalesce(F.col("n_tagged"), F.lit(0)).cast("long").alias("n_tagged"),
        exact_ratio(F.col("n_messages"), F.lit(total)).alias("share"),
    )


def approx_distinct_users_per_region(sights: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct public authors per region from mergeable HLL sketches.

    Sketches of about 2**lg_config_k registers have a relative error near
    ``1.04 / sqrt(2**lg_config_k)`` (under 1% at 14) and are exact counts of
    hashed names while a region has few authors.
    """
    return sights.groupBy("region").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("screen_name", lg_config_k)).alias("n_users_approx")
    )


def region_grid_density(sights: DataFrame, cell: float = 0.01) -> DataFrame:
    """Distinct posts and authors per grid cell of ``cell`` degrees within each region."""
    cx = F.floor(F.col("lon") / F.lit(float(cell))).cast("long")
    cy = F.floor(F.col("lat") / F.lit(float(cell))).cast("long")
    return sights.groupBy("region", cx.alias("cell_x"), cy.alias("cell_y")).agg(
        F.countDistinct("post_id").alias("n_posts"), F.countDistinct("screen_name").alias("n_users")
    )


def feed_quality_daily(parsed: DataFrame, boxes: DataFrame) -> DataFrame:
    """Per UTC day of arrival: how many messages failed, were usable, public, tagged."""
    with_box = flag_in_any_box(parsed, boxes)
    outcome = F.col("outcome")
    usable = outcome == F.lit(USABLE)
    no_point = usable & (F.col("lon").isNull() | F.col("lat").isNull())
    has_point = usable & F.col("lon").isNotNull() & F.col("lat").isNotNull()

    def n(cond):
        return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")

    return with_box.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        n(outcome == F.lit(MALFORMED)).alias("malformed_json"),
        n(outcome == F.lit(MISSING_USER)).alias("missing_user"),
        n(usable).alias("usable"),
        n(usable & ~F.coalesce(F.col("protected") == F.lit(False), F.lit(False))).alias("not_public"),
        n(no_point).alias("no_point"),
        n(has_point & ~F.col("in_box")).alias("outside"),
        n(has_point & F.col("in_box")).alias("tagged"),
    )


def redelivered_posts(parsed: DataFrame) -> DataFrame:
    """Posts delivered under two or more arrival numbers."""
    per_post = usable_messages(parsed).filter("post_id is not null").groupBy("post_id").agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return per_post.filter(F.col("n_deliveries") >= 2)


def screen_name_changes(parsed: DataFrame) -> DataFrame:
    """Accounts seen under two or more screen names, names in order of appearance."""
    names = usable_messages(parsed).filter("user_id is not null").groupBy("user_id", "screen_name").agg(F.min("seq").alias("_first"))
    per_user = names.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("_first", "screen_name"))).alias("_n"))
    return per_user.filter(F.size("_n") >= 2).select(
        "user_id",
        F.size("_n").cast("long").alias("n_names"),
        F.transform("_n", lambda x: x["screen_name"]).alias("names"),
    )


def case_colliding_names(parsed: DataFrame) -> DataFrame:
    """Screen names that differ only in letter case, with the accounts behind them."""
    pairs = usable_messages(parsed).select("screen_name", "user_id").distinct()
    grouped = pairs.groupBy(F.lower("screen_name").alias("name_key")).agg(
        F.sort_array(F.collect_set("screen_name")).alias("names"),
        F.countDistinct("user_id").alias("n_accounts"),
    )
    return grouped.filter(F.size("names") >= 2).select(
        "name_key", F.size("names").cast("long").alias("n_names"), "names", "n_accounts"
    )


def late_arrivals(parsed: DataFrame, threshold: float = 300.0) -> DataFrame:
    """Per UTC day of arrival: posts, posts later than ``threshold`` seconds, worst delay."""
    usable = usable_messages(parsed)
    lateness = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    return (
        usable.withColumn("_late", lateness)
        .groupBy(utc_day(F.col("received_at")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.sum((F.col("_late") > F.lit(float(threshold))).cast("long")).alias("n_late"),
            F.max("_late").alias("max_lateness"),
        )
        .select("day", "n_posts", F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"), "max_lateness")
    )
