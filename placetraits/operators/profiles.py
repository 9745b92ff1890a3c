"""Region profiles: the facet values of batched, scored users, averaged per region.

Every user weighs the same, however many posts they wrote.  Each facet keeps
its own count, so a user whose reply lacks a facet simply adds nothing to it,
and a region whose users all failed has no rows.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import TRAIT_ORDER
from ..functions.columns import exact_ratio
from .scoring import extract_facets, score_status, replies_used


def scored_users(responses: DataFrame) -> DataFrame:
    """screen_name, status and trait list of every user with a scoring reply."""
    return score_status(replies_used(responses)).select("screen_name", "status", "traits")


def profile_values(users: DataFrame, responses: DataFrame) -> DataFrame:
    """(region, screen_name, trait, facet, percentage) of the users whose reply is ok."""
    trees = scored_users(responses).filter(F.col("status") == "ok").select("screen_name", "traits")
    facets = extract_facets(trees)
    return users.select("region", "screen_name").join(facets, "screen_name")


def ok_users(users: DataFrame, responses: DataFrame) -> DataFrame:
    """(region, screen_name) of the users whose reply is ok."""
    ok = scored_users(responses).filter(F.col("status") == "ok").select("screen_name")
    return users.select("region", "screen_name").join(ok, "screen_name", "left_semi")


def region_profiles(values: DataFrame, denominator: int | None = None) -> DataFrame:
    """(region, facet, n_users, total, mean); ``denominator`` replaces the count in the mean."""
    agg = values.groupBy("region", "facet").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("percentage").alias("total")
    )
    den = F.col("n_users") if denominator is None else F.lit(float(denominator))
    return agg.select("region", "facet", "n_users", "total", exact_ratio(F.col("total"), den).alias("mean"))


def region_profile_records(profiles: DataFrame) -> DataFrame:
    """One record per region: its facet -> mean map and its largest facet count."""
    return profiles.groupBy("region").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("facet", "mean")))).alias("facets"),
        F.max("n_users").alias("n_users"),
    )


def compare_regions(profiles: DataFrame) -> DataFrame:
    """Pairs of regions: per shared facet the difference of means, and their distance.

    The input has one row per (region, facet), so the pairing touches only
    regions times facets rows.
    """
    a = profiles.select(F.col("region").alias("region_a"), "facet", F.col("mean").alias("mean_a"))
    b = profiles.select(F.col("region").alias("region_b"), "facet", F.col("mean").alias("mean_b"))
    pairs = a.join(b, "facet").filter(F.col("region_a") < F.col("region_b"))
    pairs = pairs.withColumn("diff", F.col("mean_a") - F.col("mean_b"))
    return pairs.groupBy("region_a", "region_b").agg(
        F.count(F.lit(1)).alias("n_facets"),
        F.sqrt(F.sum(F.col("diff") * F.col("diff"))).alias("distance"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("facet", "diff")))).alias("diffs"),
    )


def region_facet_stats(values: DataFrame) -> DataFrame:
    """Spread of each facet within each region beside its mean."""
    agg = values.groupBy("region", "facet").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg("percentage").alias("mean"),
        F.stddev_samp("percentage").alias("stddev"),
        F.min("percentage").alias("min"),
        F.max("percentage").alias("max"),
    )
    stddev = F.when(F.col("n_users") > 1, F.col("stddev"))
    return agg.select(
        "region",
        "facet",
        "n_users",
        "mean",
        stddev.alias("stddev"),
        "min",
        "max",
        (stddev / F.sqrt(F.col("n_users").cast("double"))).alias("std_error"),
    )


def approx_facet_quantiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of each facet per region from a mergeable summary.

    The summary's rank error is at most ``n / accuracy``.
    """
    agg = values.groupBy("region", "facet").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.percentile_approx("percentage", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("region", "facet", "n_users", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def region_profile_wide(values: DataFrame, ok: DataFrame) -> DataFrame:
    """One row per region: the mean of the values picked under each trait."""
    wide = values.groupBy("region").pivot("trait", TRAIT_ORDER).agg(F.avg("percentage"))
    counts = ok.groupBy("region").agg(F.countDistinct("screen_name").alias("n_users"))
    return wide.join(counts, "region").select(
        "region", "n_users", *[F.col(t).alias(t.lower()) for t in TRAIT_ORDER]
    )


def user_vectors(values: DataFrame) -> DataFrame:
    """Per (region, user) the five trait values, for users that have all five."""
    wide = values.groupBy("region", "screen_name").pivot("trait", TRAIT_ORDER).agg(F.first("percentage"))
    cols = [t.lower() for t in TRAIT_ORDER]
    wide = wide.select("region", "screen_name", *[F.col(t).alias(t.lower()) for t in TRAIT_ORDER])
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return wide.filter(cond)


def euclid(cols: list[str], point: list[float]) -> F.Column:
    total = None
    for c, v in zip(cols, point):
        d = F.col(c) - F.lit(float(v))
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def nearest_of(cols: list[str], points: list[tuple[object, list[float]]]) -> F.Column:
    """struct(d, key) of the nearest point; ties go to the smaller key."""
    return F.array_min(F.array(*[F.struct(euclid(cols, p).alias("d"), F.lit(k).alias("k")) for k, p in points]))


def user_region_affinity(vectors: DataFrame, wide: DataFrame) -> DataFrame:
    """For each user, the region whose mean profile lies nearest to theirs.

    Region profiles are one row per region; all of them stand beside each user
    as one array, so no join pairs users with regions.  Ties go to the region
    that sorts first; without any full region profile there are no rows.
    """
    cols = [t.lower() for t in TRAIT_ORDER]
    regions = wide.dropna(subset=cols).agg(F.collect_list(F.struct("region", *cols))).scalar()

    def distance(r):
        return F.sqrt(reduce(add, [(F.col(c) - r[c]) * (F.col(c) - r[c]) for c in cols]))

    near = F.array_min(F.transform("_regions", lambda r: F.struct(distance(r).alias("d"), r["region"].alias("k"))))
    best = vectors.withColumn("_regions", regions).withColumn("_b", near).filter("_b is not null")
    return best.select(
        "region",
        "screen_name",
        F.col("_b.k").alias("nearest"),
        F.col("_b.d").alias("distance"),
        (F.col("_b.k") == F.col("region")).alias("same"),
    )


def trait_correlations(vectors: DataFrame) -> DataFrame:
    """Per region, the Pearson correlation of each pair of trait values over its users.

    The correlation is null where it is undefined: fewer than two users, or a
    trait that does not vary.

    One aggregate per region computes all ten pairs at once; the pairs are
    then unpacked into rows, so no user row is paired with another.
    """
    cols = [t.lower() for t in TRAIT_ORDER]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    agg = vectors.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_users"),
        *[F.corr(a, b).alias(f"{a}__{b}") for a, b in pairs],
    )
    def defined(c):
        # Undefined (fewer than two users, or a constant trait) is null.
        return F.when((F.col("n_users") >= 2) & ~F.isnan(F.col(c)), F.col(c))

    rows = F.array(*[F.struct(F.lit(a).alias("trait_a"), F.lit(b).alias("trait_b"), defined(f"{a}__{b}").alias("corr")) for a, b in pairs])
    return agg.select("region", "n_users", F.inline(rows)).select("region", "trait_a", "trait_b", "n_users", "corr")
