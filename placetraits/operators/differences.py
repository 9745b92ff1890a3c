"""Do two regions really differ?  A permutation test, and differences within a language.

The test deals the users of two regions out again, many times, into groups of
the same sizes, and asks how often the groups lie as far apart as the regions
do.  Users stay in small blocks: for every deal, the first group's size is first
split over the blocks and then filled inside each of them, which gives each
possible deal the same chance.  Only the sums of the blocks meet.
"""

from __future__ import annotations

import zlib
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import TRAIT_ORDER
from ..session import ship_package

TRAITS = [t.lower() for t in TRAIT_ORDER]
#: The standard error of a p-value is then at most 0.0065.
DEALS = 6000
#: Users of a region that are dealt together, about.
BLOCK_USERS = 4096
#: Deals drawn at a time inside a block.
STEP = 128


def dealt_sums(values: np.ndarray, taken: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Per deal, the sum of ``taken[k]`` rows of ``values`` drawn without replacement."""
    sums = np.empty((len(taken), values.shape[1]))
    for start in range(0, len(taken), STEP):
        n = taken[start : start + STEP]
        keys = rng.random((len(n), len(values)))
        limits = np.column_stack((np.sort(keys, axis=1), np.full(len(n), 2.0)))[np.arange(len(n)), n]
        sums[start : start + STEP] = (keys < limits[:, None]) @ values
    return sums


def _deal_block(deals: int):
    def deal(users: pd.DataFrame) -> pd.DataFrame:
        first = users.iloc[0]
        pair = [zlib.crc32(first[c].encode()) for c in ("region_a", "region_b")]
        sizes = np.concatenate((first["sizes_a"], first["sizes_b"])).astype(np.int64)
        split = np.random.default_rng(pair).multivariate_hypergeometric(sizes, int(sum(first["sizes_a"])), deals, method="marginals")
        place = int(first["block"]) + (len(first["sizes_a"]) if first["region"] == first["region_b"] else 0)
        values = users.sort_values("screen_name")[TRAITS].to_numpy()
        sums = dealt_sums(values, split[:, place], np.random.default_rng([*pair, place]))
        out = pd.DataFrame(sums, columns=TRAITS)
        return out.assign(region_a=first["region_a"], region_b=first["region_b"], deal=np.arange(deals))

    return deal


def region_difference_test(vectors: DataFrame, deals: int = DEALS, block_users: int = BLOCK_USERS) -> DataFrame:
    """Distance between the mean profiles of each pair of regions, and its p-value.

    ``vectors`` has a region, a screen name and five trait values per row, as
    :func:`placetraits.operators.profiles.user_vectors` gives them; a user of
    two regions counts in each.  ``p_value`` is the share of ``deals`` random
    deals in which the groups lie at least as far apart as the regions.  The
    draws depend on names only, so a rerun gives the same values.
    """
    ship_package(vectors.sparkSession)
    counts = vectors.groupBy("region").agg(F.count(F.lit(1)).alias("n"), *[F.sum(t).alias(t) for t in TRAITS])
    cuts = counts.select("region", F.ceil(F.col("n") / block_users).alias("cuts"))
    block = F.pmod(F.xxhash64("screen_name"), F.col("cuts")).cast("int")
    users = vectors.join(cuts, "region").select("region", "screen_name", *TRAITS, block.alias("block"))
    sizes = users.groupBy("region", "block").agg(F.count(F.lit(1)).alias("n"))
    # Blocks are numbered again, as a hash can leave some of them empty.
    listed = sizes.groupBy("region").agg(F.sort_array(F.collect_list(F.struct("block", "n"))).alias("l"))
    listed = listed.join(counts, "region").select(
        "region", F.col("l.block").alias("blocks"), F.col("l.n").alias("sizes"), "n", F.array(*TRAITS).alias("sums")
    )
    a, b = (listed.select(*[F.col(c).alias(f"{c}_{side}") for c in listed.columns]) for side in "ab")
    pairs = a.join(b, F.col("region_a") < F.col("region_b"))

    either = F.array(*[F.struct(F.col(f"region_{side}").alias("region"), F.col(f"blocks_{side}").alias("blocks")) for side in "ab"])
    sides = pairs.select("region_a", "region_b", "sizes_a", "sizes_b", F.inline(either))
    placed = users.join(sides, "region").withColumn("block", F.array_position("blocks", F.col("block")) - 1).drop("blocks")
    schema = ", ".join([*[f"{t} double" for t in TRAITS], "region_a string", "region_b string", "deal long"])
    parts = placed.groupBy("region_a", "region_b", "region", "block").applyInPandas(_deal_block(deals), schema)
    dealt = parts.groupBy("region_a", "region_b", "deal").agg(F.array(*[F.sum(t) for t in TRAITS]).alias("dealt"))

    def apart(first: Column) -> Column:
        """The distance between the group means if the first group sums to ``first``."""

        def gap(k: int) -> Column:
            rest = F.col("sums_a")[k] + F.col("sums_b")[k] - first[k]
            return first[k] / F.col("n_a") - rest / F.col("n_b")

        return F.sqrt(reduce(add, [gap(k) * gap(k) for k in range(len(TRAITS))]))

    known = pairs.select("region_a", "region_b", "n_a", "n_b", "sums_a", "sums_b", apart(F.col("sums_a")).alias("distance"))
    far = (apart(F.col("dealt")) >= F.col("distance") - 1e-9).cast("double")
    return known.join(dealt, ["region_a", "region_b"]).groupBy("region_a", "region_b", "n_a", "n_b", "distance").agg(F.avg(far).alias("p_value"))


def user_languages(recent: DataFrame) -> DataFrame:
    """The language each user writes most of their recent posts in; ties go to the first by code point."""
    counts = recent.filter("lang is not null").groupBy("screen_name", "lang").agg(F.count(F.lit(1)).alias("n"))
    best = Window.partitionBy("screen_name").orderBy(F.desc("n"), "lang")
    return counts.withColumn("r", F.row_number().over(best)).filter("r = 1").select("screen_name", "lang")


def compare_regions_within_language(values: DataFrame, languages: DataFrame) -> DataFrame:
    """Per pair of regions and facet, the difference of means among users of the same language.

    A language that both regions have counts with the weight
    ``n1 * n2 / (n1 + n2)``, which makes the sum as certain as possible.
    ``raw_diff`` compares all users, whatever they write in.  The pairs are
    made of one row per region, facet and language.
    """
    whole = values.groupBy("region", "facet").agg(F.avg("percentage").alias("mean"))
    spoken = values.join(languages, "screen_name").groupBy("region", "facet", "lang").agg(
        F.count(F.lit(1)).alias("n"), F.avg("percentage").alias("m")
    )
    spoken = spoken.join(whole, ["region", "facet"])
    a, b = (spoken.select("facet", "lang", *[F.col(c).alias(f"{c}_{side}") for c in ("region", "n", "m", "mean")]) for side in "ab")
    weight = F.col("n_a") * F.col("n_b") / (F.col("n_a") + F.col("n_b"))
    pairs = a.join(b, ["facet", "lang"]).filter("region_a < region_b").withColumn("weight", weight)
    return pairs.groupBy("region_a", "region_b", "facet").agg(
        F.count(F.lit(1)).alias("n_languages"),
        F.sum("n_a").alias("n_a"),
        F.sum("n_b").alias("n_b"),
        F.any_value(F.col("mean_a") - F.col("mean_b")).alias("raw_diff"),
        (F.sum(F.col("weight") * (F.col("m_a") - F.col("m_b"))) / F.sum("weight")).alias("adjusted_diff"),
    )
