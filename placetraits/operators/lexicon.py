"""Offline scoring with a caller-supplied word lexicon.

A user's score for a facet is the sum of the weights of the lexicon words in
their recent posts divided by their number of tokens: a weighted word rate in
the manner of word-count studies of personality (Yarkoni 2010).  These rates
stand in for a remote model and are not on the same scale as its scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MAX_BROADCAST_ROWS
from ..functions.columns import exact_ratio, tokens
from ..functions.ranking import top_n


def token_counts(recent: DataFrame) -> DataFrame:
    """(screen_name, token, n): occurrences of each token in a user's recent posts."""
    toks = recent.select("screen_name", F.explode(tokens(F.col("text"))).alias("token"))
    return toks.groupBy("screen_name", "token").agg(F.count(F.lit(1)).alias("n"))


def _lexicon_terms(lexicon: DataFrame) -> DataFrame:
    return lexicon.select(F.lower("word").alias("token"), "facet", "weight")


def _small(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> bool:
    return df.limit(limit + 1).count() <= limit


def score_lexicon(recent: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(screen_name, facet, n_tokens, score) for every user with a token and every facet.

    Token counts are reduced per user and token before meeting the lexicon,
    which is broadcast once its size is checked.
    """
    counts = token_counts(recent)
    terms = _lexicon_terms(lexicon)
    lex = F.broadcast(terms) if _small(terms) else terms
    matched = (
        counts.join(lex, "token")
        .groupBy("screen_name", "facet")
        .agg(F.sum(F.col("n") * F.col("weight")).alias("_w"))
    )
    users = counts.groupBy("screen_name").agg(F.sum("n").alias("n_tokens"))
    # Every user gets a row per facet of the lexicon.
    facets = terms.agg(F.collect_set("facet")).scalar()
    grid = users.withColumn("facet", facets).withColumn("facet", F.explode("facet"))
    scored = grid.join(matched, ["screen_name", "facet"], "left")
    return scored.select(
        "screen_name",
        "facet",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.coalesce(exact_ratio(F.col("_w"), F.col("n_tokens")), F.lit(0.0)).alias("score"),
    )


def lexicon_coverage(recent: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per user: tokens, tokens that are lexicon words, their share, distinct tokens."""
    counts = token_counts(recent)
    words = _lexicon_terms(lexicon).select("token").distinct().withColumn("_hit", F.lit(True))
    hit = counts.join(F.broadcast(words) if _small(words) else words, "token", "left")
    agg = hit.groupBy("screen_name").agg(
        F.sum("n").alias("n_tokens"),
        F.sum(F.when(F.col("_hit"), F.col("n")).otherwise(F.lit(0))).alias("n_matched"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    return agg.select(
        "screen_name",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        F.col("n_matched").cast("long").alias("n_matched"),
        F.col("n_distinct").cast("long").alias("n_distinct"),
        exact_ratio(F.col("n_matched"), F.col("n_tokens")).alias("share"),
    )


def region_top_words(batched: DataFrame, recent: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent tokens of each region's batched users' recent posts."""
    counts = token_counts(recent)
    per_region = (
        batched.select("region", "screen_name")
        .join(counts, "screen_name")
        .groupBy("region", "token")
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_users"))
    )
    ranked = top_n(per_region, ["region"], [F.col("n").desc(), F.col("token")], k)
    return ranked.select(
        "region", F.col("rank").cast("int").alias("rank"), "token", F.col("n").cast("long").alias("n"), "n_users"
    )
