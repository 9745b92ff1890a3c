"""Scoring replies: status per user, the trait tree flattened, selected facets.

A usable reply holds ``tree.children[0].children[0].children``, a list of trait
nodes whose children are facet nodes.  Traits are matched by name and facets by
position: under each of the five trait names one facet position is selected.
Facet names come from the reply and are never assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import FACET_POSITIONS
from ..schemas import SCORE_REPLY
from .messages import parsed_json


def traits_of(reply: Column) -> Column:
    """The trait-node list of a parsed reply, null when the path is absent."""
    tree = reply["tree"]
    return F.get(F.get(tree["children"], 0)["children"], 0)["children"]


def selected_position(trait_id: Column, positions: dict[str, int] = FACET_POSITIONS) -> Column:
    """The facet position selected under a trait name, null for other names."""
    expr = F
    for name, pos in positions.items():
        expr = expr.when(trait_id == F.lit(name), F.lit(pos))
    return expr


def replies_used(responses: DataFrame) -> DataFrame:
    """Per screen_name, the reply that counts and the number of requests.

    The latest request wins; among requests at the same time a 200 reply wins.
    """
    latest = F.max(
        F.struct(
            "requested_at",
            (F.col("http_status") == 200).alias("is_ok"),
            "http_status",
            F.col("body"),
        )
    ).alias("r")
    return responses.groupBy("screen_name").agg(latest, F.count(F.lit(1)).alias("n_requests")).select(
        "screen_name",
        F.col("r.http_status").alias("http_status"),
        F.col("r.requested_at").alias("requested_at"),
        F.col("r.body").alias("body"),
        "n_requests",
    )


def score_status(used: DataFrame) -> DataFrame:
    """Adds ``status`` and ``traits`` to :func:`replies_used` rows."""
    traits = F.when(F.col("http_status") == 200, traits_of(F.col("_reply")))
    with_traits = parsed_json(used, "body", SCORE_REPLY, "_reply").withColumn("traits", traits).drop("_reply")
    status = (
        F.when((F.col("http_status") == 200) & F.col("traits").isNotNull(), F.lit("ok"))
        .when(F.col("http_status") == 404, F.lit("not_found"))
        .when(F.col("http_status") == 429, F.lit("rate_limited"))
        .otherwise(F.lit("error"))
    )
    return with_traits.withColumn("status", status)


def score_lookup_status(responses: DataFrame) -> DataFrame:
    return score_status(replies_used(responses)).select(
        "screen_name", "status", "http_status", "n_requests", "requested_at"
    )


def usable_trees(responses: DataFrame) -> DataFrame:
    """screen_name and trait list of every user whose reply is ``ok``."""
    return (
        score_status(replies_used(responses))
        .filter(F.col("status") == "ok")
        .select("screen_name", "traits")
    )


def flatten_traits(trees: DataFrame) -> DataFrame:
    """One row per facet node of every trait node, with both positions."""
    traits = trees.select("screen_name", F.posexplode("traits").alias("trait_pos", "t"))
    facets = traits.select(
        "screen_name",
        F.col("t.id").alias("trait"),
        "trait_pos",
        F.posexplode("t.children").alias("facet_pos", "f"),
    )
    return facets.select(
        "screen_name",
        "trait",
        F.col("trait_pos").cast("int").alias("trait_pos"),
        F.col("facet_pos").cast("int").alias("facet_pos"),
        F.col("f.id").alias("facet"),
        F.col("f.percentage").alias("percentage"),
    )


def _selected(trees_traits: Column, positions: dict[str, int]) -> Column:
    """Array of (trait_pos, trait, facet, percentage) picked from the first five traits."""
    first5 = F.slice(trees_traits, 1, 5)
    picked = F.transform(
        first5,
        lambda t, i: F.struct(
            i.alias("trait_pos"),
            t["id"].alias("trait"),
            F.get(t["children"], selected_position(t["id"], positions)).alias("node"),
            selected_position(t["id"], positions).alias("want"),
        ),
    )
    return picked


def extract_facets(trees: DataFrame, positions: dict[str, int] = FACET_POSITIONS) -> DataFrame:
    """The selected facets of each usable tree; a repeated facet id keeps the later trait.

    Works inside each row with higher-order functions, so no shuffle is needed.
    """
    picked = F.filter(
        _selected(F.col("traits"), positions),
        lambda x: x["node"].isNotNull() & x["node"]["percentage"].isNotNull() & x["node"]["id"].isNotNull(),
    )
    latest = F.filter(
        F.col("_p"),
        lambda x: ~F.exists(
            F.col("_p"), lambda y: (y["node"]["id"] == x["node"]["id"]) & (y["trait_pos"] > x["trait_pos"])
        ),
    )
    rows = trees.select("screen_name", picked.alias("_p")).select("screen_name", F.explode(latest).alias("x"))
    return rows.select(
        "screen_name",
        F.col("x.trait").alias("trait"),
        F.col("x.node.id").alias("facet"),
        F.col("x.node.percentage").alias("percentage"),
    )


def profile_maps(facets: DataFrame) -> DataFrame:
    """screen_name and a facet -> percentage map (each key appears once)."""
    return facets.groupBy("screen_name").agg(
        F.map_from_entries(F.collect_list(F.struct("facet", "percentage"))).alias("facets")
    )


def score_response_anomalies(trees: DataFrame, positions: dict[str, int] = FACET_POSITIONS) -> DataFrame:
    """Usable trees whose shape departs from five known traits with their facets."""
    names = list(positions)
    first5 = F.slice(F.col("traits"), 1, 5)

    def known(t):
        return t["id"].isin(names)

    unknown = F.transform(F.filter(first5, lambda t: ~F.coalesce(known(t), F.lit(False))), lambda t: t["id"])
    short = F.transform(
        F.filter(
            first5,
            lambda t: F.coalesce(known(t), F.lit(False))
            & (F.coalesce(F.size(t["children"]), F.lit(0)) <= selected_position(t["id"], positions)),
        ),
        lambda t: t["id"],
    )
    null_facets = F.size(
        F.filter(
            first5,
            lambda t: F.coalesce(known(t), F.lit(False))
            & F.get(t["children"], selected_position(t["id"], positions)).isNotNull()
            & F.get(t["children"], selected_position(t["id"], positions))["percentage"].isNull(),
        )
    )
    out = trees.select(
        "screen_name",
        F.size("traits").cast("int").alias("n_traits"),
        unknown.alias("unknown_traits"),
        short.alias("short_traits"),
        null_facets.cast("int").alias("null_facets"),
    )
    return out.filter(
        (F.col("n_traits") != 5)
        | (F.size("unknown_traits") > 0)
        | (F.size("short_traits") > 0)
        | (F.col("null_facets") > 0)
    )


def facet_catalog(flat: DataFrame) -> DataFrame:
    """Trait and facet names in the replies, how often they appear and how high they score."""
    return flat.groupBy("trait", "facet_pos", "facet").agg(
        F.countDistinct("screen_name").alias("n_users"),
        F.sum(F.col("percentage").isNull().cast("long")).alias("n_null"),
        F.avg("percentage").alias("mean_percentage"),
    )
