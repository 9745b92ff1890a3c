"""Hand-built cases for the averaging, batching and post-limit rules."""

import datetime as dt
import json

from placetraits.operators import profiles as prof
from placetraits.operators import roster as ros
from placetraits.operators import timelines as tl

T = dt.datetime(2026, 4, 1)


def reply(pct, traits=("Openness",), width=6):
    """A made-up score reply in which every facet has percentage ``pct``."""
    nodes = [{"id": t, "children": [{"id": f"{t}_{i}", "percentage": pct} for i in range(width)]} for t in traits]
    return json.dumps({"tree": {"children": [{"children": [{"children": nodes}]}]}})


def responses(spark, rows):
    return spark.createDataFrame(rows, "screen_name string, requested_at timestamp, http_status int, body string")


def test_nine_hundred_users_at_one_half(spark):
    roster = spark.createDataFrame([(i, "r", f"u{i}") for i in range(1000)], "idx bigint, region string, screen_name string")
    resp = responses(spark, [(f"u{i}", T, 200, reply(0.5)) for i in range(1000)])
    batched = ros.assign_batches(roster, 150, 6)
    plain = prof.region_profiles(prof.profile_values(batched, resp)).collect()
    literal = prof.region_profiles(prof.profile_values(batched, resp), 1000).collect()
    assert [(r["facet"], r["n_users"], r["mean"]) for r in plain] == [("Openness_3", 900, 0.5)]
    assert abs(literal[0]["mean"] - 0.45) < 1e-12


def test_failed_regions_have_no_row_and_facets_count_alone(spark):
    roster = spark.createDataFrame(
        [(1, "ok", "a"), (2, "ok", "b"), (3, "bad", "c"), (4, "bad", "d")], "idx bigint, region string, screen_name string"
    )
    resp = responses(spark, [
        ("a", T, 200, reply(0.2, ("Openness", "Agreeableness"))),
        ("b", T, 200, reply(0.4, ("Openness",))),
        ("c", T, 404, None),
        ("d", T, 200, "{truncated"),  # made-up broken reply
    ])
    got = sorted((r["region"], r["facet"], r["n_users"], round(r["mean"], 9)) for r in
                 prof.region_profiles(prof.profile_values(roster, resp)).collect())
    assert got == [("ok", "Agreeableness_1", 1, 0.2), ("ok", "Openness_3", 2, 0.3)]


def pages_for(spark, counts):
    """Made-up timeline pages: user u<k> has ``n`` posts with ids 1..n on one page."""
    rows = []
    for k, n in enumerate(counts):
        posts = [{"id": i, "text": "x", "lang": "en", "in_reply_to_status_id": None,
                  "created_at": "Tue Mar 03 01:02:03 +0000 2026", "user": {"id": k, "screen_name": f"u{k}"}}
                 for i in range(n, 0, -1)]
        rows.append((f"u{k}", 0, None, T, 200, json.dumps(posts)))
    return spark.createDataFrame(rows, "screen_name string, page int, max_id bigint, fetched_at timestamp, http_status int, body string")


def test_post_limit_and_empty_timelines(spark):
    pages = pages_for(spark, [0, 200, 201, 450])
    posts = tl.parse_timeline_pages(pages)
    recent = {r["screen_name"]: r["n"] for r in tl.recent_posts(posts).groupBy("screen_name").count().withColumnRenamed("count", "n").collect()}
    assert recent == {"u1": 200, "u2": 201, "u3": 400}
    status = {r["screen_name"]: r["status"] for r in tl.timeline_lookup_status(pages).collect()}
    assert status == {"u0": "empty", "u1": "ok", "u2": "ok", "u3": "ok"}
    kept = tl.recent_posts(posts).filter("screen_name = 'u3'").agg({"post_id": "min"}).first()[0]
    assert kept == 51
