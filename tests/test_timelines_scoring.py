"""Timelines, content bundles, score trees and the lexicon scorer on built rows."""

import datetime as dt
import json

import regex

from placetraits.operators import lexicon as lex
from placetraits.operators import scoring as sc
from placetraits.operators import timelines as tl
from placetraits.plans import jobs

from .conftest import data_dir

BIG = 9007199254740993  # 2**53 + 1


def tpost(pid, name="ann", reply=None, text="hi"):
    return {"created_at": "Tue Mar 03 01:02:03 +0000 2026", "id": pid, "text": text, "lang": None,
            "in_reply_to_status_id": reply, "user": {"id": BIG, "screen_name": name}}


def pages(spark, rows):
    """rows: (name, page, max_id, minute, status, body); the replies are made up for the test."""
    return spark.createDataFrame(
        [(n, p, m, dt.datetime(2026, 3, 30, 0, minute), s, b) for n, p, m, minute, s, b in rows],
        "screen_name string, page int, max_id bigint, fetched_at timestamp, http_status int, body string",
    )


def test_pages_statuses_and_ranks(spark):
    body0 = json.dumps([tpost(BIG), tpost(10), tpost(9)])
    body1 = json.dumps([tpost(9), tpost(3, reply=1)])
    p = pages(spark, [
        ("ann", 0, None, 1, 200, body0), ("ann", 1, 8, 2, 200, body1), ("ann", 2, 2, 3, 429, '{"errors":[]}'),
        ("bob", 0, None, 1, 200, "[]"), ("cat", 0, None, 1, 404, "{}"), ("dan", 0, None, 1, 429, "{}"),
        ("dan", 0, None, 5, 500, "{}"),
    ])
    posts = tl.parse_timeline_pages(p)
    first = posts.filter("page = 0").orderBy("position").collect()
    assert [r["post_id"] for r in first] == [BIG, 10, 9] and {r["next_max_id"] for r in first} == {8}
    assert first[0]["user_id"] == BIG
    status = {r["screen_name"]: (r["status"], r["n_posts"]) for r in tl.timeline_lookup_status(p).collect()}
    assert status == {"ann": ("ok", 4), "bob": ("empty", 0), "cat": ("not_found", 0), "dan": ("error", 0)}
    recent = tl.recent_posts(posts, page_size=2, pages=2).orderBy("rank").collect()
    assert [(r["post_id"], r["rank"]) for r in recent] == [(BIG, 1), (10, 2), (9, 3), (3, 4)]
    paged = {r["post_id"]: (r["page"], r["rank"]) for r in tl.timeline_page(posts, page_size=2, pages=2).collect()}
    assert paged == {BIG: (0, 1), 10: (0, 2), 9: (1, 1), 3: (1, 2)}
    assert tl.timeline_cursor_faults(p).count() == 0
    bad = pages(spark, [
        ("eve", 0, None, 1, 200, json.dumps([tpost(20), tpost(15)])), ("eve", 1, 15, 2, 200, "[]"),
        ("eve", 0, None, 7, 200, json.dumps([tpost(30)])), ("eve", 1, None, 8, 200, "[]"),
        ("eve", 1, 3, 9, 429, "{}"),
    ])
    faults = sorted((r["fetched_at"].minute, r["max_id"], r["expected_max_id"]) for r in tl.timeline_cursor_faults(bad).collect())
    assert faults == [(2, 15, 14), (8, None, 29), (9, 3, 29)]


def test_requests_round_trip_in_id_order(spark):
    p = pages(spark, [("ann", 0, None, 1, 200, json.dumps([tpost(11, reply=4, text="a\n b"), tpost(BIG), tpost(2)]))])
    items = tl.content_item_rows(tl.recent_posts(tl.parse_timeline_pages(p)))
    req = tl.scoring_requests(items).collect()[0]
    parsed = json.loads(req["request"])["contentItems"]
    assert [x["id"] for x in parsed] == [str(BIG), "11", "2"]
    assert parsed[1] == {"userid": str(BIG), "id": "11", "sourceid": "feed-client", "contenttype": "text/plain",
                         "language": None, "content": "a\n b", "reply": True, "forward": False}
    assert req["n_items"] == 3


def tree(traits):
    """A made-up score reply with the given (trait id, facet percentages) nodes."""
    nodes = [{"id": t, "children": [{"id": f"{t}_{i}", "percentage": v} for i, v in enumerate(vals)]} for t, vals in traits]
    return json.dumps({"tree": {"children": [{"children": [{"children": nodes}]}]}})


def test_facets_by_name_and_position(spark):
    full = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6]
    rows = [
        ("a", dt.datetime(2026, 4, 1), 200, tree([("Neuroticism", full), ("Candor", full), ("Openness", full[:3]),
                                                 ("Agreeableness", [0.5, None]), ("Extraversion", full), ("Conscientiousness", full)])),
        ("b", dt.datetime(2026, 4, 1), 429, None),
        ("b", dt.datetime(2026, 4, 2), 200, tree([("Openness", full)])),
        ("c", dt.datetime(2026, 4, 2), 200, "{not json"),
        ("d", dt.datetime(2026, 4, 2), 404, None),
        ("e", dt.datetime(2026, 4, 3), 429, None),
        ("e", dt.datetime(2026, 4, 3), 200, tree([("Openness", full)])),
    ]
    resp = spark.createDataFrame(rows, "screen_name string, requested_at timestamp, http_status int, body string")
    status = {r["screen_name"]: r["status"] for r in sc.score_lookup_status(resp).collect()}
    assert status == {"a": "ok", "b": "ok", "c": "error", "d": "not_found", "e": "ok"}
    facets = sorted((r["screen_name"], r["facet"], r["percentage"]) for r in sc.extract_facets(sc.usable_trees(resp)).collect())
    assert facets == [("a", "Extraversion_5", 0.6), ("a", "Neuroticism_4", 0.5), ("b", "Openness_3", 0.4), ("e", "Openness_3", 0.4)]
    anomalies = {r["screen_name"]: (r["n_traits"], r["unknown_traits"], r["short_traits"], r["null_facets"])
                 for r in sc.score_response_anomalies(sc.usable_trees(resp)).collect()}
    assert anomalies["a"] == (6, ["Candor"], ["Openness"], 1)
    assert anomalies["b"] == (1, [], [], 0)


def test_repeated_facet_id_keeps_later_trait(spark):
    body = json.dumps({"tree": {"children": [{"children": [{"children": [
        {"id": "Openness", "children": [{"id": "x", "percentage": 0.1}] * 3 + [{"id": "Same", "percentage": 0.2}]},
        {"id": "Agreeableness", "children": [{"id": "y", "percentage": 0.9}, {"id": "Same", "percentage": 0.7}]},
    ]}]}]}})
    resp = spark.createDataFrame([("a", dt.datetime(2026, 4, 1), 200, body)], "screen_name string, requested_at timestamp, http_status int, body string")
    got = [(r["trait"], r["facet"], r["percentage"]) for r in sc.extract_facets(sc.usable_trees(resp)).collect()]
    assert got == [("Agreeableness", "Same", 0.7)]


def test_lexicon_scores_match_brute_force(spark):
    folder = data_dir("sf0.01")
    recent = jobs._recent(spark, folder).toPandas()
    lexicon = spark.read.parquet(f"{folder}/lexicon.parquet").toPandas()
    weights = {}
    for w, f, x in lexicon.itertuples(index=False):
        weights.setdefault(w.lower(), []).append((f, x))
    facets = sorted(set(lexicon["facet"]))
    want = {}
    for name, texts in recent.groupby("screen_name")["text"]:
        toks = [t for text in texts for t in regex.findall(r"\p{L}+", text.lower())]
        if not toks:
            continue
        sums = dict.fromkeys(facets, 0.0)
        for t in toks:
            for f, x in weights.get(t, []):
                sums[f] += x
        for f in facets:
            want[(name, f)] = (len(toks), sums[f] / len(toks))
    got = {(r["screen_name"], r["facet"]): (r["n_tokens"], r["score"]) for r in jobs.score_lexicon(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k, (n, s) in want.items():
        assert got[k][0] == n and abs(got[k][1] - s) < 1e-12
