"""The model scorer runs the caller's model per user and its replies parse like service replies."""

import json
from collections import Counter

from placetraits.config import TRAIT_ORDER
from placetraits.operators import model_scoring as ms
from placetraits.operators import scoring as sc
from placetraits.plans import jobs

from .conftest import data_dir


class Broken:
    def score(self, items):
        raise RuntimeError("model failure made up for the test")


def test_replies_equal_the_model_run_directly(spark):
    folder = data_dir("sf0.01")
    got = {r["screen_name"]: r for r in jobs.score_with_model(spark, folder).collect()}
    requests = {r["screen_name"]: r["request"] for r in jobs.scoring_requests(spark, folder).collect()}
    assert got.keys() == requests.keys() and got
    model = ms.WritingStyleModel()
    for name, request in requests.items():
        want = model.score(json.loads(request)["contentItems"])
        assert json.loads(got[name]["body"]) == want
        assert got[name]["status"] == "ok" and got[name]["http_status"] == 200


def test_replies_feed_the_facet_extraction_and_errors_become_500(spark):
    folder = data_dir("sf0.01")
    bundles = jobs.tl.bundle_content(jobs.tl.content_item_rows(jobs._recent(spark, folder)))
    replies = ms.score_with(bundles).cache()
    facets = sc.extract_facets(sc.usable_trees(replies))
    per_user = {r["screen_name"]: r["count"] for r in facets.groupBy("screen_name").count().collect()}
    assert set(per_user.values()) == {5}
    failed = ms.score_with(bundles, Broken).collect()
    assert {r["http_status"] for r in failed} == {500}
    assert {r["status"] for r in sc.score_lookup_status(ms.score_with(bundles, Broken)).collect()} == {"error"}


class Constant:
    """Gives everyone the same percentages."""

    def score(self, items):
        return ms.score_tree({t: [(f"{t} {k}", (k + 1) / 8) for k in range(6)] for t in TRAIT_ORDER})


def test_region_means_of_a_constant_model_are_its_percentages(spark):
    folder = data_dir("sf0.001")
    profiles = jobs.region_profiles_from_model(spark, folder, Constant).collect()
    assert profiles and all(abs(r["mean"] - int(r["facet"].split()[1]) / 8 - 1 / 8) < 1e-12 for r in profiles)
    scored = {r["screen_name"] for r in jobs.scoring_requests(spark, folder).select("screen_name").collect()}
    users = Counter(r["region"] for r in jobs.assign_batches(spark, folder).collect() if r["screen_name"] in scored)
    assert {r["region"]: r["n_users"] for r in profiles} == users and len(profiles) == 5 * len(users)
    assert jobs.region_profiles_from_model(spark, folder, Broken).count() == 0
