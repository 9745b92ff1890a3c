"""Region profiles, their summaries and the learned views, checked by their laws."""

import math

import numpy as np
from pyspark.sql import functions as F

from placetraits.config import TRAIT_ORDER
from placetraits.operators import collection as col
from placetraits.plans import jobs

from .conftest import data_dir

COLS = [t.lower() for t in TRAIT_ORDER]


def test_profiles_means_and_literal_divisor(spark):
    folder = data_dir("sf0.01")
    prof = {(r["region"], r["facet"]): r for r in jobs.region_profiles(spark, folder).collect()}
    lit = {(r["region"], r["facet"]): r for r in jobs.region_profiles_literal(spark, folder).collect()}
    assert prof.keys() == lit.keys() and prof
    for k, r in prof.items():
        assert r["region"] == r["region"].lower()
        assert abs(r["mean"] - r["total"] / r["n_users"]) < 1e-12
        assert abs(lit[k]["mean"] - r["total"] / 1000) < 1e-12
    records = {r["region"]: r for r in jobs.region_profile_records(spark, folder).collect()}
    for (region, facet), r in prof.items():
        assert abs(records[region]["facets"][facet] - r["mean"]) < 1e-12


def test_compare_regions_matches_pairwise_arithmetic(spark):
    folder = data_dir("sf0.01")
    prof = {}
    for r in jobs.region_profiles(spark, folder).collect():
        prof.setdefault(r["region"], {})[r["facet"]] = r["mean"]
    got = {(r["region_a"], r["region_b"]): r for r in jobs.compare_regions(spark, folder).collect()}
    regions = sorted(prof)
    for i, a in enumerate(regions):
        for b in regions[i + 1:]:
            shared = sorted(set(prof[a]) & set(prof[b]))
            if not shared:
                assert (a, b) not in got
                continue
            row = got[(a, b)]
            assert row["n_facets"] == len(shared)
            assert abs(row["distance"] - math.sqrt(sum((prof[a][f] - prof[b][f]) ** 2 for f in shared))) < 1e-12


def test_quantiles_within_rank_tolerance(spark):
    folder = data_dir("sf0.1")
    values = {}
    for r in jobs._values(spark, folder).collect():
        values.setdefault((r["region"], r["facet"]), []).append(r["percentage"])
    for r in jobs.approx_facet_quantiles(spark, folder).collect():
        vals = sorted(values[(r["region"], r["facet"])])
        n = len(vals)
        assert r["n_users"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            exact = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ok = [vals[i - 1] for i in range(max(1, exact - slack), min(n, exact + slack) + 1)]
            assert got in ok


def test_approx_distinct_is_close_and_exact_when_small(spark):
    folder = data_dir("sf0.1")
    sights = col.sightings(jobs._parsed(spark, folder), jobs._boxes(spark, folder))
    exact = {r["region"]: r["n"] for r in sights.groupBy("region").agg(F.countDistinct("screen_name").alias("n")).collect()}
    got = {r["region"]: r["n_users_approx"] for r in jobs.approx_distinct_users_per_region(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_affinity_is_the_nearest_region(spark):
    folder = data_dir("sf0.01")
    wide = {r["region"]: [r[c] for c in COLS] for r in jobs.region_profile_wide(spark, folder).collect() if all(r[c] is not None for c in COLS)}
    users = {(r["region"], r["screen_name"]): [r[c] for c in COLS] for r in jobs._points(spark, folder).collect()}
    got = {(r["region"], r["screen_name"]): r for r in jobs.user_region_affinity(spark, folder).collect()}
    assert got.keys() == users.keys() and got
    for key, vec in users.items():
        d, name = min((math.dist(vec, v), reg) for reg, v in wide.items())
        r = got[key]
        assert r["nearest"] == name and abs(r["distance"] - d) < 1e-12
        assert r["same"] == (name == key[0])


def test_clusters_obey_the_k_means_laws(spark):
    folder = data_dir("sf0.1")
    rows = jobs.cluster_user_profiles(spark, folder).collect()
    pts = {(r["region"], r["screen_name"]): r for r in rows}
    vecs = {(r["region"], r["screen_name"]): np.array([r[c] for c in COLS]) for r in jobs._points(spark, folder).collect()}
    assert pts.keys() == vecs.keys()
    ks = sorted({r["cluster"] for r in rows})
    assert ks == [0, 1, 2, 3]
    cent = {k: np.mean([vecs[p] for p, r in pts.items() if r["cluster"] == k], axis=0) for k in ks}
    for p, r in pts.items():
        own = np.linalg.norm(vecs[p] - cent[r["cluster"]])
        assert abs(own - r["distance"]) < 1e-9
        assert all(own <= np.linalg.norm(vecs[p] - c) + 1e-9 for c in cent.values())


def test_region_prediction_uses_a_fixed_held_out_split(spark):
    folder = data_dir("sf0.1")
    a = {(r["region"], r["screen_name"]): r for r in jobs.predict_region_from_profile(spark, folder).collect()}
    b = {(r["region"], r["screen_name"]): r for r in jobs.predict_region_from_profile(spark, folder).collect()}
    assert {k: v["split"] for k, v in a.items()} == {k: v["split"] for k, v in b.items()}
    test = [v for v in a.values() if v["split"] == "test"]
    train = [v for v in a.values() if v["split"] == "train"]
    assert test and train
    regions = {k[0] for k in a}
    assert all(v["predicted"] in regions for v in a.values())
    train_acc = sum(v["correct"] for v in train) / len(train)
    majority = max(sum(1 for v in train if v["region"] == g) for g in regions) / len(train)
    assert train_acc >= majority - 1e-9
