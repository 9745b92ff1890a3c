"""The test of regional differences against all possible deals, and its laws."""

from itertools import combinations

import numpy as np
import pytest

from placetraits.operators import differences as diff

SCHEMA = "region string, screen_name string, " + ", ".join(f"{t} double" for t in diff.TRAITS)


def exact_share(a, b):
    """The share of all deals that set the groups at least as far apart as they are."""
    both, n = np.vstack((a, b)), len(a)
    total, gaps = both.sum(axis=0), []
    for chosen in combinations(range(len(both)), n):
        first = both[list(chosen)].sum(axis=0)
        gaps.append(np.linalg.norm(first / n - (total - first) / len(b)))
    return np.mean(np.array(gaps) >= gaps[0] - 1e-9), gaps[0]


def table(spark, groups, shift=0.0):
    rows = [(region, f"u{k}", *map(float, v + shift)) for region, values in groups.items() for k, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("block_users", [2, 4096])
def test_p_values_equal_all_deals(spark, block_users):
    rng = np.random.default_rng(5)
    groups = {"a": rng.random((6, 5)), "b": rng.random((7, 5)) + 0.25, "c": rng.random((1, 5)), "d": rng.random((5, 5))}
    got = {(r.region_a, r.region_b): r for r in diff.region_difference_test(table(spark, groups), block_users=block_users).collect()}
    assert set(got) == set(combinations("abcd", 2))
    for (x, y), r in got.items():
        share, distance = exact_share(groups[x], groups[y])
        assert (r.n_a, r.n_b) == (len(groups[x]), len(groups[y]))
        assert r.distance == pytest.approx(distance) and abs(r.p_value - share) < 0.03


def test_equal_regions_and_shifted_values(spark):
    values = np.random.default_rng(6).random((9, 5))
    groups = {"a": values, "b": values, "c": values[:4] * 1.5}
    plain = {(r.region_a, r.region_b): r.p_value for r in diff.region_difference_test(table(spark, groups)).collect()}
    moved = {(r.region_a, r.region_b): r.p_value for r in diff.region_difference_test(table(spark, groups, shift=0.5)).collect()}
    assert plain == moved and plain["a", "b"] == 1
    assert diff.region_difference_test(table(spark, groups).limit(0)).count() == 0


def test_one_language_leaves_the_plain_difference(spark):
    """Made-up users: with one language nothing is adjusted; with two, only like is compared with like."""
    users = [("a", "u1", 0.2, "en"), ("a", "u2", 0.4, "en"), ("b", "u3", 0.5, "en"), ("b", "u4", 0.9, "de"), ("a", "u5", 0.8, "de"), ("a", "u6", 0.0, None)]

    def compare(rows):
        values = spark.createDataFrame([(r, u, "f", v) for r, u, v, _ in rows], "region string, screen_name string, facet string, percentage double")
        posts = spark.createDataFrame([(u, lang) for _, u, _, lang in rows], "screen_name string, lang string")
        return diff.compare_regions_within_language(values, diff.user_languages(posts)).first()

    one = compare(users[:3])
    assert one.adjusted_diff == pytest.approx(one.raw_diff) == pytest.approx(-0.2)
    two = compare(users)
    assert (two.n_languages, two.n_a, two.n_b) == (2, 3, 2)
    assert two.raw_diff == pytest.approx(0.35 - 0.7) and two.adjusted_diff == pytest.approx((-0.2 * 2 / 3 - 0.1 / 2) / (2 / 3 + 1 / 2))
