"""Many boxes give the same rows as few, and repeated batches cover new users."""

import pytest

from placetraits.operators import attempts, collection, regions
from placetraits.plans import jobs, streams

from .conftest import data_dir


@pytest.fixture
def no_literals(monkeypatch):
    monkeypatch.setattr(regions, "MAX_LITERAL_BOXES", 0)
    monkeypatch.setattr(collection, "MAX_LITERAL_BOXES", 0)


def test_feed_quality_with_many_boxes(spark, no_literals):
    folder = data_dir("sf0.001")
    many = jobs.feed_quality_daily(spark, folder).collect()
    streamed = streams.stream_feed_quality(spark, folder).select(*many[0].asDict()).collect()
    regions.MAX_LITERAL_BOXES = 256
    few = jobs.feed_quality_daily(spark, folder).collect()
    assert sorted(many) == sorted(few) == sorted(streamed)
    assert sum(r["tagged"] for r in few) > 0


def test_points_on_edges_and_without_place(spark, no_literals):
    boxes = spark.createDataFrame(
        [(0, "a", -1.5, 0.0, 2.0, 1.0), (1, "b", 2.0, 0.0, 3.0, 0.5), (2, "turned", 9.0, 0.0, 8.0, 1.0)],
        "priority int, region string, west double, south double, east double, north double",
    )
    points = [(-1.5, 1.0), (2.0, 0.5), (2.5, 0.7), (8.5, 0.5), (None, 0.5), (3.0, 0.0)]
    flagged = regions.flag_in_any_box(spark.createDataFrame(points, "lon double, lat double"), boxes)
    assert {(r["lon"], r["lat"]): r["in_box"] for r in flagged.collect()} == dict(zip(points, [True, True, False, False, False, True]))


def test_the_next_batch_leaves_out_users_with_a_final_outcome(spark, tmp_path):
    folder = data_dir("sf0.01")
    spark.conf.set("spark.placetraits.output.dir", str(tmp_path))
    try:
        first, second = (jobs.score_next_batch(spark, folder).collect() for _ in range(2))
    finally:
        spark.conf.unset("spark.placetraits.output.dir")
    done = {(r["region"], r["idx"]) for r in first if r["outcome"] in attempts.FINAL_OUTCOMES}
    assert done and not done & {(r["region"], r["idx"]) for r in second}
