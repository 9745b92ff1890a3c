"""The live roster doesn't depend on micro-batches or restarts; made-up feeds show the turns."""

import datetime as dt
import json

import pytest

from placetraits.streaming import feed_streams as fst
from placetraits.streaming import live_roster as live

BOXES = [(1, "A", 0.0, 0.0, 10.0, 10.0), (2, "B", 5.0, 0.0, 20.0, 10.0), (3, "no box", 9.0, 0.0, 1.0, 1.0), (4, "C", 0.0, 0.0, 20.0, 10.0)]
A, BOTH, B = 1.0, 7.0, 15.0
# Who posts where, in order of arrival; a name in capitals is protected.
FEED = [("ann", B), ("ann", A), ("BOB", A), ("cat", BOTH), ("dan", A), ("dan", BOTH), ("eve", BOTH), ("", 0), ("cat", B), ("BOB", B), ("bob", B), ("fay", B), ("gus", A), ("ann", A), ("hal", B)]
# With two names a box: A ends at cat, B admits dan and eve, and C begins after eve.
ROSTER = [(2, "A", "ann"), (4, "A", "cat"), (6, "B", "dan"), (7, "B", "eve"), (10, "C", "bob"), (11, "C", "fay")]


def message(name, lon):
    user = {"id": 1, "screen_name": name.lower(), "protected": name.isupper()}
    return json.dumps({"id": 5, "user": user, "coordinates": {"coordinates": [lon, 1.0]}}) if name else "broken {"


@pytest.mark.parametrize("cuts", [[15], [4, 15], [1, 2, 3, 5, 6, 7, 9, 10, 11, 15]])
def test_turns(spark, tmp_path, cuts):
    boxes = spark.createDataFrame(BOXES, "priority int, region string, west double, south double, east double, north double")
    when = dt.datetime(2026, 3, 2)
    start = 0
    for cut in cuts:
        rows = [(k, when, message(*FEED[k])) for k in range(start, cut)]
        # The recorder writes one row twice.
        spark.createDataFrame(rows + rows[:1], fst.FEED_TABLE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        start = cut
        feed = fst.read_feed_stream(spark, f"{tmp_path}/feed")
        live.collect_roster_live(feed, boxes, f"{tmp_path}/out", f"{tmp_path}/checkpoint", quota=2)
    assert sorted(tuple(r) for r in live.live_roster(spark, f"{tmp_path}/out").collect()) == ROSTER
    # A micro-batch that is repeated after its users were written admits the same ones again.
    last = spark.read.parquet(f"{tmp_path}/out/arrivals").agg({"batch_id": "max"}).first()[0]
    again = spark.read.parquet(f"{tmp_path}/out/arrivals").filter(f"batch_id = {last}")
    live.admit_arrivals(again, last, boxes, f"{tmp_path}/out/roster", 2)
    assert sorted(tuple(r) for r in live.live_roster(spark, f"{tmp_path}/out").collect()) == ROSTER
