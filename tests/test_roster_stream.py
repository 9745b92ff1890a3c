"""A roster streamed in parts equals the batch roster after every part."""

import datetime as dt

import pytest

from placetraits.operators import collection as col
from placetraits.operators.messages import parse_messages
from placetraits.streaming import feed_streams as fst
from placetraits.streaming import roster_stream as rst

from .test_live_roster import BOXES, FEED, message


def rows(df):
    return sorted(tuple(r) for r in df.select("idx", "region", "screen_name").collect())


@pytest.mark.parametrize("quota, cuts", [(2, [1, 6, 15]), (100, [1, 15])])
def test_parts(spark, tmp_path, quota, cuts):
    boxes = spark.createDataFrame(BOXES, "priority int, region string, west double, south double, east double, north double")
    start, settled = 0, set()
    for cut in cuts:
        part = [(k, dt.datetime(2026, 3, 2), message(*FEED[k])) for k in range(start, cut)]
        spark.createDataFrame(part, fst.FEED_TABLE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed")
        start = cut
        fst.ingest_feed(fst.read_feed_stream(spark, f"{tmp_path}/feed"), f"{tmp_path}/in", f"{tmp_path}/in_checkpoint")
        got = rst.collect_roster_stream(spark, f"{tmp_path}/in/arrivals", boxes, f"{tmp_path}/out", f"{tmp_path}/checkpoint", quota)
        parsed = parse_messages(spark.read.parquet(f"{tmp_path}/feed"))
        firsts = col.first_sighting_per_box(col.sightings(parsed, boxes)).checkpoint()
        want = col.roster_priority(firsts, col.box_priorities(boxes), quota, lambda admitted: admitted.checkpoint())
        assert rows(got) == rows(want)
        lines = rst.stored_lines(spark, f"{tmp_path}/out/settled")
        now = set() if lines is None else set(rows(lines))
        assert settled <= now <= set(rows(want))
        settled = now
    # A micro-batch that is repeated after its lines were written changes nothing.
    last = spark.read.parquet(f"{tmp_path}/out/sightings").agg({"batch": "max"}).first()[0]
    rst.settle_places(spark, last, boxes, f"{tmp_path}/out", quota)
    assert rows(rst.stored_roster(spark, f"{tmp_path}/out")) == rows(want)
