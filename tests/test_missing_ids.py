"""Messages without a post or user id: a made-up feed in which they must not count as one post or one account."""

import datetime as dt
import json

from placetraits.operators import feed_stats as fs
from placetraits.operators import messages as msg
from placetraits.operators.regions import tag_points
from placetraits.schemas import FEED_TABLE
from placetraits.streaming import feed_streams as fst

WHEN = dt.datetime(2026, 3, 2)
POSTS = [(1, 10, "a"), (1, 10, "a"), (None, 10, "a"), (None, None, "b"), (None, None, "c"), (2, None, "c"), (3, 11, "d"), (4, 11, "e")]


def message(post_id, user_id, name):
    user = {"id": user_id, "screen_name": name, "protected": False}
    return json.dumps({"id": post_id, "created_at": "Mon Mar 02 10:15:22 +0000 2026", "user": user, "coordinates": {"coordinates": [1.0, 1.0]}})


def test_missing_ids_are_no_post_and_no_account(spark, tmp_path):
    feed = spark.createDataFrame([(k, WHEN, message(*p)) for k, p in enumerate(POSTS)], FEED_TABLE)
    boxes = spark.createDataFrame([(1, "A", 0.0, 0.0, 2.0, 2.0)], "priority int, region string, west double, south double, east double, north double")
    parsed = msg.parse_feed_messages(feed)
    assert [(r.post_id, r.n_deliveries) for r in fs.redelivered_posts(parsed).collect()] == [(1, 2)]
    assert [(r.user_id, r.names) for r in fs.screen_name_changes(parsed).collect()] == [(11, ["d", "e"])]
    assert {r.user_id: r.n_posts for r in fs.author_activity(parsed, boxes).collect()} == {10: 1, 11: 2, None: 1}

    feed.coalesce(1).write.parquet(f"{tmp_path}/feed")
    fst.ingest_feed(fst.read_feed_stream(spark, f"{tmp_path}/feed"), f"{tmp_path}/in", f"{tmp_path}/c1")
    fst.stream_region_hourly_volume(fst.read_arrivals_stream(spark, f"{tmp_path}/in/arrivals"), boxes, f"{tmp_path}/out", f"{tmp_path}/c2")
    batch = fs.region_hourly_volume(tag_points(msg.public_posts(parsed), boxes))
    columns = ["region", "hour", "n_posts", "n_users"]
    assert spark.read.parquet(f"{tmp_path}/out").select(columns).collect() == batch.select(columns).collect()
