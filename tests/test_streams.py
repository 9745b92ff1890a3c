"""Streams replayed file by file equal the batch jobs, across a restart."""

import os
import time

import pyarrow.parquet as pq
import pytest

from placetraits.operators import messages as msg
from placetraits.plans import jobs, streams
from placetraits.streaming import feed_streams as fst
from placetraits.streaming import roster_stream as rst

from .conftest import data_dir


def stage_feed(folder, dest, parts):
    """Copies the feed into ``parts`` files of ascending seq, oldest first."""
    table = pq.read_table(f"{folder}/feed_messages.parquet").sort_by("seq")
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        paths.append((path, table.slice(lo, hi - lo)))
    return paths


def write_parts(paths):
    for path, t in paths:
        pq.write_table(t, path)
        time.sleep(0.05)


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def replay(spark, tmp_path_factory):
    folder = data_dir("odd")
    root = str(tmp_path_factory.mktemp("replay"))
    feed_dir = os.path.join(root, "feed")
    parts = stage_feed(folder, feed_dir, 5)
    write_parts(parts[:3])
    boxes = spark.read.parquet(f"{folder}/geo_boxes.parquet")

    def run():
        feed = fst.read_feed_stream(spark, feed_dir, max_files_per_trigger=1)
        fst.ingest_feed(feed, f"{root}/ingest", f"{root}/ck/ingest")
        rst.collect_roster_stream(spark, f"{root}/ingest/arrivals", boxes, f"{root}/roster", f"{root}/ck/roster")
        arr = fst.read_arrivals_stream(spark, f"{root}/ingest/arrivals")
        fst.stream_first_seen(arr, boxes, f"{root}/first", f"{root}/ck/first")
        firsts = spark.readStream.schema(fst.FIRST_SEEN).parquet(f"{root}/first")
        fst.stream_cap_per_region(firsts, f"{root}/capped", f"{root}/ck/capped", quota=7)
        arr = fst.read_arrivals_stream(spark, f"{root}/ingest/arrivals")
        fst.stream_region_hourly_volume(arr, boxes, f"{root}/hourly", f"{root}/ck/hourly")
        feed = fst.read_feed_stream(spark, feed_dir, max_files_per_trigger=2)
        fst.stream_feed_quality(feed, boxes, f"{root}/quality", f"{root}/ck/quality")
        feed = fst.read_feed_stream(spark, feed_dir, max_files_per_trigger=1)
        fst.stream_tag_regions(feed, boxes, f"{root}/tag", f"{root}/ck/tag")
        feed = fst.read_feed_stream(spark, feed_dir, max_files_per_trigger=1)
        fst.stream_quarantine(feed, f"{root}/quarantine", f"{root}/ck/quarantine")

    run()
    halfway = rst.stored_roster(spark, f"{root}/roster").count()
    write_parts(parts[3:])
    run()
    run()
    return folder, root, halfway


def test_numbering_equals_the_batch_numbering(spark, replay):
    folder, root, _ = replay
    got = rows(spark.read.parquet(f"{root}/ingest/arrivals"), ["seq", "idx", "screen_name"])
    assert got == rows(jobs.number_arrivals(spark, folder), ["seq", "idx", "screen_name"])
    assert spark.read.parquet(f"{root}/ingest/progress").select("batch_id").distinct().count() >= 5


def test_roster_stream_equals_the_batch_roster(spark, replay):
    folder, root, halfway = replay
    got = rst.stored_roster(spark, f"{root}/roster")
    assert 0 < halfway <= got.count()
    assert got.select("screen_name").distinct().count() == got.count()
    assert rows(got, ["idx", "region", "screen_name"]) == rows(jobs.collect_roster(spark, folder), ["idx", "region", "screen_name"])


def test_first_seen_and_caps_equal_batch(spark, replay):
    folder, root, _ = replay
    cols = ["screen_name", "first_seq", "idx", "priority", "region"]
    assert rows(spark.read.parquet(f"{root}/first"), cols) == rows(jobs.first_seen_users(spark, folder), cols)
    from placetraits.operators import collection as col

    want = col.cap_per_region(col.first_seen_users(col.sightings(jobs._parsed(spark, folder), jobs._boxes(spark, folder))), 7)
    cols = ["region", "screen_name", "first_seq", "rank"]
    assert rows(spark.read.parquet(f"{root}/capped"), cols) == rows(want, cols)


def test_running_counts_equal_batch(spark, replay):
    folder, root, _ = replay
    cols = ["region", "hour", "n_posts", "n_users"]
    assert rows(spark.read.parquet(f"{root}/hourly"), cols) == rows(jobs.region_hourly_volume(spark, folder), cols)
    q = jobs.feed_quality_daily(spark, folder)
    assert rows(spark.read.parquet(f"{root}/quality"), q.columns) == rows(q, q.columns)


def test_tagging_and_quarantine_equal_batch(spark, replay):
    folder, root, _ = replay
    cols = ["seq", "priority", "region", "screen_name", "lon", "lat"]
    want = jobs.tag_regions(spark, folder).filter("protected = false")
    assert rows(spark.read.parquet(f"{root}/tag/tagged"), cols) == rows(want, cols)
    cols = ["seq", "received_at", "reason", "value"]
    want = msg.quarantine_bad_messages(jobs._parsed(spark, folder))
    assert rows(spark.read.parquet(f"{root}/quarantine"), cols) == rows(want, cols)
    assert rows(spark.read.parquet(f"{root}/tag/quarantine"), cols) == rows(want, cols)


def test_a_large_feed_gets_more_partitions_than_cores(spark, tmp_path, monkeypatch):
    """The feed counts as large here because a partition is made to stand for few bytes."""
    folder = data_dir("odd")
    size = os.path.getsize(f"{folder}/feed_messages.parquet")
    monkeypatch.setattr(streams, "PARTITION_BYTES", size // 10, raising=False)
    monkeypatch.setattr(streams, "job_dir", lambda spark, tables, job: f"{tmp_path}/{job}")
    streams.stream_quarantine(spark, folder)
    partitions = [name for name in os.listdir(f"{tmp_path}/stream_quarantine/_checkpoint/state/0") if name.isdigit()]
    assert len(partitions) == -(-size // (size // 10)) > spark.sparkContext.defaultParallelism


def test_raw_text_moves_for_bad_messages_only(spark, tmp_path, monkeypatch):
    """Micro-batches come after the shuffle, so they show what it moved."""
    folder, held, set_aside = data_dir("odd"), [], fst.quarantine_bad_messages

    def look(batch):
        held.append(batch.filter("outcome = 'usable' and value is not null").count())
        return set_aside(batch)

    monkeypatch.setattr(fst, "quarantine_bad_messages", look)
    feed = fst.read_feed_stream(spark, folder, glob="feed_messages.parquet")
    fst.ingest_feed(feed, f"{tmp_path}/in", f"{tmp_path}/in_checkpoint")
    fst.stream_tag_regions(feed, spark.read.parquet(f"{folder}/geo_boxes.parquet"), f"{tmp_path}/tag", f"{tmp_path}/tag_checkpoint")
    assert held == [0, 0]
