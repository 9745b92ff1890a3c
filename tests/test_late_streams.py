"""Registered stream jobs on a feed of several files, with late messages and reruns."""

import datetime as dt

from placetraits.plans import jobs, streams


def write_feed(spark, folder, rows):
    df = spark.createDataFrame(rows, "seq bigint, received_at timestamp, value string").coalesce(1)
    df.write.mode("append").parquet(f"{folder}/feed_messages.parquet")


def test_late_messages_and_copies(spark, tmp_path):
    folder, noon = str(tmp_path), dt.datetime(2026, 3, 2, 12)
    late = noon - dt.timedelta(hours=2)
    write_feed(spark, folder, [(1, noon, "broken"), (2, noon, "")])
    first = streams.stream_quarantine(spark, folder)
    assert first.count() == 2
    write_feed(spark, folder, [(3, late, "late"), (1, noon, "broken")])
    write_feed(spark, folder, [(4, noon + dt.timedelta(hours=3), "[1]"), (2, noon, "")])
    streamed = sorted(map(tuple, streams.stream_quarantine(spark, folder).collect()))
    assert streamed == sorted(map(tuple, jobs.quarantine_bad_messages(spark, folder).collect()))
    assert [r[0] for r in streamed] == [1, 2, 3, 4]


def test_earlier_results_stay_readable(spark, tmp_path):
    folder = str(tmp_path)
    write_feed(spark, folder, [(1, dt.datetime(2026, 3, 2), "broken")])
    first = jobs.quarantine_bad_messages(spark, folder)
    jobs.quarantine_bad_messages(spark, folder)
    assert first.count() == 1
