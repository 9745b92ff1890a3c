"""Posts that were deleted or closed leave the store, also when the news comes in a later run; the feeds are made up."""

import datetime as dt
import json

from placetraits.plans import jobs

WHEN = dt.datetime(2026, 3, 2)
BIG = 1 << 60


def post(seq, post_id, user_id, protected=False, name="n"):
    user = {"id": user_id, "screen_name": name, "protected": protected}
    return seq, WHEN, json.dumps({"id": post_id, "text": f"text {seq}", "user": user})


def deleted(seq, post_id, key="delete"):
    return seq, WHEN, '{"%s": {"status": {"id": %d, "user_id": 77}}}' % (key, post_id)


def purge(spark, folder, rows):
    spark.createDataFrame(rows, "seq long, received_at timestamp, value string").write.mode("overwrite").parquet(f"{folder}/feed_messages.parquet")
    return {(r.post_id, r.seq) for r in jobs.purge_withdrawn_posts(spark, str(folder)).collect()}


def test_store_forgets_what_is_withdrawn(spark, tmp_path):
    first = [post(1, BIG + 1, 1), post(2, BIG + 2, 1), post(3, 3, 2), post(4, 4, 3), post(5, 3, 2), post(6, 6, None), post(7, None, 1), post(8, 8, 4, True), post(9, 9, 4)]
    assert purge(spark, tmp_path, [deleted(0, BIG + 1), *first]) == {(BIG + 2, 2), (3, 5), (4, 4), (9, 9)}
    # The next part of the feed alone: one post is deleted, one account closes under another name, one stays open.
    later = [deleted(10, BIG + 2, "\\u0064elete"), deleted(11, 555), post(12, 12, 3, None, "renamed"), post(13, 13, 4), (14, WHEN, "delete {")]
    assert purge(spark, tmp_path, later) == {(3, 5), (9, 9), (13, 13)}
    assert purge(spark, tmp_path, [*later, later[0]]) == {(3, 5), (9, 9), (13, 13)}
    # A copy of a deleted post that arrives after its notice stays out.
    assert purge(spark, tmp_path, [post(15, BIG + 1, 1)]) == {(3, 5), (9, 9), (13, 13)}
