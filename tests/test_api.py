"""The public operators compose into the jobs and keep their laws."""


from pyspark.sql import functions as F

from placetraits import api
from placetraits.operators import attempts as att
from placetraits.plans import jobs

from .conftest import data_dir


def test_build_roster_both_policies(spark):
    folder = data_dir("odd")
    posts = api.read_posts(spark, f"{folder}/feed_messages.parquet")
    boxes = spark.read.parquet(f"{folder}/geo_boxes.parquet")
    cols = ["idx", "region", "screen_name"]
    prio = sorted(map(tuple, api.build_roster(posts, boxes).select(*cols).collect()))
    assert prio == sorted(map(tuple, jobs.collect_roster(spark, folder).select(*cols).collect()))
    first = sorted(map(tuple, api.build_roster(posts, boxes, policy="first_seen").select(*cols).collect()))
    assert first == sorted(map(tuple, jobs.collect_roster_first_seen(spark, folder).select(*cols).collect()))


def test_two_cursor_pages_equal_the_recent_posts(spark):
    posts = api.explode_timelines(spark.read.parquet(f"{data_dir('sf0.01')}/timeline_pages.parquet"))
    page0 = api.timeline_page(posts, page_size=3)
    cursors = page0.groupBy("screen_name").agg((F.min("post_id") - 1).alias("max_id"))
    page1 = api.timeline_page(posts, cursors, page_size=3)
    both = sorted((r["screen_name"], r["post_id"]) for r in api.union_batches(page0, page1).collect())
    recent = sorted((r["screen_name"], r["post_id"]) for r in api.recent_posts(posts, page_size=3, pages=2).collect())
    assert both == recent and len(both) == len(set(both))


def test_legacy_reply_flag_is_inverted(spark):
    recent = api.recent_posts(api.explode_timelines(spark.read.parquet(f"{data_dir('sf0.01')}/timeline_pages.parquet")))
    a = {(r["screen_name"], r["id"]): r["reply"] for r in api.to_content_items(recent).collect()}
    b = {(r["screen_name"], r["id"]): r["reply"] for r in api.to_content_items(recent, legacy_reply=True).collect()}
    assert a.keys() == b.keys() and all(a[k] != b[k] for k in a) and any(a.values())


def test_sum_and_mean_traits_equal_region_profiles(spark):
    folder = data_dir("sf0.01")
    values = jobs._values(spark, folder)
    mine = sorted(map(tuple, api.mean_traits(api.sum_traits(api.rekey_by_region(values)), 1000).collect()))
    want = sorted(map(tuple, jobs.region_profiles_literal(spark, folder).collect()))
    assert [r[:3] for r in mine] == [r[:3] for r in want]
    assert all(abs(x[3] - y[3]) < 1e-12 and abs(x[4] - y[4]) < 1e-12 for x, y in zip(mine, want))


def test_scoring_batches_until_nobody_finishes(spark):
    folder = data_dir("sf0.01")
    roster = jobs._clean_roster(spark, folder)
    statuses = jobs.user_profiles(spark, folder)
    log = spark.createDataFrame([], "attempt_id bigint, idx bigint, region string, screen_name string, batch_no int, attempted_at timestamp, outcome string")
    rounds = 0
    while True:
        batch = api.score_pending(roster, log, statuses, batch_size=2).checkpoint()
        rows = batch.collect()
        if not rows:
            break
        log = log.unionByName(att.as_log_rows(batch)).checkpoint()
        rounds += 1
        if all(r["outcome"] not in att.FINAL_OUTCOMES for r in rows):
            break
    logged = {(r["idx"], r["region"]) for r in log.collect()}
    every = {(r["idx"], r["region"]) for r in roster.collect()}
    assert logged == every
    final = {(r["idx"], r["region"]): r["status"] for r in statuses.collect()}
    for r in log.collect():
        assert r["outcome"] == final[(r["idx"], r["region"])]
    assert rounds >= 3
