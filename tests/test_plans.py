"""Physical plans: broadcasts where sizes are checked, map-side limits, no Python."""

import re

import pytest

from placetraits.operators import timelines as tl
from placetraits.plans import jobs

from .conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_tagging_broadcasts_the_boxes(spark):
    p = plan(jobs.tag_regions(spark, data_dir("sf0.01")))
    assert "BroadcastNestedLoopJoin" in p and "CartesianProduct" not in p


@pytest.mark.parametrize("name", ["cap_per_region", "recent_posts", "assign_batches", "top_posters_per_region"])
def test_top_n_is_cut_before_the_shuffle(spark, name):
    assert "WindowGroupLimit" in plan(getattr(jobs, name)(spark, data_dir("sf0.01")))


@pytest.mark.parametrize(
    "name",
    ["parse_feed_messages", "tag_regions", "first_seen_users", "region_profiles_all_users", "score_lexicon",
     "user_profiles", "feed_quality_daily", "author_activity", "timeline_cursor_faults"],
)
def test_batch_jobs_stay_in_the_jvm(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    assert "Python" not in p and "ArrowEval" not in p


@pytest.mark.parametrize("name", ["tag_regions", "public_posts", "feed_quality_daily"])
def test_messages_are_parsed_once(spark, name):
    assert optimized(getattr(jobs, name)(spark, data_dir("sf0.01"))).count("from_json(") == 1


def test_first_sightings_use_hash_aggregates(spark):
    p = plan(jobs.first_seen_users(spark, data_dir("sf0.01")))
    assert "HashAggregate(keys=[screen_name" in p and "BroadcastNestedLoopJoin" not in p


def test_scans_read_only_needed_columns(spark):
    p = plan(jobs.score_lookup_status(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<screen_name:string,requested_at:timestamp,http_status:int,body:string>" in p
    p = plan(jobs.roster_region_sizes(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<line:string>" in p
    p = plan(jobs.timeline_coverage(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[IsNotNull\(http_status\),.* EqualTo\(http_status,200\)", p)


def test_raw_text_is_shuffled_only_where_it_is_returned(spark):
    folder = data_dir("sf0.01")
    assert "first(value" in plan(jobs.parse_feed_messages(spark, folder))
    for job in (jobs.public_posts, jobs.tag_regions, jobs.region_hourly_volume):
        assert "first(value" not in plan(job(spark, folder))


def test_reports_parse_the_feed_once_and_do_not_number_it(spark):
    for job in (jobs.region_hourly_volume, jobs.region_grid_density, jobs.users_in_several_regions):
        p = plan(job(spark, data_dir("sf0.01")))
        assert p.count("from_json(") == 1 and "Window" not in p


def test_ids_and_counts_of_posts_move_no_texts(spark, tmp_path):
    tl.parse_timeline_pages(spark.read.parquet(f"{data_dir('odd')}/timeline_pages.parquet")).write.parquet(f"{tmp_path}/posts")
    posts = spark.read.parquet(f"{tmp_path}/posts")
    counts = tl.recent_posts(posts).groupBy("screen_name").count()
    for df in (tl.timeline_page(posts), tl.cursor_page(posts), counts):
        assert "text" not in plan(df)
    recent = tl.recent_posts(posts)
    assert recent.count() == recent.select("screen_name", "post_id").distinct().count()
