"""Runnable jobs: each takes a Spark session and a folder of input tables.

The folder holds one Parquet dataset per table (``feed_messages``,
``geo_boxes``, ``roster_lines``, ``timeline_pages``, ``score_responses``,
``score_attempts``, ``lexicon``).  Jobs that write (rosters, quarantines,
profile records, merged tables, the attempts log) write below a stable
folder per input in the session's shared folder; see
:func:`placetraits.config.job_dir`.  Each job returns its result as a
DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import config
from ..config import BATCH_SIZE, LITERAL_DENOMINATOR, MAX_BATCHES, PAGE_SIZE, PAGES, QUOTA, job_dir
from ..operators import attempts as att
from ..operators import collection as col
from ..operators import differences as diff
from ..operators import feed_stats as fs
from ..operators import lexicon as lex
from ..operators import lookup_plan as plan
from ..operators import messages as msg
from ..operators import profiles as prof
from ..operators import raw_feed as raw
from ..operators import regions as reg
from ..operators import roster as ros
from ..operators import scoring as sc
from ..operators import timelines as tl
from ..operators import users as us
from ..operators import withdrawals as wd
from ..operators.model_scoring import WritingStyleModel, score_with
from ..sources import sinks
from ..sources.tables import read_feed, read_table


# ---------------------------------------------------------------- shared inputs

def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.parse_feed_messages(read_feed(spark, tables_dir))


def _boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geo_boxes")


def _width(spark: SparkSession, tables_dir: str) -> int:
    return msg.seq_bucket_width(read_feed(spark, tables_dir))


def _tagged_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public posts with each valid box that holds them, without arrival numbers."""
    return reg.tag_points(msg.public_posts(_parsed(spark, tables_dir)), _boxes(spark, tables_dir))


def _scanned_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ros.read_roster(read_table(spark, tables_dir, "roster_lines"))


def _clean_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ros.clean_roster(_scanned_roster(spark, tables_dir))


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "timeline_pages")


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.parse_timeline_pages(_pages(spark, tables_dir))


def _only(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of ``users``, by screen name."""
    return rows.join(users.select("screen_name").distinct(), "screen_name", "left_semi").select(rows.columns)


def _recent(spark: SparkSession, tables_dir: str, users: DataFrame | None = None) -> DataFrame:
    """Newest posts of everyone, or of ``users`` only; pages of others are then never parsed."""
    pages = _pages(spark, tables_dir)
    if users is not None:
        pages = _only(pages, users)
    return tl.recent_posts(tl.parse_timeline_pages(pages), PAGE_SIZE, PAGES)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_responses")


def _attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_attempts")


def _lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def _batched(spark: SparkSession, tables_dir: str, max_batches: int | None = MAX_BATCHES) -> DataFrame:
    return ros.assign_batches(_clean_roster(spark, tables_dir), BATCH_SIZE, max_batches)


def _values(spark: SparkSession, tables_dir: str, max_batches: int | None = MAX_BATCHES) -> DataFrame:
    users = _batched(spark, tables_dir, max_batches) if max_batches is not None else _clean_roster(spark, tables_dir)
    return prof.profile_values(users, _responses(spark, tables_dir))


# ---------------------------------------------------------------- feed

def parse_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct feed message as a typed row with its outcome label."""
    return _parsed(spark, tables_dir).select(*msg.PARSED_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable messages with the reason, written as their own table."""
    out = job_dir(spark, tables_dir, "quarantine")
    return sinks.write_table(msg.quarantine_bad_messages(_parsed(spark, tables_dir)), out)


def public_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.public_posts(_parsed(spark, tables_dir)).select(
        "seq", "post_id", "user_id", "screen_name", "created_at", "lon", "lat"
    )


def number_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.number_arrivals(_parsed(spark, tables_dir), _width(spark, tables_dir)).select("seq", "idx", "screen_name")


def valid_geo_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.valid_geo_boxes(_boxes(spark, tables_dir))


def tag_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.tag_regions(_parsed(spark, tables_dir), _boxes(spark, tables_dir)).select(
        "seq", "priority", "region", "screen_name", "protected", "lon", "lat"
    )


def box_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.box_overlaps(_boxes(spark, tables_dir))


def _first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return col.first_seen(_parsed(spark, tables_dir), _boxes(spark, tables_dir), _width(spark, tables_dir))


def first_seen_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _first_seen(spark, tables_dir)


def cap_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    capped = col.cap_per_region(_first_seen(spark, tables_dir), QUOTA)
    return capped.select("region", "screen_name", "first_seq", "rank")


def users_in_several_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return col.users_in_several_regions(_tagged_posts(spark, tables_dir))


STAGED_COLUMNS = [
    "seq", "received_at", "post_id", "created_at", "user_id", "screen_name", "protected", "lon", "lat", "value",
]


def _staged(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """The feed parsed once and stored, partitioned by outcome.

    Usable rows keep their typed post columns without the raw text; bad rows
    keep the raw text for the quarantine.  Later steps read this compact table
    instead of parsing the messages again.
    """
    parsed = _parsed(spark, tables_dir)
    keep_text = F.when(F.col("outcome") != F.lit(msg.USABLE), F.col("value"))
    staged = parsed.select(*[keep_text.alias("value") if c == "value" else c for c in STAGED_COLUMNS], "outcome")
    return sinks.write_table(staged, f"{work}/parsed", ["outcome"])


def _quarantine_from(staged: DataFrame, folder: str) -> DataFrame:
    return sinks.write_table(msg.quarantine_bad_messages(staged), folder)


def _priority_roster(spark: SparkSession, tables_dir: str, work: str, quota: int = QUOTA, staged: DataFrame | None = None) -> DataFrame:
    """The priority-policy roster, with the per-box first sightings stored first."""
    boxes = _boxes(spark, tables_dir)
    if staged is None:
        staged = _staged(spark, tables_dir, work)
    sights = col.sightings(staged, boxes, _width(spark, tables_dir))
    per_box = sinks.write_table(col.first_sighting_per_box(sights), f"{work}/first_per_box", ["priority"])
    steps = iter(range(1_000_000))

    def persist(df: DataFrame) -> DataFrame:
        return sinks.write_table(df, f"{work}/admitted/step={next(steps)}")

    return col.roster_priority(per_box, col.box_priorities(boxes), quota, persist)


def collect_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed to roster under the priority policy.

    Bad messages go to the quarantine table, invalid boxes are skipped, the
    roster lines are appended to the roster folder (users already there are
    not written again), and the roster is returned.
    """
    work = job_dir(spark, tables_dir, "collect_roster")
    staged = _staged(spark, tables_dir, work)
    _quarantine_from(staged, f"{work}/quarantine")
    roster = sinks.write_table(_priority_roster(spark, tables_dir, work, staged=staged), f"{work}/result")
    sinks.append_roster(roster, f"{work}/roster")
    return roster


def collect_roster_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed to roster in one pass: each author goes to the box of their first sighting."""
    work = job_dir(spark, tables_dir, "collect_roster_first_seen")
    staged = _staged(spark, tables_dir, work)
    _quarantine_from(staged, f"{work}/quarantine")
    firsts = col.first_seen(staged, _boxes(spark, tables_dir), _width(spark, tables_dir))
    roster = sinks.write_table(col.roster_first_seen(firsts, QUOTA), f"{work}/result")
    sinks.append_roster(roster, f"{work}/roster")
    return roster


def policy_roster_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = job_dir(spark, tables_dir, "policy_roster_diff")
    staged = _staged(spark, tables_dir, work)
    priority = _priority_roster(spark, tables_dir, work, staged=staged)
    first = col.roster_first_seen(col.first_seen(staged, _boxes(spark, tables_dir), _width(spark, tables_dir)), QUOTA)
    return col.policy_roster_diff(priority, first)


def write_roster_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The priority roster as headerless lines, appended to a roster folder."""
    work = job_dir(spark, tables_dir, "write_roster_lines")
    roster = sinks.write_table(_priority_roster(spark, tables_dir, work), f"{work}/result")
    sinks.append_roster(roster, f"{work}/roster")
    return ros.roster_lines(roster)


def region_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.region_hourly_volume(_tagged_posts(spark, tables_dir))


def top_posters_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.top_posters_per_region(_tagged_posts(spark, tables_dir), 10)


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.author_activity(_parsed(spark, tables_dir), _boxes(spark, tables_dir))


def approx_distinct_users_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.approx_distinct_users_per_region(_tagged_posts(spark, tables_dir))


def region_grid_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.region_grid_density(_tagged_posts(spark, tables_dir), 0.01)


def feed_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.feed_quality_daily(_parsed(spark, tables_dir), _boxes(spark, tables_dir))


def redelivered_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.redelivered_posts(_parsed(spark, tables_dir))


def screen_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.screen_name_changes(_parsed(spark, tables_dir))


def case_colliding_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.case_colliding_names(_parsed(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.late_arrivals(_parsed(spark, tables_dir), 300.0)


def load_raw_feed(spark: SparkSession, tables_dir: str, messages: DataFrame | None = None) -> DataFrame:
    """A feed kept as text only: distinct usable messages with numbers of their own.

    ``messages`` has the texts in ``value``; :func:`read_message_lines` reads
    them from text files.  Unusable texts are written aside with the reason.
    """
    work = job_dir(spark, tables_dir, "load_raw_feed")
    if messages is None:
        messages = read_feed(spark, tables_dir).select("value")
    parsed = sinks.write_table(raw.parse_raw_feed(messages), f"{work}/parsed", ["outcome"])
    sinks.write_table(raw.bad_texts(parsed), f"{work}/quarantine")
    return raw.number_raw_feed(parsed, lambda df: sinks.write_table(df, f"{work}/ranges"))


def purge_withdrawn_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The public posts that their authors have neither deleted nor closed to the public since.

    Each run writes a new version of the store, from the feed and the version before.
    """
    work = job_dir(spark, tables_dir, "purge_withdrawn_posts")
    complete = sinks.versions(spark, work, "posts")
    stored = None
    if complete:
        stored = {name: spark.read.parquet(f"{work}/version={complete[-1]}/{name}") for name in ("deleted", "accounts", "posts")}
    merged = wd.merge_withdrawals(read_feed(spark, tables_dir), _parsed(spark, tables_dir), stored)
    new = f"{work}/version={max(sinks.versions(spark, work), default=0) + 1}"
    for name in ("deleted", "accounts"):
        merged[name].write.parquet(f"{new}/{name}")
        merged[name] = spark.read.parquet(f"{new}/{name}")
    wd.without_withdrawn(merged["posts"], merged["deleted"], merged["accounts"]).write.parquet(f"{new}/posts")
    return spark.read.parquet(f"{new}/posts")


# ---------------------------------------------------------------- roster file

def read_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scanned_roster(spark, tables_dir)


def roster_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected roster lines with the reason, written beside the roster."""
    out = job_dir(spark, tables_dir, "roster_line_errors")
    return sinks.write_table(ros.roster_line_errors(_scanned_roster(spark, tables_dir)), out)


def clean_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean_roster(spark, tables_dir)


def filter_roster_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ros.filter_roster_regions(_clean_roster(spark, tables_dir), ["LISBON", "toronto"])


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _batched(spark, tables_dir)


def take_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ros.take_batch(_clean_roster(spark, tables_dir), "Toronto", BATCH_SIZE)


def roster_region_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ros.roster_region_sizes(_scanned_roster(spark, tables_dir))


def merge_roster_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts a fresh priority collection into the stored roster; writes the merge."""
    work = job_dir(spark, tables_dir, "merge_roster_runs")
    new_run = _priority_roster(spark, tables_dir, work).withColumn("region", F.lower("region"))
    merged = ros.merge_roster_runs(_clean_roster(spark, tables_dir), new_run)
    return sinks.write_table(merged, f"{work}/merged")


def pending_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.pending_users(_clean_roster(spark, tables_dir), _attempts(spark, tables_dir))


def batch_progress_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.batch_progress_report(_attempts(spark, tables_dir))


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.retry_queue(_attempts(spark, tables_dir))


# ---------------------------------------------------------------- timelines

def parse_timeline_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _posts(spark, tables_dir)


def timeline_lookup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.timeline_lookup_status(_pages(spark, tables_dir))


def recent_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recent(spark, tables_dir).select(
        "screen_name", "post_id", "rank", "created_at", "text", "lang", "reply_to"
    )


def timeline_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.timeline_page(_posts(spark, tables_dir), PAGE_SIZE, PAGES)


def roster_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.roster_posts(_clean_roster(spark, tables_dir), _recent(spark, tables_dir))


def content_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.content_items(_recent(spark, tables_dir), config.SOURCE_ID)


def scoring_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.scoring_requests(tl.content_item_rows(_recent(spark, tables_dir), config.SOURCE_ID))


def timeline_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.timeline_coverage(_pages(spark, tables_dir))


def timeline_cursor_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.timeline_cursor_faults(_pages(spark, tables_dir))


def plan_timeline_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timeline requests still to be sent for all roster users, old and new, by rate window."""
    work = job_dir(spark, tables_dir, "plan_timeline_requests")
    due = plan.due_requests(merge_roster_runs(spark, tables_dir), _pages(spark, tables_dir))
    return plan.plan_timeline_requests(due, lambda df: sinks.write_table(df, f"{work}/due"))


# ---------------------------------------------------------------- scoring

def score_lookup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.score_lookup_status(_responses(spark, tables_dir))


def flatten_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.flatten_traits(sc.usable_trees(_responses(spark, tables_dir)))


def extract_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.extract_facets(sc.usable_trees(_responses(spark, tables_dir)))


def score_response_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.score_response_anomalies(sc.usable_trees(_responses(spark, tables_dir)))


def facet_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.facet_catalog(sc.flatten_traits(sc.usable_trees(_responses(spark, tables_dir))))


def score_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.score_lexicon(_recent(spark, tables_dir), _lexicon(spark, tables_dir))


def lexicon_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lex.lexicon_coverage(_recent(spark, tables_dir), _lexicon(spark, tables_dir))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _posts(spark, tables_dir)
    return us.user_profiles(
        _clean_roster(spark, tables_dir),
        _pages(spark, tables_dir),
        posts,
        tl.recent_posts(posts, PAGE_SIZE, PAGES),
        _responses(spark, tables_dir),
    )


def score_next_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores each region's next batch and upserts it into the attempts log.

    The log lives in the job folder, partitioned by region and batch number;
    rewriting a batch replaces its partition, so a retried run never
    duplicates rows.  Batches logged by earlier runs count as done, so a rerun
    takes the following users.
    """
    work = job_dir(spark, tables_dir, "score_next_batch")
    roster = _clean_roster(spark, tables_dir)
    log = f"{work}/attempts_log"
    attempts = _attempts(spark, tables_dir)
    if sinks.path_exists(spark, log):
        attempts = attempts.unionByName(spark.read.parquet(log).select(attempts.columns))
    users = sinks.write_table(att.next_batch(roster, attempts, BATCH_SIZE), f"{work}/users")
    pages = _only(_pages(spark, tables_dir), users)
    posts = tl.parse_timeline_pages(pages)
    recent = tl.recent_posts(posts, PAGE_SIZE, PAGES)
    statuses = us.user_profiles(users, pages, posts, recent, _only(_responses(spark, tables_dir), users))
    batch = sinks.write_table(att.score_next_batch(roster, attempts, statuses, BATCH_SIZE), f"{work}/batch")
    sinks.upsert_partitions(att.as_log_rows(batch), log, ["region", "batch_no"])
    return batch


# ---------------------------------------------------------------- profiles

def _write_records(profiles: DataFrame, folder: str) -> None:
    sinks.write_single_json(prof.region_profile_records(profiles), folder)


def _scoring_statuses(batched: DataFrame, responses: DataFrame) -> DataFrame:
    return batched.join(sc.score_lookup_status(responses), "screen_name", "left").select(
        "region", "screen_name", "idx", "batch_no", F.coalesce("status", F.lit("not_scored")).alias("status")
    )


def region_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: mean of each selected facet over each region's batched, scored users.

    Rejected roster lines and every user's lookup status are written beside
    the profiles, and one record per region goes into a single JSON file.
    """
    work = job_dir(spark, tables_dir, "region_profiles")
    scanned = _scanned_roster(spark, tables_dir)
    sinks.write_table(ros.roster_line_errors(scanned), f"{work}/rejected_lines")
    batched = ros.assign_batches(ros.clean_roster(scanned), BATCH_SIZE, MAX_BATCHES)
    responses = _responses(spark, tables_dir)
    sinks.write_table(_scoring_statuses(batched, responses), f"{work}/statuses")
    profiles = sinks.write_table(prof.region_profiles(prof.profile_values(batched, responses)), f"{work}/profiles")
    _write_records(profiles, f"{work}/records")
    return profiles


def region_profiles_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.region_profiles(_values(spark, tables_dir), LITERAL_DENOMINATOR)


def region_profiles_all_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.region_profiles(_values(spark, tables_dir, None))


def region_profile_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per region with its facet means, written into a single file."""
    work = job_dir(spark, tables_dir, "region_profile_records")
    records = prof.region_profile_records(prof.region_profiles(_values(spark, tables_dir)))
    sinks.write_single_json(records, f"{work}/records")
    return records


def region_profiles_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region profiles from the offline lexicon scorer; records into one file."""
    work = job_dir(spark, tables_dir, "region_profiles_lexicon")
    batched = _batched(spark, tables_dir)
    scores = lex.score_lexicon(_recent(spark, tables_dir, batched), _lexicon(spark, tables_dir))
    values = batched.select("region", "screen_name").join(
        scores.select("screen_name", "facet", F.col("score").alias("percentage")), "screen_name"
    )
    profiles = sinks.write_table(prof.region_profiles(values), f"{work}/profiles")
    _write_records(profiles, f"{work}/records")
    return profiles


def feed_to_region_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end: collect the roster from the feed, store it, then profile it."""
    work = job_dir(spark, tables_dir, "feed_to_region_profiles")
    staged = _staged(spark, tables_dir, work)
    _quarantine_from(staged, f"{work}/quarantine")
    roster = sinks.write_table(_priority_roster(spark, tables_dir, work, staged=staged), f"{work}/result")
    sinks.append_roster(roster, f"{work}/roster")
    users = roster.withColumn("region", F.lower("region"))
    batched = ros.assign_batches(users, BATCH_SIZE, MAX_BATCHES)
    profiles = sinks.write_table(
        prof.region_profiles(prof.profile_values(batched, _responses(spark, tables_dir))), f"{work}/profiles"
    )
    _write_records(profiles, f"{work}/records")
    return profiles


def compare_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.compare_regions(prof.region_profiles(_values(spark, tables_dir)))


def region_difference_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the profiles of two regions differ by more than chance, for all pairs of regions."""
    return diff.region_difference_test(_points(spark, tables_dir))


def compare_regions_within_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Differences between regions among users who write in the same language, beside the plain ones."""
    users = _batched(spark, tables_dir)
    values = prof.profile_values(users, _responses(spark, tables_dir))
    return diff.compare_regions_within_language(values, diff.user_languages(_recent(spark, tables_dir, users)))


def approx_facet_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.approx_facet_quantiles(_values(spark, tables_dir))


def region_facet_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.region_facet_stats(_values(spark, tables_dir))


def _wide(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    batched = _batched(spark, tables_dir)
    responses = _responses(spark, tables_dir)
    values = prof.profile_values(batched, responses)
    return values, prof.region_profile_wide(values, prof.ok_users(batched, responses))


def region_profile_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _wide(spark, tables_dir)[1]


def user_region_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    values, wide = _wide(spark, tables_dir)
    return prof.user_region_affinity(prof.user_vectors(values), wide)


def region_reply_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _clean_roster(spark, tables_dir).select("region", "screen_name").join(_recent(spark, tables_dir), "screen_name")
    agg = posts.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum(F.col("reply_to").isNotNull().cast("long")).alias("n_replies")
    )
    return agg.select("region", "n_posts", "n_replies", (F.col("n_replies") / F.col("n_posts")).alias("share"))


def region_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = _clean_roster(spark, tables_dir).select("region", "screen_name").join(_recent(spark, tables_dir), "screen_name")
    per_lang = posts.groupBy("region", "lang").agg(F.count(F.lit(1)).alias("n_posts"))
    total = F.sum("n_posts").over(Window.partitionBy("region"))
    return per_lang.select("region", "lang", "n_posts", (F.col("n_posts") / total).alias("share"))


def region_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    batched = _batched(spark, tables_dir)
    return lex.region_top_words(batched, _recent(spark, tables_dir, batched), 20)


# ---------------------------------------------------------------- models

def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    values, _ = _wide(spark, tables_dir)
    return prof.user_vectors(values)


def cluster_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored users grouped into four clusters of similar profiles, across regions."""
    from ..operators.models import cluster_profiles

    return cluster_profiles(_points(spark, tables_dir), k=4)


def predict_region_from_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region predicted from each scored user's profile, with a held-out split."""
    from ..operators.models import predict_regions

    return predict_regions(_points(spark, tables_dir))


def score_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's bundled recent content scored by a model on the executors.

    The replies are stored before they are read again, since a retried task
    would run the model a second time.
    """
    work = job_dir(spark, tables_dir, "score_with_model")
    bundles = tl.bundle_content(tl.content_item_rows(_recent(spark, tables_dir), config.SOURCE_ID))
    replies = sinks.write_table(score_with(bundles), f"{work}/replies")
    status = sc.score_lookup_status(replies)
    return status.join(bundles.select("screen_name", "n_items"), "screen_name").join(
        replies.select("screen_name", "body"), "screen_name"
    ).select("screen_name", "status", "http_status", "n_items", "body")


def region_profiles_from_model(
    spark: SparkSession, tables_dir: str, model: Callable[[], object] = WritingStyleModel
) -> DataFrame:
    """Region profiles from the caller's own model instead of recorded replies.

    ``model()`` is built on the executors; its ``score(items)`` returns a score
    tree.  Users whose reply failed stay out of the means; every batched user's
    status is written beside the profiles (``not_scored``: no posts to score),
    and one record per region goes into a single JSON file.
    """
    work = job_dir(spark, tables_dir, "region_profiles_from_model")
    batched = sinks.write_table(_batched(spark, tables_dir), f"{work}/users")
    bundles = tl.bundle_content(tl.content_item_rows(_recent(spark, tables_dir, batched), config.SOURCE_ID))
    replies = sinks.write_table(score_with(bundles, model), f"{work}/replies")
    sinks.write_table(_scoring_statuses(batched, replies), f"{work}/statuses")
    profiles = sinks.write_table(prof.region_profiles(prof.profile_values(batched, replies)), f"{work}/profiles")
    _write_records(profiles, f"{work}/records")
    return profiles


# ---------------------------------------------------------------- reports

STATUSES = ["ok", "not_found", "rate_limited", "error", "empty", "not_fetched", "not_scored"]


def region_scoring_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, how the batched roster users fared on the way to a profile.

    Counts each final status (ok, not_found, rate_limited, error, empty,
    not_fetched, not_scored) of the users the batches cover, and the share
    that reached a profile, to show where a region's sample is lost.
    """
    batched = _batched(spark, tables_dir).select("idx", "region", "screen_name")
    posts = _posts(spark, tables_dir)
    statuses = us.user_profiles(
        batched, _pages(spark, tables_dir), posts, tl.recent_posts(posts, PAGE_SIZE, PAGES), _responses(spark, tables_dir)
    )
    counts = [F.sum((F.col("status") == s).cast("long")).alias(f"n_{s}") for s in STATUSES]
    agg = statuses.groupBy("region").agg(F.count(F.lit(1)).alias("n_users"), *counts)
    return agg.withColumn("ok_share", F.col("n_ok") / F.col("n_users"))


def trait_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, how the five selected trait values move together across users."""
    return prof.trait_correlations(_points(spark, tables_dir))
