"""Recorded timeline lookups: pages to posts, statuses, newest posts, requests.

A lookup round asks for a user's newest page of posts and then, with a
``max_id`` cursor, for the page below it.  The recorded pages are parsed as
tables; "two requests of 200" becomes one rank over each user's distinct post
ids, highest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import PAGE_SIZE, PAGES, SOURCE_ID
from ..functions.columns import is_json_array_text, post_time
from ..functions.ranking import top_n
from ..schemas import TIMELINE_BODY
from .messages import parsed_json


def parse_timeline_pages(pages: DataFrame) -> DataFrame:
    """One row per post of every 200 page whose body is a JSON array.

    ``position`` is the 0-based place in the page and ``next_max_id`` the cursor
    the next request would send: the id of the page's last post minus 1.
    """
    ok = pages.filter((F.col("http_status") == 200) & is_json_array_text(F.col("body")))
    arr = parsed_json(ok, "body", TIMELINE_BODY, "_posts")
    last_id = F.try_element_at(F.col("_posts"), F.lit(-1))["id"]
    exploded = arr.select(
        "screen_name",
        "page",
        "fetched_at",
        (last_id - F.lit(1)).alias("next_max_id"),
        F.posexplode("_posts").alias("position", "p"),
    )
    return exploded.select(
        "screen_name",
        "page",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.col("p.id").alias("post_id"),
        post_time(F.col("p.created_at")).alias("created_at"),
        F.col("p.user").getItem("id").try_cast("bigint").alias("user_id"),
        F.col("p.text").alias("text"),
        F.col("p.lang").alias("lang"),
        F.col("p.in_reply_to_status_id").alias("reply_to"),
        "next_max_id",
    )


def timeline_lookup_status(pages: DataFrame, posts: DataFrame | None = None) -> DataFrame:
    """Per looked-up user: ``ok``, ``empty``, ``not_found``, ``rate_limited`` or ``error``.

    A user with any post is ``ok`` even if a later page was refused.  Otherwise
    a 200 page means ``empty``, and failing that the latest page-0 reply names
    the reason.
    """
    if posts is None:
        posts = parse_timeline_pages(pages)
    per_user = (
        posts.select("screen_name", "post_id")
        .groupBy("screen_name")
        .agg(
            F.countDistinct("post_id").alias("n_posts"),
            F.max("post_id").alias("newest_id"),
            F.min("post_id").alias("oldest_id"),
        )
    )
    replies = pages.groupBy("screen_name").agg(
        F.max((F.col("http_status") == 200).cast("int")).alias("_any200"),
        F.max(F.when(F.col("page") == 0, F.struct("fetched_at", "http_status"))).alias("_p0"),
    )
    both = replies.join(per_user, "screen_name", "left")
    n = F.coalesce(F.col("n_posts"), F.lit(0))
    code = F.col("_p0.http_status")
    status = (
        F.when(n > 0, F.lit("ok"))
        .when(F.col("_any200") == 1, F.lit("empty"))
        .when(code == 404, F.lit("not_found"))
        .when(code == 429, F.lit("rate_limited"))
        .otherwise(F.lit("error"))
    )
    return both.select(
        "screen_name", status.alias("status"), n.alias("n_posts"), "newest_id", "oldest_id"
    )


POST_COLUMNS = ["screen_name", "post_id", "created_at", "user_id", "text", "lang", "reply_to"]


def ranked_posts(posts: DataFrame, limit: int | None) -> DataFrame:
    """Each user's distinct posts ranked by id, highest first, up to ``limit``.

    A dense rank gives copies of a post the same rank, so ranks count distinct
    posts; the limit is applied per map partition before the shuffle.  Of rows
    with the same rank the first stays, which takes no other columns than the
    ranking itself: a caller who wants ids or counts moves no texts.
    """
    ranked = top_n(posts.select(*POST_COLUMNS), ["screen_name"], [F.col("post_id").desc()], limit, dense=True)
    newest_first = Window.partitionBy("screen_name").orderBy(F.col("post_id").desc())
    return ranked.withColumn("_above", F.lag("rank", 1, 0).over(newest_first)).filter("_above != rank").drop("_above")


def recent_posts(posts: DataFrame, page_size: int = PAGE_SIZE, pages: int = PAGES) -> DataFrame:
    """Each user's newest ``page_size * pages`` distinct posts, rank 1 the newest.

    Columns: screen_name, post_id, rank, created_at, text, lang, reply_to,
    user_id.
    """
    ranked = ranked_posts(posts, page_size * pages)
    return ranked.select(
        "screen_name",
        "post_id",
        F.col("rank").cast("int").alias("rank"),
        "created_at",
        "text",
        "lang",
        "reply_to",
        "user_id",
    )


def timeline_page(posts: DataFrame, page_size: int = PAGE_SIZE, pages: int = PAGES) -> DataFrame:
    """Keyset pages for every user at once.

    Page 0 holds a user's ``page_size`` highest distinct ids; page k the
    ``page_size`` highest ids below the smallest id of page k-1.  Over distinct
    ids this is exactly a slice of the id ranking.
    """
    ranked = ranked_posts(posts, page_size * pages)
    r0 = F.col("rank") - 1
    return ranked.select(
        "screen_name",
        F.floor(r0 / F.lit(page_size)).cast("int").alias("page"),
        (F.pmod(r0, F.lit(page_size)) + 1).cast("int").alias("rank"),
        "post_id",
    )


def roster_posts(roster: DataFrame, recent: DataFrame) -> DataFrame:
    """Roster users with their recent posts; users with none keep one null row."""
    return roster.join(recent.select("screen_name", "post_id", "rank"), "screen_name", "left").select(
        "region", "screen_name", "idx", "post_id", "rank"
    )


def content_item_rows(recent: DataFrame, source_id: str = SOURCE_ID, legacy_reply: bool = False) -> DataFrame:
    """Recent posts shaped as the eight-field content item, with the numeric id kept.

    ``reply`` is true for replies.  ``legacy_reply=True`` gives the inverted
    flag (true for posts that are *not* replies), for comparison with items
    built that way.
    """
    is_reply = F.col("reply_to").isNotNull()
    return recent.select(
        "screen_name",
        "post_id",
        F.col("user_id").cast("string").alias("userid"),
        F.col("post_id").cast("string").alias("id"),
        F.lit(source_id).alias("sourceid"),
        F.lit("text/plain").alias("contenttype"),
        F.col("lang").alias("language"),
        F.col("text").alias("content"),
        (~is_reply if legacy_reply else is_reply).alias("reply"),
        F.lit(False).alias("forward"),
    )


ITEM_FIELDS = ["userid", "id", "sourceid", "contenttype", "language", "content", "reply", "forward"]


def content_items(recent: DataFrame, source_id: str = SOURCE_ID, legacy_reply: bool = False) -> DataFrame:
    return content_item_rows(recent, source_id, legacy_reply).select("screen_name", *ITEM_FIELDS)


def cursor_page(posts: DataFrame, cursors: DataFrame | None = None, page_size: int = PAGE_SIZE) -> DataFrame:
    """One keyset page per user: the ``page_size`` highest distinct ids at most ``max_id``.

    ``cursors`` has (screen_name, max_id); a null cursor, or no cursor table,
    asks for the newest page.  Users without a cursor row are not paged when a
    cursor table is given.
    """
    p = posts.select("screen_name", "post_id")
    if cursors is not None:
        c = cursors.select("screen_name", "max_id")
        p = p.join(c, "screen_name").filter(F.col("max_id").isNull() | (F.col("post_id") <= F.col("max_id"))).drop("max_id")
    ranked = top_n(p, ["screen_name"], [F.col("post_id").desc()], page_size, dense=True).distinct()
    return ranked.select("screen_name", F.col("rank").cast("int").alias("rank"), "post_id")


def bundle_content(items: DataFrame) -> DataFrame:
    """One scoring request per user: ``{"contentItems": [...]}``, newest first.

    A bundle holds at most the recent-post limit, so each group is bounded.
    Null fields are written as JSON null rather than dropped.
    """
    grouped = items.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sort_array(F.collect_list(F.struct("post_id", F.struct(*ITEM_FIELDS).alias("item"))), asc=False).alias("_s"),
    )
    request = F.to_json(
        F.struct(F.transform("_s", lambda x: x["item"]).alias("contentItems")),
        {"ignoreNullFields": "false"},
    )
    return grouped.select("screen_name", "n_items", request.alias("request"), F.transform("_s", lambda x: x["item"]).alias("items"))


def scoring_requests(items: DataFrame) -> DataFrame:
    return bundle_content(items).select("screen_name", "n_items", "request")


def timeline_coverage(pages: DataFrame, posts: DataFrame | None = None, limit: int = PAGE_SIZE * PAGES) -> DataFrame:
    """Per looked-up user: requests, failures, post rows, distinct posts, repeats."""
    if posts is None:
        posts = parse_timeline_pages(pages)
    req = pages.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.sum((F.col("http_status") == 200).cast("long")).alias("n_ok"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    got = posts.groupBy("screen_name").agg(
        F.count(F.lit(1)).alias("n_post_rows"), F.countDistinct("post_id").alias("n_posts")
    )
    both = req.join(got, "screen_name", "left")
    rows = F.coalesce(F.col("n_post_rows"), F.lit(0)).cast("long")
    n = F.coalesce(F.col("n_posts"), F.lit(0)).cast("long")
    return both.select(
        "screen_name",
        "n_requests",
        "n_ok",
        (F.col("n_requests") - F.col("n_ok")).alias("n_failed"),
        rows.alias("n_post_rows"),
        n.alias("n_posts"),
        (rows - n).alias("n_repeats"),
        "first_fetch",
        "last_fetch",
        (n > F.lit(limit)).alias("capped"),
    )


def timeline_cursor_faults(pages: DataFrame, posts: DataFrame | None = None) -> DataFrame:
    """Pages whose ``max_id`` is not one below the smallest id of the previous page.

    The previous page of a row is the latest row of the same user, one page
    lower, fetched no later.  It is found with an as-of lookup: previous-page
    rows and the rows that look for them are unioned on (user, page) and a
    running ``last`` carries the latest candidate forward in time.
    """
    if posts is None:
        posts = parse_timeline_pages(pages)
    mins = posts.groupBy("screen_name", "page", "fetched_at").agg(F.min("post_id").alias("_min"))
    page_rows = pages.select("screen_name", "page", "fetched_at", "max_id", "http_status")
    with_min = page_rows.join(mins, ["screen_name", "page", "fetched_at"], "left")
    expected = F.when((F.col("http_status") == 200) & F.col("_min").isNotNull(), F.col("_min") - 1)
    candidates = with_min.select(
        "screen_name",
        (F.col("page") + 1).alias("_target"),
        "fetched_at",
        F.lit(0).alias("_kind"),
        F.lit(None).cast("bigint").alias("max_id"),
        F.struct(expected.alias("e")).alias("_cand"),
    )
    queries = with_min.filter(F.col("page") >= 1).select(
        "screen_name",
        F.col("page").alias("_target"),
        "fetched_at",
        F.lit(1).alias("_kind"),
        "max_id",
        F.lit(None).cast("struct<e:bigint>").alias("_cand"),
    )
    w = (
        Window.partitionBy("screen_name", "_target")
        .orderBy("fetched_at", "_kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    looked = candidates.unionByName(queries).withColumn("_prev", F.last("_cand", ignorenulls=True).over(w))
    found = looked.filter(F.col("_kind") == 1).select(
        "screen_name",
        F.col("_target").alias("page"),
        "fetched_at",
        "max_id",
        F.col("_prev.e").alias("expected_max_id"),
    )
    return found.filter(
        F.col("expected_max_id").isNotNull()
        & (F.col("max_id").isNull() | (F.col("max_id") != F.col("expected_max_id")))
    )
