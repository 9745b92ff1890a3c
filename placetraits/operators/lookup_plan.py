"""Which timeline requests are still to be sent, and in which rate window.

A user's timeline takes two requests: the newest page, then the page below it.
An answer of any kind but "rate limited" settles a page, so a lookup that was cut
off half-way goes on with its second page, from where the first one ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import running_total
from .timelines import parse_timeline_pages

#: Requests that the timeline service takes in one window of time.
WINDOW_REQUESTS = 300
RATE_LIMITED = 429


def due_requests(roster: DataFrame, pages: DataFrame) -> DataFrame:
    """The next page that each user of ``roster`` needs, with its cursor; users with both pages have no row.

    A user on the roster several times counts once, with the smallest ``idx``.
    ``n_requests`` is 2 for the first page, since the second follows it.
    """
    names = roster.groupBy("screen_name").agg(F.min("idx").alias("idx"))
    settled = F.col("http_status") != RATE_LIMITED
    seen = pages.groupBy("screen_name").agg(
        F.max((F.col("page") == 0) & settled).alias("has_first"),
        F.max(F.when((F.col("page") == 0) & (F.col("http_status") == 200), F.col("fetched_at"))).alias("first_at"),
        F.max(F.when((F.col("page") == 1) & settled, F.col("fetched_at"))).alias("second_at"),
    )
    known = names.join(seen, "screen_name", "left")
    fresh = known.filter(~F.coalesce("has_first", F.lit(False))).select(
        "screen_name", "idx", F.lit(0).alias("page"), F.lit(None).cast("long").alias("max_id"), F.lit(2).alias("n_requests")
    )
    half = known.filter(F.col("has_first") & F.col("first_at").isNotNull() & (F.col("second_at").isNull() | (F.col("second_at") < F.col("first_at"))))
    # Only the pages that a cursor is taken from are parsed.
    latest = half.select("screen_name", F.col("first_at").alias("fetched_at"))
    firsts = parse_timeline_pages(pages.filter("page = 0").join(latest, ["screen_name", "fetched_at"], "left_semi"))
    ends = firsts.groupBy("screen_name").agg((F.min("post_id") - 1).alias("max_id")).filter("max_id is not null")
    resumed = half.join(ends, "screen_name").select("screen_name", "idx", F.lit(1).alias("page"), "max_id", F.lit(1).alias("n_requests"))
    return fresh.union(resumed)


def plan_timeline_requests(due: DataFrame, store: Callable[[DataFrame], DataFrame], budget: int = WINDOW_REQUESTS) -> DataFrame:
    """Adds ``window``: users are served by roster number, ``budget`` requests per window."""
    planned = running_total(due, [F.col("idx"), F.col("screen_name")], F.col("n_requests"), "before", store)
    return planned.withColumn("window", F.floor(F.col("before") / budget)).drop("before")
