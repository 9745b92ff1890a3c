"""A store of public posts that forgets what its authors have withdrawn.

A post goes when a notice says that it was deleted, or when its author's latest
message shows a closed account.  Notices and account states are kept beside
the posts, so a later run also removes posts that an earlier one had kept, even
if the feed no longer holds the message that said so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import DELETE_NOTICE
from .messages import parsed_json, public_posts, usable_messages

POST_COLUMNS = ["post_id", "seq", "user_id", "screen_name", "created_at", "lon", "lat", "lang", "text"]


def deleted_posts(feed: DataFrame) -> DataFrame:
    """The ids of all posts that a message of the feed declares deleted."""
    # A key may be written with escapes; other messages are never parsed for a notice.
    hinted = feed.filter(F.contains("value", F.lit('"delete"')) | F.contains("value", F.lit("\\u")))
    notices = parsed_json(hinted.select("value"), F.concat(F.lit("["), "value", F.lit("]")), DELETE_NOTICE, "_n")
    return notices.filter(F.size("_n") == 1).select(F.col("_n")[0]["delete"]["status"]["id"].alias("post_id")).dropna().distinct()


def account_states(parsed: DataFrame) -> DataFrame:
    """Per account, the ``seq`` of its latest usable message and whether that shows it ``open``."""
    is_open = F.coalesce(~F.col("protected"), F.lit(False))
    return _latest_states(usable_messages(parsed).filter("user_id is not null").select("user_id", "seq", is_open.alias("open")))


def _latest_states(states: DataFrame) -> DataFrame:
    return states.groupBy("user_id").agg(F.max("seq").alias("seq"), F.max_by("open", "seq").alias("open"))


def latest_deliveries(posts: DataFrame) -> DataFrame:
    """One row per post: the delivery with the highest ``seq``."""
    newest = posts.groupBy("post_id").agg(F.max("seq").alias("seq"))
    return posts.join(newest, ["post_id", "seq"], "left_semi").dropDuplicates(["post_id"]).select(*POST_COLUMNS)


def merge_withdrawals(feed: DataFrame, parsed: DataFrame, stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The tables ``deleted``, ``accounts`` and ``posts`` after a feed, on top of those stored before.

    Feeding the same messages again changes nothing.  Posts of an account that
    opens again come back if the feed still holds them.
    """
    posts = public_posts(parsed).dropna(subset=["post_id", "user_id"]).select(*POST_COLUMNS)
    deleted, accounts = deleted_posts(feed), account_states(parsed)
    if stored is not None:
        posts = posts.union(stored["posts"].select(*POST_COLUMNS))
        deleted = deleted.union(stored["deleted"]).distinct()
        accounts = _latest_states(accounts.union(stored["accounts"].select("user_id", "seq", "open")))
    return {"deleted": deleted, "accounts": accounts, "posts": posts}


def without_withdrawn(posts: DataFrame, deleted: DataFrame, accounts: DataFrame) -> DataFrame:
    closed = accounts.filter(~F.col("open")).select("user_id")
    return latest_deliveries(posts.join(deleted, "post_id", "left_anti").join(closed, "user_id", "left_anti"))
