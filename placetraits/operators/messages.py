"""Feed messages: parse, label, quarantine, keep public posts, number arrivals.

A message is ``usable`` when it is a JSON object with a user object that holds a
``screen_name`` and a ``protected`` key; JSON that cannot be read is
``malformed_json``; readable JSON without such a user (limit and delete
notices) is ``missing_user``.  A bad message never fails the job: it is
labelled and set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import post_time
from ..functions.ranking import number_rows
from ..schemas import FEED_MESSAGE

MALFORMED = "malformed_json"
MISSING_USER = "missing_user"
USABLE = "usable"

PARSED_COLUMNS = [
    "seq", "received_at", "outcome", "post_id", "created_at", "user_id", "screen_name",
    "protected", "lon", "lat", "text", "lang", "reply_to", "value",
]


def parsed_json(df: DataFrame, column: str | Column, schema, alias: str, options: dict | None = None) -> DataFrame:
    """Adds ``alias``: ``column`` parsed once with ``schema``.

    The parse sits in a generator node, so filters on the parsed fields stay
    above it; otherwise the optimizer copies the parse into every pushed-down
    predicate and each message is parsed several times.
    """
    parsed = F.from_json(column, schema, options or {})
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(alias)))))


def parse_messages(feed: DataFrame, *keep_columns: str) -> DataFrame:
    """Typed post columns and an outcome label for every message row, beside ``keep_columns``.

    The message is parsed once with an explicit schema.  A field of another
    type than expected is null and leaves the rest of the message readable.
    """
    parsed = parsed_json(feed, F.concat(F.lit("["), "value", F.lit("]")), FEED_MESSAGE, "_m")
    m = F.get("_m", F.lit(0))
    user = m["user"]
    name = user.getItem("screen_name")
    is_object = (F.size("_m") == 1) & m.isNotNull()
    # The map holds a number or an object as text too; only names that look like one are looked up again.
    looks_typed = name.rlike(r"^([-0-9{\[]|true$|false$)")
    is_text = F.when(looks_typed, F.get_json_object("value", "$.user").contains('"screen_name":"')).otherwise(F.lit(True))
    has_user = (
        user.isNotNull()
        & name.isNotNull()
        & is_text
        & F.map_contains_key(user, "protected")
    )
    outcome = (
        F.when(~F.coalesce(is_object, F.lit(False)), F.lit(MALFORMED))
        .when(~F.coalesce(has_user, F.lit(False)), F.lit(MISSING_USER))
        .otherwise(F.lit(USABLE))
    )
    parsed = parsed.withColumn("outcome", outcome)
    ok = F.col("outcome") == F.lit(USABLE)
    point = m["coordinates"]["coordinates"]

    def keep(c):
        return F.when(ok, c)

    return parsed.select(
        "seq",
        "received_at",
        "outcome",
        keep(m["id"]).alias("post_id"),
        keep(post_time(m["created_at"])).alias("created_at"),
        keep(user.getItem("id").try_cast("bigint")).alias("user_id"),
        keep(user.getItem("screen_name")).alias("screen_name"),
        keep(user.getItem("protected").try_cast("boolean")).alias("protected"),
        keep(F.get(point, 0)).alias("lon"),
        keep(F.get(point, 1)).alias("lat"),
        keep(m["text"]).alias("text"),
        keep(m["lang"]).alias("lang"),
        keep(m["in_reply_to_status_id"]).alias("reply_to"),
        "value",
        *keep_columns,
    )


def parse_feed_messages(feed: DataFrame) -> DataFrame:
    """Every distinct message as a typed row with its outcome, raw text kept.

    A row the recorder wrote twice is a whole copy, so ``seq`` alone tells rows
    apart.  Copies are dropped after the parse: only the columns that a job
    goes on to use are shuffled, and raw text only where it is returned.
    """
    return parse_messages(feed.select("seq", "received_at", "value")).dropDuplicates(["seq"])


def usable_messages(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("outcome") == F.lit(USABLE))


def quarantine_bad_messages(parsed: DataFrame) -> DataFrame:
    """Messages set aside, with the reason, so collection goes on without them."""
    return parsed.filter(F.col("outcome") != F.lit(USABLE)).select(
        "seq", "received_at", F.col("outcome").alias("reason"), "value"
    )


def public_posts(parsed: DataFrame) -> DataFrame:
    """Usable messages whose author is public; a null ``protected`` is not public."""
    return usable_messages(parsed).filter(F.col("protected") == F.lit(False))


DEFAULT_BUCKET_WIDTH = 1 << 20


def seq_bucket_width(feed: DataFrame, rows_per_bucket: int = 4_000_000) -> int:
    """A ``seq`` range per numbering bucket that holds about ``rows_per_bucket`` rows.

    Reads only the ``seq`` column of the raw feed (min, max, count), so the
    number of buckets, and with it the broadcast table of bucket offsets,
    grows with the row count rather than with the spread of ``seq`` values.
    """
    stats = feed.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("seq").alias("n")).first()
    if not stats["n"]:
        return DEFAULT_BUCKET_WIDTH
    span = int(stats["hi"]) - int(stats["lo"]) + 1
    return max(1, -(-span * rows_per_bucket // int(stats["n"])))


def number_arrivals(parsed: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Usable messages with ``idx``: 1, 2, ... in ascending ``seq`` over the feed.

    Protected messages and redeliveries take a number, so a roster built from
    these numbers has gaps.  Malformed and userless messages take none.
    """
    return number_rows(usable_messages(parsed), "seq", "idx", bucket_width=bucket_width)
