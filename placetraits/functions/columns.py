"""Scalar column expressions, all built-in so they stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token rule of the offline scorer: maximal runs of Unicode letters.
LETTER_RUN = r"\p{L}+"


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def post_time(text: Column) -> Column:
    """Reads a post's ``created_at`` text, such as ``Mon Mar 02 10:15:22 +0000 2026``.

    The leading day name carries no information and the week-day parser is not
    available in Spark's datetime patterns, so the first four characters are
    dropped before parsing.  Unreadable text gives null.
    """
    return F.try_to_timestamp(F.substring(text, 5, 64), F.lit("MMM dd HH:mm:ss xx yyyy"))


def is_json_array_text(text: Column) -> Column:
    return text.rlike(r"^\s*\[")


def tokens(text: Column) -> Column:
    """Lower-cased runs of letters of a text, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUN), F.lit(0))


def exact_ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
