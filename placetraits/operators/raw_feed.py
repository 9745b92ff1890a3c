"""A feed kept as message text only, without arrival numbers or times.

Equal texts count as one message, since a copy made by the recorder can't be
told from a second delivery.  The messages are numbered by what they say about
themselves, so the numbers don't depend on files or on their order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import running_total
from .messages import parse_messages, usable_messages

COLUMNS = ["idx", "post_id", "created_at", "user_id", "screen_name", "protected", "lon", "lat", "n_copies", "value"]


def parse_raw_feed(raw: DataFrame) -> DataFrame:
    """Every distinct text of ``value`` parsed once, with ``n_copies``, the number of rows that hold it."""
    texts = raw.groupBy("value").agg(F.count(F.lit(1)).alias("n_copies"))
    unknown = {"seq": F.lit(None).cast("long"), "received_at": F.lit(None).cast("timestamp")}
    return parse_messages(texts.withColumns(unknown), "n_copies").drop("seq", "received_at")


def bad_texts(parsed: DataFrame) -> DataFrame:
    """Texts that are no usable message, with the reason."""
    return parsed.filter("outcome != 'usable'").select(F.col("outcome").alias("reason"), "n_copies", "value")


def number_raw_feed(parsed: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Usable messages numbered 1, 2, ... by creation time, post id and text; nulls come last."""
    order = [F.asc_nulls_last(c) for c in ("created_at", "post_id", "value")]
    numbered = running_total(usable_messages(parsed), order, F.lit(1), "before", store)
    return numbered.withColumn("idx", F.col("before") + 1).select(*COLUMNS)
