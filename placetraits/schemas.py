"""Explicit schemas for every JSON payload the jobs read.

Nothing is inferred: the feed, the timeline pages and the scoring replies are
parsed with these types, so ids stay exact 64-bit integers and a malformed
payload yields nulls instead of a failed job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# A post as delivered by the feed or returned by a timeline page.  ``user`` is a
# map so that a key holding JSON null can be told apart from a missing key.
POST_FIELDS = [
    T.StructField("created_at", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("in_reply_to_status_id", T.LongType()),
    T.StructField("user", T.MapType(T.StringType(), T.StringType())),
    T.StructField(
        "coordinates",
        T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))]),
    ),
]
# A feed message is read as the only item of a list: text after it then counts as an error.
FEED_MESSAGE = T.ArrayType(T.StructType(POST_FIELDS))
# A notice that a post was deleted, read in the same way.
DELETE_NOTICE = T.ArrayType(
    T.StructType([T.StructField("delete", T.StructType([T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))]))])
)
TIMELINE_BODY = T.ArrayType(T.StructType(POST_FIELDS))

FACET_NODE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("sampling_error", T.DoubleType()),
    ]
)
TRAIT_NODE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("percentage", T.DoubleType()),
        T.StructField("children", T.ArrayType(FACET_NODE)),
    ]
)
# root -> categories -> groups -> traits -> facets; only the first category and
# the first group of it hold the traits.
SCORE_REPLY = T.StructType(
    [
        T.StructField(
            "tree",
            T.StructType(
                [
                    T.StructField(
                        "children",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField(
                                        "children",
                                        T.ArrayType(
                                            T.StructType(
                                                [T.StructField("children", T.ArrayType(TRAIT_NODE))]
                                            )
                                        ),
                                    )
                                ]
                            )
                        ),
                    )
                ]
            ),
        )
    ]
)

FEED_TABLE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

CONTENT_ITEM = T.StructType(
    [
        T.StructField("userid", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("sourceid", T.StringType()),
        T.StructField("contenttype", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("reply", T.BooleanType()),
        T.StructField("forward", T.BooleanType()),
    ]
)
