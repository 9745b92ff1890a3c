"""Properties: results do not depend on partitioning, numbering and round trips hold."""

from hypothesis import given, settings
from hypothesis import strategies as st

from placetraits.functions.ranking import number_rows
from placetraits.operators import roster as ros
from placetraits.plans import jobs

from .conftest import data_dir

names = st.text(alphabet="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_", min_size=1, max_size=12)


def test_results_do_not_depend_on_shuffle_partitions(spark):
    folder = data_dir("odd")
    conf = "spark.sql.shuffle.partitions"
    before = spark.conf.get(conf)
    out = []
    try:
        for n in ("3", "11"):
            spark.conf.set(conf, n)
            out.append(
                (
                    sorted(map(tuple, jobs.region_profiles(spark, folder).collect())),
                    sorted(map(tuple, jobs.number_arrivals(spark, folder).collect())),
                    sorted(map(tuple, jobs.recent_posts(spark, folder).select("screen_name", "post_id", "rank").collect())),
                )
            )
    finally:
        spark.conf.set(conf, before)
    a, b = out
    assert a[1] == b[1] and a[2] == b[2]
    assert [r[:3] for r in a[0]] == [r[:3] for r in b[0]]
    assert all(abs(x[3] - y[3]) < 1e-9 for x, y in zip(a[0], b[0]))


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**15), st.sampled_from(["Lisbon", "toronto", "OSAKA"]), names), min_size=1, max_size=30))
def test_roster_lines_read_back(spark, rows):
    df = spark.createDataFrame(rows, "idx bigint, region string, screen_name string")
    back = ros.read_roster(ros.roster_lines(df)).select("idx", "region", "screen_name", "n_fields").collect()
    assert sorted(tuple(r) for r in back) == sorted(r + (3,) for r in rows)


@settings(max_examples=8, deadline=None)
@given(st.sets(st.integers(-(10**12), 10**12), min_size=1, max_size=60), st.integers(1, 10**11))
def test_numbering_is_a_dense_rank_for_any_bucket_width(spark, seqs, width):
    df = spark.createDataFrame([(s,) for s in seqs], "seq bigint")
    got = sorted((r["seq"], r["n"]) for r in number_rows(df, "seq", "n", bucket_width=width).collect())
    assert got == [(s, i + 1) for i, s in enumerate(sorted(seqs))]


@settings(max_examples=6, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20))
def test_any_text_is_labelled_and_never_fails(spark, texts):
    import datetime as dt
    import json

    from placetraits.operators import messages as msg

    post = json.dumps({"id": 5, "created_at": "Mon Mar 02 10:15:22 +0000 2026",
                       "user": {"id": 1, "screen_name": "a", "protected": False}})
    # every cut of a valid post (made up for the test) plus random text
    values = [post[:k] for k in range(0, len(post) + 1, 7)] + [post] + texts
    t = dt.datetime(2026, 3, 2)
    feed = spark.createDataFrame([(i, t, v) for i, v in enumerate(values)], "seq bigint, received_at timestamp, value string")
    rows = msg.parse_feed_messages(feed).collect()
    assert len(rows) == len(values)
    assert {r["outcome"] for r in rows} <= {"usable", "malformed_json", "missing_user"}
    full = [r for r in rows if r["value"] == post]
    assert all(r["outcome"] == "usable" and r["post_id"] == 5 for r in full)
    cuts = [r for r in rows if r["seq"] < len(range(0, len(post) + 1, 7)) and r["value"] != post]
    assert all(r["outcome"] == "malformed_json" for r in cuts)
