"""Feed parsing, quarantine, public posts and arrival numbers on built rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from placetraits.functions.ranking import number_rows
from placetraits.operators import messages as msg

BIG_ID = 2139539530921803777  # above 2**53


def post(seq, name="ann", protected=False, pid=None, lon=-9.1, lat=38.7, user_id=7, drop_protected=False):
    user = {"id": user_id, "screen_name": name, "protected": protected}
    if drop_protected:
        del user["protected"]
    return json.dumps(
        {
            "created_at": "Mon Mar 02 10:15:22 +0000 2026",
            "id": pid if pid is not None else 1000 + seq,
            "text": "hola  mundo\n",
            "lang": "es",
            "in_reply_to_status_id": None,
            "user": user,
            "coordinates": None if lon is None else {"type": "Point", "coordinates": [lon, lat]},
        }
    )


def feed(spark, rows):
    t = dt.datetime(2026, 3, 2, 10, 15, 30)
    return spark.createDataFrame([(s, t, v) for s, v in rows], "seq bigint, received_at timestamp, value string")


def test_outcomes_and_fields(spark):
    rows = [
        (1, post(1, pid=BIG_ID)),
        (2, post(2)[:40]),  # truncated text, made up for the test
        (3, ""),
        (4, "  \r\n"),
        (5, '{"limit":{"track":3}}'),
        (6, post(6, drop_protected=True)),
        (7, post(7, protected=None)),
        (8, "[1, 2]"),
        (9, post(9, lon=None)),
        (9, post(9, lon=None)),
    ]
    out = {r["seq"]: r for r in msg.parse_feed_messages(feed(spark, rows)).collect()}
    assert len(out) == 9
    assert [out[s]["outcome"] for s in range(1, 10)] == [
        "usable", "malformed_json", "malformed_json", "malformed_json", "missing_user",
        "missing_user", "usable", "malformed_json", "usable",
    ]
    first = out[1]
    assert first["post_id"] == BIG_ID
    assert first["screen_name"] == "ann" and first["protected"] is False
    assert first["created_at"] == dt.datetime(2026, 3, 2, 10, 15, 22)
    assert first["text"] == "hola  mundo\n"
    assert out[7]["protected"] is None
    assert out[9]["lon"] is None and out[9]["lat"] is None
    assert out[2]["post_id"] is None and out[2]["value"] == rows[1][1]


def test_messages_are_labelled_by_what_they_hold(spark):
    user = '"user":{"id":7,"screen_name":"ann","protected":false}'
    # Messages with odd types and stray text, made up for the test.
    cases = [
        ('\n\t{"id":1,%s}' % user, "usable"),
        ('{"id":"x",%s,"text":"hi"}' % user, "usable"),
        ('{"id":1,"in_reply_to_status_id":"x",%s,"text":"hi"}' % user, "usable"),
        ('{"id":1,"coordinates":{"coordinates":["a",2.0]},%s,"text":"hi"}' % user, "usable"),
        ('{"id":1,"user":{"screen_name":"7","protected":false}}', "usable"),
        ('{"id":1,"user":{"screen_name":7,"protected":false}}', "missing_user"),
        ('{"id":1,"user":{"screen_name":{"a":1},"protected":false}}', "missing_user"),
        ('{"id":1,"user":"x"}', "missing_user"),
        ('{"id":1,"user":[1]}', "missing_user"),
        ("{}", "missing_user"),
        ('{"id":1,%s} more' % user, "malformed_json"),
        ('{"id":1,%s},{"id":2}' % user, "malformed_json"),
        ("null", "malformed_json"),
        ("5", "malformed_json"),
        (None, "malformed_json"),
    ]
    rows = msg.parse_feed_messages(feed(spark, [(k, text) for k, (text, _) in enumerate(cases)])).collect()
    got = {r["seq"]: r for r in rows}
    assert [(text, got[k]["outcome"]) for k, (text, _) in enumerate(cases)] == cases
    assert got[1]["post_id"] is None and got[1]["text"] == "hi"
    assert got[2]["reply_to"] is None and got[2]["post_id"] == 1
    assert got[3]["lon"] is None and got[3]["text"] == "hi"


def test_quarantine_and_public(spark):
    rows = [(1, post(1, protected=True)), (2, post(2)), (3, "{oops"), (4, post(4, protected=None))]
    parsed = msg.parse_feed_messages(feed(spark, rows))
    bad = msg.quarantine_bad_messages(parsed).collect()
    assert [(r["seq"], r["reason"]) for r in bad] == [(3, "malformed_json")]
    assert sorted(r["seq"] for r in msg.public_posts(parsed).collect()) == [2]


def test_arrival_numbers_skip_bad_messages(spark):
    rows = [(10, post(10)), (20, "{bad"), (30, post(30, protected=True)), (40, post(40)), (40, post(40))]
    got = msg.number_arrivals(msg.parse_feed_messages(feed(spark, rows))).select("seq", "idx").collect()
    assert sorted((r["seq"], r["idx"]) for r in got) == [(10, 1), (30, 2), (40, 3)]


def test_number_rows_matches_a_full_sort_across_buckets(spark):
    seqs = [3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377, 610]
    df = spark.createDataFrame([(s, s % 3) for s in seqs], "seq bigint, g int")
    flat = number_rows(df, "seq", "n", bucket_width=7).collect()
    assert sorted((r["seq"], r["n"]) for r in flat) == [(s, i + 1) for i, s in enumerate(seqs)]
    grouped = number_rows(df, "seq", "n", by=["g"], bucket_width=5).collect()
    for g in range(3):
        mine = sorted((r["seq"], r["n"]) for r in grouped if r["g"] == g)
        want = [(s, i + 1) for i, s in enumerate([s for s in seqs if s % 3 == g])]
        assert mine == want


def test_parse_plan_reads_the_feed_once_per_row(spark):
    parsed = msg.parse_feed_messages(feed(spark, [(1, post(1))]))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    assert parsed.filter(F.col("outcome") == "usable").count() == 1


def test_top_n_above_the_group_limit_matches_a_full_rank(spark):
    from placetraits.functions.ranking import top_n

    rows = [("hot", i) for i in range(5000)] + [("cold", i) for i in range(30)] + [("hot", 7), ("hot", 7)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = top_n(df, ["g"], [F.col("v").desc()], 1500, dense=True).collect()
    hot = sorted(((r["v"], r["rank"]) for r in got if r["g"] == "hot"), reverse=True)
    assert len({v for v, _ in hot}) == 1500 and hot[0] == (4999, 1) and min(v for v, _ in hot) == 3500
    assert sum(1 for r in got if r["g"] == "cold") == 30
    plain = top_n(df, ["g"], [F.col("v").desc()], 1500, dense=True, salts=1).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, plain))


def test_white_space_before_a_message_does_not_matter(spark):
    rows = [(1, "\n" + post(1)), (2, "\t " + post(2)), (3, "\n[1]")]
    out = {r["seq"]: r["outcome"] for r in msg.parse_feed_messages(feed(spark, rows)).collect()}
    assert out == {1: "usable", 2: "usable", 3: "malformed_json"}
