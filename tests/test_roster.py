"""Roster lines: scan, reject, clean, batch, select, merge, on built lines."""

from placetraits.operators import attempts as att
from placetraits.operators import roster as ros

LINES = [
    "9,lisbon,umber_id4",
    "53,Lisbon,TarnVesk_12w\r",
    " 98 , LISBON , Quay ",
    "",
    "   ",
    "number,city,screen_name",
    "104,Lisbon,Rowan,2026-02-13T17:00:00Z",
    "110,Lisbon",
    "111,,nobody",
    "9,lisbon,umber_id4",
    "120,Lisbon,umber_id4",
    "130,Toronto,umber_id4",
]


def lines(spark, rows=LINES):
    return spark.createDataFrame([(x,) for x in rows], "line string")


def test_read_roster_keeps_every_non_blank_line(spark):
    got = [tuple(r) for r in ros.read_roster(lines(spark)).collect()]
    assert len(got) == 10
    assert got[1] == ("53,Lisbon,TarnVesk_12w\r", 53, "Lisbon", "TarnVesk_12w", 3)
    assert got[2][1:] == (98, "LISBON", "Quay", 3)
    assert got[3][1:] == (None, "city", "screen_name", 3)
    assert got[4][1:] == (104, "Lisbon", "Rowan", 4)
    assert got[5][1:] == (110, "Lisbon", None, 2)


def test_line_errors_first_reason(spark):
    got = sorted(tuple(r) for r in ros.roster_line_errors(ros.read_roster(lines(spark))).collect())
    assert got == sorted([
        ("number,city,screen_name", "not_a_number"),
        ("104,Lisbon,Rowan,2026-02-13T17:00:00Z", "extra_fields"),
        ("110,Lisbon", "too_few_fields"),
        ("111,,nobody", "empty_field"),
    ])


def test_clean_roster_keeps_smallest_idx_per_region(spark):
    got = sorted(tuple(r) for r in ros.clean_roster(ros.read_roster(lines(spark))).collect())
    assert got == [
        (9, "lisbon", "umber_id4"), (53, "lisbon", "TarnVesk_12w"), (98, "lisbon", "Quay"),
        (104, "lisbon", "Rowan"), (130, "toronto", "umber_id4"),
    ]


def roster(spark, n, regions=("r1", "r2")):
    rows = [(i * 3 + k, reg, f"u{reg}{i}") for k, reg in enumerate(regions) for i in range(n)]
    return spark.createDataFrame(rows, "idx bigint, region string, screen_name string")


def test_batches_are_disjoint_and_capped(spark):
    r = roster(spark, 1000)
    got = ros.assign_batches(r, 150, 6).collect()
    assert len(got) == 1800
    for reg in ("r1", "r2"):
        mine = sorted((x["idx"], x["position"], x["batch_no"]) for x in got if x["region"] == reg)
        assert [p for _, p, _ in mine] == list(range(900))
        assert [b for _, _, b in mine] == [p // 150 for p in range(900)]
    unbounded = ros.assign_batches(r, 150, None).collect()
    assert len(unbounded) == 2000 and max(x["batch_no"] for x in unbounded) == 6


def test_take_batch_and_filter(spark):
    r = roster(spark, 10, ("Toronto", "lisbon", "x"))
    assert [x["idx"] for x in ros.take_batch(r, "toronto", 4).collect()] == [0, 3, 6, 9]
    assert ros.filter_roster_regions(r, ["LISBON", "TORONTO"]).count() == 20


def test_merge_is_idempotent(spark):
    stored = spark.createDataFrame([(1, "a", "x"), (2, "a", "y")], "idx bigint, region string, screen_name string")
    new = spark.createDataFrame([(5, "a", "y"), (6, "a", "z"), (7, "b", "x")], "idx bigint, region string, screen_name string")
    once = ros.merge_roster_runs(stored, new)
    twice = ros.merge_roster_runs(once, new)
    want = [(1, "a", "x", "stored"), (2, "a", "y", "stored"), (6, "a", "z", "new"), (7, "b", "x", "new")]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, twice.collect())) == want


def test_roster_lines_round_trip(spark):
    r = roster(spark, 3)
    back = ros.read_roster(ros.roster_lines(r)).select("idx", "region", "screen_name", "n_fields").collect()
    assert sorted(tuple(x) for x in back) == sorted(tuple(x) + (3,) for x in r.collect())


def test_next_batch_prefers_untried_users(spark):
    import datetime as dt

    r = roster(spark, 6, ("r1",))
    t = dt.datetime(2026, 3, 20)
    log = spark.createDataFrame(
        [(1, 0, "R1", "ur10", 0, t, "ok"), (2, 3, "r1", "ur11", 0, t, "rate_limited"), (2, 3, "r1", "ur11", 0, t, "rate_limited"),
         (3, 6, "r1", "ur12", 1, t, "rate_limited"), (4, 6, "r1", "ur12", 2, t, "not_found")],
        "attempt_id bigint, idx bigint, region string, screen_name string, batch_no int, attempted_at timestamp, outcome string",
    )
    got = [(x["idx"], x["batch_no"]) for x in att.next_batch(r, log, 3).orderBy("idx").collect()]
    assert got == [(9, 3), (12, 3), (15, 3)]
    got2 = sorted(x["idx"] for x in att.next_batch(r, log, 4).collect())
    assert got2 == [3, 9, 12, 15]
    assert [x["idx"] for x in att.retry_queue(log).collect()] == [3]
    assert sorted(x["idx"] for x in att.pending_users(r, log).collect()) == [9, 12, 15]
