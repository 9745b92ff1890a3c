"""Region tagging and the two roster policies, against brute force."""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from placetraits.operators import collection as col
from placetraits.operators import messages as msg
from placetraits.operators import regions as reg
from placetraits.plans import jobs

from .conftest import data_dir

BOXES = [
    (0, "A", 0.0, 0.0, 10.0, 10.0),
    (1, "B", 20.0, 0.0, 30.0, 10.0),
    (2, "Inner", 2.0, 2.0, 4.0, 4.0),
    (3, "Bad", 50.0, 0.0, 40.0, 10.0),
]


def boxes(spark):
    return spark.createDataFrame(BOXES, "priority int, region string, west double, south double, east double, north double")


def feed(spark, rows):
    """rows: (seq, name, protected, lon, lat); the posts are made up for the test."""
    t = dt.datetime(2026, 3, 2)
    out = []
    for seq, name, prot, lon, lat in rows:
        v = {"created_at": "Mon Mar 02 00:00:00 +0000 2026", "id": seq, "text": "x", "lang": "en",
             "in_reply_to_status_id": None, "user": {"id": hash(name) % 1000, "screen_name": name, "protected": prot},
             "coordinates": {"coordinates": [lon, lat]}}
        out.append((seq, t, json.dumps(v)))
    return msg.parse_feed_messages(spark.createDataFrame(out, "seq bigint, received_at timestamp, value string"))


def test_box_validity_edges_and_two_labels(spark):
    b = boxes(spark)
    assert {r["region"]: r["valid"] for r in reg.valid_geo_boxes(b).collect()} == {"A": True, "B": True, "Inner": True, "Bad": False}
    parsed = feed(spark, [(1, "e", False, 10.0, 10.0), (2, "i", False, 3.0, 3.0), (3, "o", False, 45.0, 5.0), (4, "z", False, 0.0, 0.0)])
    tagged = sorted((r["seq"], r["region"]) for r in reg.tag_regions(parsed, b).collect())
    assert tagged == [(1, "A"), (2, "A"), (2, "Inner"), (4, "A")]
    grid = sorted((r["seq"], r["region"]) for r in reg.tag_points(parsed.filter("outcome = 'usable'"), b, max_broadcast_boxes=0).collect())
    assert grid == tagged


def test_box_overlaps(spark):
    got = [(r["region_a"], r["region_b"], r["contains"]) for r in reg.box_overlaps(boxes(spark)).collect()]
    assert got == [("A", "Inner", True)]


def test_priority_policy_admits_a_user_who_missed_an_earlier_quota(spark):
    rows = [
        (1, "u1", False, 1.0, 1.0), (2, "u2", False, 1.0, 1.0), (3, "u3", False, 1.0, 1.0),
        (4, "u3", False, 25.0, 5.0), (5, "p", True, 25.0, 5.0), (6, "p", False, 25.0, 5.0),
        (7, "Ann", False, 25.0, 5.0), (8, "ann", False, 25.0, 5.0),
    ]
    parsed = feed(spark, rows)
    sights = col.sightings(parsed, boxes(spark))
    per_box = col.first_sighting_per_box(sights)
    prio = sorted((r["region"], r["screen_name"], r["idx"]) for r in col.roster_priority(per_box, [0, 1, 2], quota=2).collect())
    assert prio == [("A", "u1", 1), ("A", "u2", 2), ("B", "p", 6), ("B", "u3", 4)]
    first = sorted((r["region"], r["screen_name"]) for r in col.roster_first_seen(col.first_seen_users(sights), quota=2).collect())
    assert first == [("A", "u1"), ("A", "u2"), ("B", "Ann"), ("B", "p")]


def brute_priority(tagged: pd.DataFrame, quota: int):
    public = tagged[tagged["protected"].eq(False).fillna(False).astype(bool)]
    admitted, out = set(), []
    for p in sorted(public["priority"].unique()):
        box = public[public["priority"] == p]
        firsts = box.groupby("screen_name")["seq"].min().sort_values()
        taken = [n for n in firsts.index if n not in admitted][:quota]
        for n in taken:
            seq = firsts[n]
            idx = int(box[(box["screen_name"] == n) & (box["seq"] == seq)]["idx"].iloc[0])
            out.append((idx, box["region"].iloc[0], n))
        admitted.update(taken)
    return sorted(out)


def test_collect_roster_matches_brute_force(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        parsed = msg.parse_feed_messages(spark.read.parquet(f"{folder}/feed_messages.parquet"))
        numbered = msg.number_arrivals(parsed)
        tagged = reg.tag_points(numbered, spark.read.parquet(f"{folder}/geo_boxes.parquet")).toPandas()
        want = brute_priority(tagged, 1000)
        got = sorted(tuple(r) for r in jobs.collect_roster(spark, folder).select("idx", "region", "screen_name").collect())
        assert got == want
        small = brute_priority(tagged, 5)
        sights = col.sightings(parsed, spark.read.parquet(f"{folder}/geo_boxes.parquet"))
        prios = col.box_priorities(spark.read.parquet(f"{folder}/geo_boxes.parquet"))
        got5 = sorted(tuple(r) for r in col.roster_priority(col.first_sighting_per_box(sights), prios, 5).collect())
        assert got5 == small


def test_rerun_never_repeats_a_user_and_lines_read_back(spark):
    folder = data_dir("sf0.01")
    first = jobs.collect_roster(spark, folder).count()
    jobs.collect_roster(spark, folder)
    from placetraits.config import job_dir
    from placetraits.operators.roster import read_roster
    from placetraits.sources.tables import read_roster_text

    stored = read_roster(read_roster_text(spark, job_dir(spark, folder, "collect_roster") + "/roster"))
    assert stored.count() == first
    assert stored.select("screen_name").distinct().count() == first
    assert stored.filter(F.col("n_fields") != 3).count() == 0
    lines = jobs.write_roster_lines(spark, folder)
    back = read_roster(lines).select("idx", "region", "screen_name").collect()
    roster = jobs.collect_roster(spark, folder).collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, roster))


def test_policy_diff_is_the_symmetric_difference(spark):
    folder = data_dir("odd")
    a = {(r["region"], r["screen_name"]) for r in jobs.collect_roster(spark, folder).collect()}
    b = {(r["region"], r["screen_name"]) for r in jobs.collect_roster_first_seen(spark, folder).collect()}
    diff = {(r["region"], r["screen_name"], r["side"]) for r in jobs.policy_roster_diff(spark, folder).collect()}
    assert diff == {(x, y, "priority_only") for x, y in a - b} | {(x, y, "first_seen_only") for x, y in b - a}


def test_both_first_sighting_paths_agree(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        parsed = msg.parse_feed_messages(spark.read.parquet(f"{folder}/feed_messages.parquet"))
        b = spark.read.parquet(f"{folder}/geo_boxes.parquet")
        one = col.first_seen_from_messages(parsed, b).collect()
        many = col.first_seen_users(col.sightings(parsed, b)).collect()
        assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_profile_records_land_in_one_file_and_read_back(spark, tmp_path):
    import glob
    import json

    from placetraits import api

    folder = data_dir("sf0.01")
    profiles = jobs.region_profiles(spark, folder)
    out = str(tmp_path / "records")
    api.write_profiles(profiles, out)
    parts = glob.glob(f"{out}/part-*")
    assert len(parts) == 1
    records = [json.loads(line) for line in open(parts[0])]
    want = {}
    for r in profiles.collect():
        want.setdefault(r["region"], {})[r["facet"]] = r["mean"]
    assert {r["region"]: r["facets"] for r in records} == want
