"""Region boxes: validity, point-in-box tagging, overlaps.

Tagging is a range join.  With a modest number of boxes (the normal case: a
handful of cities) the box table is broadcast and every post is tested against
every box in a nested-loop join; its size is counted first.  Past the limit,
boxes are cut into grid cells and joined to posts on the cell, then tested
exactly, so each post meets only the boxes near it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import MAX_BROADCAST_BOXES

BOX_COLUMNS = ["priority", "region", "west", "south", "east", "north"]
# Up to this many boxes, "inside any box" is an inlined expression.
MAX_LITERAL_BOXES = 256


def box_is_valid() -> F.Column:
    w, s, e, n = (F.col(c) for c in ("west", "south", "east", "north"))
    ok = (
        (w <= e)
        & (s <= n)
        & w.between(-180.0, 180.0)
        & e.between(-180.0, 180.0)
        & s.between(-90.0, 90.0)
        & n.between(-90.0, 90.0)
    )
    return F.coalesce(ok, F.lit(False))


def valid_geo_boxes(boxes: DataFrame) -> DataFrame:
    """Each box with ``valid``; a box written across the antimeridian is invalid."""
    return boxes.select("priority", "region", box_is_valid().alias("valid"))


def usable_boxes(boxes: DataFrame) -> DataFrame:
    return boxes.filter(box_is_valid()).select(*BOX_COLUMNS)


def valid_box_rows(boxes: DataFrame, limit: int):
    """The valid boxes in priority order, or None when there are more than ``limit``."""
    rows = usable_boxes(boxes).orderBy("priority").limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def _inside(points: DataFrame, boxes: DataFrame):
    return (
        points["lon"].between(boxes["west"], boxes["east"])
        & points["lat"].between(boxes["south"], boxes["north"])
    )


def _boxes_in_cells(valid: DataFrame, g: float) -> DataFrame:
    """Each box once per grid cell of ``g`` degrees (``_cx``, ``_cy``) that it touches."""

    def cells(low: str, high: str) -> F.Column:
        return F.explode(F.sequence(F.floor(F.col(low) / g), F.floor(F.col(high) / g)))

    return valid.select("*", cells("west", "east").alias("_cx")).select("*", cells("south", "north").alias("_cy"))


def tag_points(
    points: DataFrame,
    boxes: DataFrame,
    max_broadcast_boxes: int = MAX_BROADCAST_BOXES,
    cell_degrees: float = 1.0,
) -> DataFrame:
    """One row per (point row, valid box holding it); edges count as inside.

    ``points`` needs ``lon`` and ``lat``; rows with a null point get no row.
    The output keeps every point column and adds ``priority`` and ``region``.
    """
    valid = usable_boxes(boxes)
    pts = points.filter(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    rows = valid_box_rows(boxes, max_broadcast_boxes)
    if rows is not None:
        # The box table is read once, its size checked, and broadcast.
        b = F.broadcast(points.sparkSession.createDataFrame(rows, valid.schema))
        return pts.join(b, _inside(pts, b), "inner").drop("west", "south", "east", "north")
    g = float(cell_degrees)
    cells = _boxes_in_cells(valid, g)
    keyed = pts.withColumn("_cx", F.floor(F.col("lon") / g)).withColumn("_cy", F.floor(F.col("lat") / g))
    joined = keyed.join(cells, ["_cx", "_cy"]).filter(
        F.col("lon").between(F.col("west"), F.col("east"))
        & F.col("lat").between(F.col("south"), F.col("north"))
    )
    return joined.drop("_cx", "_cy", "west", "south", "east", "north")


def tag_regions(parsed: DataFrame, boxes: DataFrame) -> DataFrame:
    """Usable messages labelled with every valid box that holds their point."""
    usable = parsed.filter(F.col("outcome") == F.lit("usable"))
    return tag_points(usable, boxes)


def flag_in_any_box(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Adds ``in_box``: the point lies in at least one valid box (null point: false).

    With up to ``MAX_LITERAL_BOXES`` valid boxes the test is an inlined
    expression and nothing is joined.  With more, each row meets the one row of
    its grid cell, which lists the boxes there.  Rows keep their number either
    way, so ``points`` may be a stream.
    """
    rows = valid_box_rows(boxes, MAX_LITERAL_BOXES)
    if rows is not None:
        return points.withColumn("in_box", in_box_test(rows))
    near = _boxes_in_cells(usable_boxes(boxes), 1.0).groupBy("_cx", "_cy").agg(
        F.collect_list(F.struct("west", "south", "east", "north")).alias("_near")
    )
    keyed = points.withColumns({"_cx": F.floor("lon"), "_cy": F.floor("lat")})

    def holds(b):
        return F.col("lon").between(b["west"], b["east"]) & F.col("lat").between(b["south"], b["north"])

    flagged = keyed.join(near, ["_cx", "_cy"], "left").withColumn("in_box", F.coalesce(F.exists("_near", holds), F.lit(False)))
    return flagged.drop("_cx", "_cy", "_near")


def box_overlaps(boxes: DataFrame) -> DataFrame:
    """Pairs of valid boxes that share at least one point, edges included."""
    v = usable_boxes(boxes)
    a = v.alias("a")
    b = v.alias("b")
    cond = (
        (F.col("a.priority") < F.col("b.priority"))
        & (F.col("a.west") <= F.col("b.east"))
        & (F.col("b.west") <= F.col("a.east"))
        & (F.col("a.south") <= F.col("b.north"))
        & (F.col("b.south") <= F.col("a.north"))
    )

    def within(x, y):
        return (
            (F.col(f"{x}.west") >= F.col(f"{y}.west"))
            & (F.col(f"{x}.east") <= F.col(f"{y}.east"))
            & (F.col(f"{x}.south") >= F.col(f"{y}.south"))
            & (F.col(f"{x}.north") <= F.col(f"{y}.north"))
        )

    return a.join(b, cond, "inner").select(
        F.col("a.priority").alias("priority_a"),
        F.col("a.region").alias("region_a"),
        F.col("b.priority").alias("priority_b"),
        F.col("b.region").alias("region_b"),
        (within("a", "b") | within("b", "a")).alias("contains"),
    )



def _inside_literal(r) -> F.Column:
    lon, lat = F.col("lon"), F.col("lat")
    return lon.between(F.lit(r["west"]), F.lit(r["east"])) & lat.between(F.lit(r["south"]), F.lit(r["north"]))


def first_box_test(rows) -> F.Column:
    """Priority of the lowest-priority box of ``rows`` holding the row's point, or null."""
    if not rows:
        return F.lit(None).cast("int")
    expr = F
    for r in sorted(rows, key=lambda r: r["priority"]):
        expr = expr.when(_inside_literal(r), F.lit(r["priority"]))
    return expr


def in_box_test(rows) -> F.Column:
    """The row's point lies in one of the boxes of ``rows``."""
    test = None
    for r in rows:
        test = _inside_literal(r) if test is None else test | _inside_literal(r)
    return F.lit(False) if test is None else F.coalesce(test, F.lit(False))
