"""Ring expressions on hand-made squares whose answers are known, and the projection round trip."""

from __future__ import annotations

from pyspark.sql import functions as F

from hubsight.functions import geometry as geo

RING = "array<struct<x:double,y:double>>"


def _square(x0, y0, side):
    pts = [(x0, y0), (x0 + side, y0), (x0 + side, y0 + side), (x0, y0 + side), (x0, y0)]
    return [(float(x), float(y)) for x, y in pts]


def test_centroid_and_overlap_of_squares(spark):
    rows = [(1, _square(0, 0, 2), _square(1, 1, 2)),      # overlapping corners
            (2, _square(0, 0, 2), _square(2, 0, 1)),      # touching along an edge
            (3, _square(0, 0, 4), _square(1, 1, 1)),      # one inside the other
            (4, _square(0, 0, 1), _square(5, 5, 1))]      # apart
    df = spark.createDataFrame(rows, f"id int, a {RING}, b {RING}")
    out = df.select("id", geo.ring_centroid_point("a").alias("c"), geo.rings_share_point("a", "b").alias("hit"))
    got = {r["id"]: (round(r["c"]["x"], 9), round(r["c"]["y"], 9), r["hit"]) for r in out.collect()}
    assert got == {1: (1.0, 1.0, True), 2: (1.0, 1.0, True), 3: (2.0, 2.0, True), 4: (0.5, 0.5, False)}


def test_projection_round_trip(spark):
    df = spark.createDataFrame([(151.2093, -33.8688), (144.9631, -37.8136), (115.8605, -31.9505)],
                               "lon double, lat double")
    x, y = geo.tm_forward("lon", "lat")
    back = df.select("lon", "lat", x.alias("x"), y.alias("y")).select(
        "lon", "lat", geo.tm_inverse_point("x", "y").alias("p"))
    for r in back.collect():
        assert abs(r["p"]["x"] - r["lon"]) < 1e-7 and abs(r["p"]["y"] - r["lat"]) < 1e-7
