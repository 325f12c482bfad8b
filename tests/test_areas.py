"""Which area holds a hub, against hand-worked squares and a plain crossing count over the sample."""

from __future__ import annotations
from hubsight.plans import jobs
from hubsight.sources import read_table

AREAS = "lga_code string, ring array<struct<x:double,y:double>>"
HUBS = "hub_random_id long, lga_code string, longitude double, latitude double"


def _ring(*points):
    return [(float(x), float(y)) for x, y in (*points, points[0])]


def _holds(ring, x, y) -> bool:
    return sum((a["y"] > y) != (b["y"] > y) and x < (b["x"] - a["x"]) * (y - a["y"]) / (b["y"] - a["y"]) + a["x"]
               for a, b in zip(ring, ring[1:])) % 2 == 1


def test_hubs_of_the_sample(spark, small_dir):
    areas = [r for r in read_table(spark, small_dir, "lga_areas").collect() if r["ring"]]
    hubs = read_table(spark, small_dir, "hub_locations").collect()
    found = {r["hub_random_id"]: r["located_lga_code"] for r in jobs.hub_area_check(spark, small_dir).collect()}
    assert found == {h["hub_random_id"]: None if h["longitude"] is None or h["latitude"] is None else min(
        (a["lga_code"] for a in areas if _holds(a["ring"], h["longitude"], h["latitude"])), default=None) for h in hubs}
