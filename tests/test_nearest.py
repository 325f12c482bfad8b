"""Nearest points against brute force, with far places, equal distances and crowded spots."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from hubsight.functions import geometry as geo
from hubsight.operators import features
from hubsight.operators.nearest import nearest_points
from hubsight.plans import jobs
from hubsight.sources import read_table


def test_nearest_points_equal_brute_force(spark):
    pick = random.Random(4)
    towns = [(0.0, 0.0), (900_000.0, 40_000.0), (880_000.0, -300_000.0)]
    spots = [(x + pick.gauss(0, 3000), y + pick.gauss(0, 3000)) for x, y in towns for _ in range(60)]
    points = [(i, *spots[i % len(spots)]) for i in range(250)] + [(900, 5e5, 100.0), (901, 5e5, -100.0), (902, None, 1.0)]
    places = [(i, *(c + pick.gauss(0, 5000) for c in towns[i % 3])) for i in range(90)]
    # Far from every point, halfway between two, on a point, and without a position.
    places += [(200, 9e6, -7e6), (201, 5e5, 0.0), (202, *spots[0]), (203, None, None), (204, 4.5e5, 2e6)]
    found = nearest_points(spark.createDataFrame(places, "place long, px double, py double"),
                           spark.createDataFrame(points, "point long, x double, y double"))
    got = {r["place"]: (r["distance"], r["point"]) for r in found.collect()}
    wanted = {i: min((math.hypot(px - x, py - y), p) for p, x, y in points if x is not None) for i, px, py in places if px is not None}
    assert got.keys() == wanted.keys()
    assert {i: p for i, (_, p) in got.items()} == {i: p for i, (_, p) in wanted.items()}
    assert all(abs(got[i][0] - wanted[i][0]) < 1e-6 for i in wanted) and got[201][1] == 900 and got[202] == (0.0, 0)


def test_few_points(spark):
    places = spark.createDataFrame([(1, 0.0, 0.0)], "place long, px double, py double")
    one = spark.createDataFrame([(7, 3.0, 4.0), (8, 3.0, 4.0)], "point long, x double, y double")
    assert [tuple(r) for r in nearest_points(places, one).collect()] == [(1, 7, 5.0)]
    assert nearest_points(places, one.limit(0)).columns == ["place", "point", "distance"]
    assert nearest_points(places, one.limit(0)).count() == 0


def test_nearest_active_hub_of_the_sample(spark, small_dir):
    found = {r["poi_id"]: r for r in jobs.nearest_active_hub(spark, small_dir).collect()}
    active = {r[0] for r in features.hub_status(jobs.cleaned(spark, small_dir)).filter("status_at_dec_19 = 1").collect()}
    x, y = geo.tm_forward("longitude", "latitude")
    hubs = [r for r in read_table(spark, small_dir, "hub_locations").select("hub_random_id", x.alias("x"), y.alias("y")).collect()
            if r["hub_random_id"] in active and r["x"] is not None and r["y"] is not None]
    places = jobs.geocode_places(spark, small_dir).select("poi_id", x.alias("x"), y.alias("y")).collect()
    assert len(found) == len(places)
    for p in places:
        wanted = (None, None) if p["x"] is None else min(
            (math.hypot(h["x"] - p["x"], h["y"] - p["y"]), h["hub_random_id"]) for h in hubs)
        got = found[p["poi_id"]]
        assert got["hub_random_id"] == wanted[1]
        assert wanted[0] is None or abs(got["distance_m"] - wanted[0]) < 1e-6
