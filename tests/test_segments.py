"""Segments settle, and reports built on them and on hub-years follow hand-worked answers."""

from __future__ import annotations

import numpy as np
import pytest

from hubsight.operators import features, segments


def _points(spark, values: np.ndarray):
    rows = [(i, *map(float, v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ["hub_random_id", *segments.Z_FEATURES]).repartition(5)


def test_every_hub_is_nearest_to_its_own_mean(spark):
    values = np.random.default_rng(1).normal(size=(4000, 6))
    found = segments.hub_segments(_points(spark, values), 2019, starts=3).toPandas().set_index("hub_random_id")["cluster"]
    label = found.sort_index().to_numpy()
    means = np.array([values[label == k].mean(axis=0) for k in (1, 2, 3, 4)])
    distance = ((values[:, None] - means) ** 2).sum(axis=2)
    assert (distance[np.arange(len(values)), label - 1] <= distance.min(axis=1) + 1e-9).all()


def test_fewer_hubs_than_segments(spark):
    values = np.array([[0.0] * 6, [1.0] * 6, [1.0] * 6])
    assert {r["k"]: r["wss"] for r in segments.kmeans_wss_sweep(spark, _points(spark, values), 4, 2).collect()} == pytest.approx(
        {1: 4.0, 2: 0.0, 3: 0.0, 4: 0.0})
    assert segments.hub_segments(_points(spark, values), 2019, starts=2).count() == 3


def test_fit_equals_direct_distances(spark):
    values = np.random.default_rng(2).normal(size=(60, 6))
    label = np.array([1] * 30 + [2] * 20 + [4] * 9 + [5])
    points = _points(spark, values)
    given = spark.createDataFrame([(i, 2019, int(c)) for i, c in enumerate(label)], "hub_random_id long, year int, cluster int")
    found = {r["hub_random_id"]: r for r in segments.hub_segment_fit(points, given).collect()}
    squared = ((values[:, None] - values) ** 2).sum(axis=2)
    for i, own in enumerate(label):
        b, closest = min((squared[i, label == c].mean(), c) for c in set(label) - {own})
        n = (label == own).sum()
        a = squared[i, label == own].sum() / (n - 1) if n > 1 else None
        assert found[i]["next_cluster"] == closest
        assert found[i]["silhouette"] == pytest.approx(0.0 if a is None else (b - a) / max(a, b))
    alone = segments.hub_segment_fit(points, given.withColumn("cluster", given.year)).collect()
    assert {(r["next_cluster"], r["silhouette"]) for r in alone} == {(None, 0.0)}


def test_silhouettes_without_hubs(spark):
    none = _points(spark, np.zeros((1, 6))).limit(0)
    assert [tuple(r) for r in segments.silhouette_sweep(spark, none, 3, 2).collect()] == [(1, 0.0), (2, 0.0), (3, 0.0)]


def test_growth_without_a_year_counts_in_the_hubs_segment(spark):
    rates = ["cagr_annual_child_prtcpnt", "cagr_annual_adult_prtcpnt", "cagr_annual_dss_prtcpnt", "cagr_annual_referral_prtcpnt"]
    growth = spark.createDataFrame([(1, 2019, 0.5, None, None, None), (1, None, 0.5, None, None, None)],
                                   "hub_random_id long, year int, " + ", ".join(f"{r} double" for r in rates))
    history = spark.createDataFrame([(1, 2019, 3), (1, None, 3)], "hub_random_id long, year int, cluster_19 int")
    assert [(r["cluster_19"], r["n"]) for r in segments.segment_growth_box(growth, history).collect()] == [(3, 2)]


def test_stability_and_retention(spark):
    rows = [(1, 2016, 1), (1, 2017, 1), (2, 2016, 2), (2, 2017, 3), (3, 2017, 1), (3, 2018, None)]
    by_year = spark.createDataFrame(rows, "hub_random_id long, year int, cluster int")
    assert {tuple(r) for r in segments.segment_stability(by_year).collect()} == {
        (2016, 2017, 2, 1, 0.5), (2017, 2018, 0, 0, None), (2018, 2019, 0, 0, None)}
    assert {tuple(r) for r in features.hub_retention(by_year).collect()} == {
        (2016, 2016, 2, 2, 1.0), (2016, 2017, 2, 2, 1.0), (2016, 2018, 2, 0, 0.0), (2017, 2017, 1, 1, 1.0), (2017, 2018, 1, 1, 1.0)}


def test_programme_growth_ranks(spark):
    names = ["programme_id", "programme_name", "year", *[f"{k}_participants" for k in ("child", "adult", "dss_client", "referral")]]
    rows = [(1, "a", 2016, 10, 0, None, 0), (1, "a", 2018, 30, 10, 0, 0), (2, "b", 2017, 5, 0, 0, 0), (2, "b", 2018, 10, 0, 0, 0),
            (3, "c", 2019, 7, 0, 0, 0), (4, "d", 2016, 4, 0, 0, 0), (4, "d", 2017, 2, 0, 0, 0), (4, "d", 2020, 99, 0, 0, 0)]
    found = features.programme_growth(spark.createDataFrame(rows, ", ".join(
        f"{n} {'string' if n == 'programme_name' else 'int'}" for n in names))).collect()
    assert {r["programme_id"]: (r["cagr"], r["growth_rank"]) for r in found} == {1: (1.0, 1), 2: (1.0, 1), 3: (None, None), 4: (-0.5, 3)}


def test_areas_without_hubs_are_listed(spark):
    rows = spark.createDataFrame([(1, 2019, 2, 10, 1.5), (2, 2019, 1, 5, None), (3, None, 1, 1, 1.0)],
                                 "hub_random_id long, year int, annual_activity_count long, annual_prtcpnt_all long, annual_volunteer_all double")
    places = spark.createDataFrame([(1, "a"), (2, "x")], "hub_random_id long, lga_code string")
    areas = spark.createDataFrame([("a", "A"), ("b", "B")], "lga_code string, lga_name string")
    assert {tuple(r) for r in features.area_participation(rows, places, areas).collect()} == {
        ("a", "A", 2019, 1, 2, 10, 1.5), ("b", "B", 2019, 0, 0, 0, 0.0), (None, None, 2019, 1, 1, 5, 0.0)}
