"""Hard negatives against brute force, with ties, repeated and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hubsight.llm import negatives


def brute_force(rows: list[tuple]) -> set[tuple]:
    """All results by comparing every anchor with every row."""
    whole = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows]
    found = set()
    for a, label, vector in whole:
        if a % 10:
            continue
        scored = sorted((-int(v @ vector), i, other) for i, other, v in whole)
        for s, positive, _ in [x for x in scored if x[2] == label and x[1] != a][:5]:
            fitting = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s]
            found |= {(a, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fitting[:5], 1)}
    return found


@pytest.mark.parametrize("tile", [10_000, 40])
def test_negatives_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(negatives, "TILE", tile)
    monkeypatch.setattr(negatives, "ANCHORS", tile)
    monkeypatch.setattr(negatives, "PAGE", 8)
    monkeypatch.setattr(negatives, "FAN", 4)
    pick = np.random.default_rng(0)
    centres = pick.normal(size=(6, 8))
    # Coarse steps make ties; a third of the rows are copies of one vector.
    vectors = [np.round(centres[i % 6] + pick.normal(size=8) * 0.4, 1) if i % 3 else centres[0] for i in range(600)]
    rows = [(i, [float(x) for x in v], int(pick.integers(4))) for i, v in enumerate(vectors)]
    odd = [(1000, None, 1), (1010, [1.0] * 8, None), (1020, [float("nan")] * 8, 1), (1030, [None] * 8, 1), (1040, [1e300] * 8, 1),
           (1050, [1.0], 1), (1060, [], 1), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    found = negatives.hard_negatives(table.repartition(5), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_no_rows_and_no_anchors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1), (2, [1.0, 2.0], 2)], "vec_id long, embedding array<double>, label int")
    assert negatives.hard_negatives(table, F.col("vec_id") > 5).count() == 0
    assert negatives.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_repeated_anchor_is_searched_for_once(spark):
    rows = [(1, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [1.0, 1.0], 1), (3, [0.9, 1.0], 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = negatives.hard_negatives(table, F.col("vec_id") == 1).collect()
    assert [(r["anchor_id"], r["positive_id"], r["negative_id"]) for r in found] == [(1, 2, 3)]
