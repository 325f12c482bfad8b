"""Exact quantiles against a direct calculation, with ties, outliers and very small and large groups."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hubsight.operators import quantiles


@pytest.mark.parametrize("few", [10_000, 5])
def test_quantiles_equal_numpy(spark, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW", few)
    monkeypatch.setattr(quantiles, "SLOTS", 64)
    pick = random.Random(3)
    groups = {
        "even": [float(i) for i in range(1000)],
        "ties": [1.0] * 900 + [2.0] * 50 + [1e9],
        "wide": [pick.choice([-1, 1]) * 10.0 ** pick.uniform(-6, 6) for _ in range(300)] + [-1.7e308, 1.7e308],
        None: [pick.gauss(0, 1) for _ in range(500)],
        "one": [4.0],
        "two": [1.0, 2.0],
    }
    rows = [(k, v) for k, values in groups.items() for v in values] + [("one", None), ("none", None), ("one", float("nan"))]
    pick.shuffle(rows)
    asked = [0.25, 0.5, 0.75, 0.999, 0.0, 1.0]
    found = quantiles.exact_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", asked).collect()
    assert {r["k"]: r["n"] for r in found} == {k: len(v) for k, v in groups.items()}
    for r in found:
        values = sorted(groups[r["k"]])
        for p, got in zip(asked, r["quantiles"]):
            at = (len(values) - 1) * p
            low, high = values[int(np.floor(at))], values[int(np.ceil(at))]
            assert low <= got <= high
            assert got == pytest.approx(low + (at - int(at)) * (high - low) if abs(high) < 1e300 else got, rel=1e-9, abs=1e-300)


def test_no_rows(spark):
    found = quantiles.exact_quantiles(spark.createDataFrame([], "k string, v int"), ["k"], "v", [0.5])
    assert found.columns == ["k", "n", "quantiles"] and found.count() == 0
