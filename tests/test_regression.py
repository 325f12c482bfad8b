"""The distributed OLS fit against a direct least-squares solve of the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd

from hubsight.operators import regression


def _rows(n=400, seed=7):
    rng = np.random.default_rng(seed)
    names = np.array(["Art Club", "Baby Sing", "Coding Kids", "Zumba"])
    days = np.array(["Friday", "Monday", "Tuesday"])
    pdf = pd.DataFrame({
        "programme_name": names[rng.integers(0, 4, n)],
        "week_of_year": rng.integers(1, 53, n).astype("int32"),
        "day": days[rng.integers(0, 3, n)],
        "start_hour": rng.choice(["9", "10", "13"], n),
        "duration": rng.choice([3600, 5400, 7200], n).astype("int64"),
        "term": rng.choice(["1", "2", "3", "4"], n),
    })
    pdf["child_participants"] = (3 + 2 * (pdf["programme_name"] == "Zumba") + 0.1 * pdf["week_of_year"]
                                 + rng.normal(0, 1, n)).round().astype("int32")
    # Odd rows: a missing response and a missing regressor are left out of the fit.
    pdf.loc[0, "child_participants"] = None
    pdf.loc[1, "day"] = None
    return pdf


def test_coefficients_match_direct_solve(spark):
    pdf = _rows()
    sdf = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                                "programme_name string, week_of_year int, day string, start_hour string, "
                                "duration long, term string, child_participants int")
    coef, _ = regression.fit_ols(spark, sdf, "child_participants")
    got = {r["term_name"]: r["coef"] for r in coef.collect()}

    used = pdf.dropna(subset=["child_participants", "day"])
    design = regression.Design(used["programme_name"].unique(), used["day"].unique(),
                               used["start_hour"].unique(), used["term"].unique())
    x = design.matrix(used.reset_index(drop=True))
    keep = regression.independent_columns(x.T @ x)
    beta, *_ = np.linalg.lstsq(x[:, keep], used["child_participants"].to_numpy(float), rcond=None)
    want = {design.columns[j][0]: b for j, b in zip(keep, beta)}
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-6 * max(1.0, abs(want[k])), k


def test_dependent_and_empty_columns_are_dropped():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 4))
    x = np.c_[x, x[:, 0] - 2 * x[:, 3], np.zeros(60), x[:, 1]]
    assert regression.independent_columns(x.T @ x) == [0, 1, 2, 3]


def test_inverse_and_p_values():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(30, 30))
    a = a @ a.T + np.eye(30)
    assert np.abs(regression.spd_inverse(a) @ a - np.eye(30)).max() < 1e-8
    # Two-sided p of t = 2.0 with 10 degrees of freedom is 0.0734...
    assert abs(regression.t_two_sided_p(2.0, 10) - 0.07338803477074) < 1e-9
    assert abs(regression.t_two_sided_p(0.0, 5) - 1.0) < 1e-12
