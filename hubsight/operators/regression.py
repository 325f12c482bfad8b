"""What drives attendance and volunteering: OLS on 2019 activities, ranked coefficients.

Model: y ~ intercept + programme_name + week_of_year + day + start_hour +
duration + term + term:day, with one indicator per level except the first
(programme names in code-point order, days alphabetically, hours and terms
numerically) and one indicator per pair of non-first term and day levels.

The fit is distributed as normal equations: Spark counts activities with equal
regressors as one weighted row, each task builds the design rows of its
partition with NumPy and returns its partial X'X, X'y, y'y and row count; Spark adds the partial sums.  Only these p x p sums (p = number of
model terms, fixed by the level counts) reach the driver, which drops absent
levels and linearly dependent columns (in model order, like a pivoting QR),
solves, and derives standard errors, t values and two-sided p-values.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hubsight.functions import calendar as cal
from hubsight.session import stored

# The per-partition functions below run in Python workers; sending this module
# by value lets them run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSES = ["child_participants", "adult_participants", "school_volunteers", "hub_volunteers",
             "external_volunteers"]
REGRESSORS = ["programme_name", "week_of_year", "day", "start_hour", "duration", "term"]
DEPENDENCE_TOLERANCE = 1e-10


def regression_frame(clean: DataFrame, year: int = 2019) -> DataFrame:
    """Model-ready rows of a year: categories as text, duration in seconds, the five responses."""
    rows = clean.filter(F.col("year") == year)
    return rows.select(
        "programme_name", "week_of_year", "day",
        F.col("start_hour").cast("string").alias("start_hour"),
        cal.duration_seconds("start_time", "end_time").alias("duration"),
        cal.term_from_week("week_of_year").cast("string").alias("term"),
        *RESPONSES)


def model_rows(frame: DataFrame, y: str) -> DataFrame:
    """Activities with equal regressors as one row: their number ``n`` and the sums of the response and its square."""
    cond = F.col(y).isNotNull()
    for c in REGRESSORS:
        cond = cond & F.col(c).isNotNull()
    value = F.col(y).cast("double")
    return frame.filter(cond).groupBy(*REGRESSORS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value).alias("y"), F.sum(value * value).alias("yy"))


class Design:
    """Column layout of the model matrix for the levels present in the data."""

    def __init__(self, names, days, hours, terms):
        self.names = sorted(names)
        self.days = sorted(days)
        self.hours = sorted(hours, key=int)
        self.terms = sorted(terms, key=int)
        cols = [("(Intercept)", None, None)]
        cols += [(f"programme_name{v}", "Activity type", v) for v in self.names[1:]]
        cols += [("week_of_year", None, "week_of_year")]
        cols += [(f"day{v}", "Day of week", v) for v in self.days[1:]]
        cols += [(f"start_hour{v}", "Starting hour of activity", v) for v in self.hours[1:]]
        cols += [("duration", None, "duration")]
        cols += [(f"term{v}", "School term", v) for v in self.terms[1:]]
        cols += [(f"term{t}:day{d}", "School term", f"{t}:{d}") for d in self.days[1:] for t in self.terms[1:]]
        self.columns = cols
        self.p = len(cols)

    def matrix(self, pdf: pd.DataFrame) -> np.ndarray:
        m = len(pdf)
        x = np.zeros((m, self.p))
        x[:, 0] = 1.0
        off = 1
        name_idx = pdf["programme_name"].map({v: i for i, v in enumerate(self.names)}).to_numpy()
        rows = np.arange(m)
        sel = name_idx > 0
        x[rows[sel], off + name_idx[sel] - 1] = 1.0
        off += len(self.names) - 1
        x[:, off] = pdf["week_of_year"].to_numpy(dtype=float)
        off += 1
        day_idx = pdf["day"].map({v: i for i, v in enumerate(self.days)}).to_numpy()
        sel = day_idx > 0
        x[rows[sel], off + day_idx[sel] - 1] = 1.0
        off += len(self.days) - 1
        hour_idx = pdf["start_hour"].map({v: i for i, v in enumerate(self.hours)}).to_numpy()
        sel = hour_idx > 0
        x[rows[sel], off + hour_idx[sel] - 1] = 1.0
        off += len(self.hours) - 1
        x[:, off] = pdf["duration"].to_numpy(dtype=float)
        off += 1
        term_idx = pdf["term"].map({v: i for i, v in enumerate(self.terms)}).to_numpy()
        sel = term_idx > 0
        x[rows[sel], off + term_idx[sel] - 1] = 1.0
        off += len(self.terms) - 1
        nt = len(self.terms) - 1
        both = (term_idx > 0) & (day_idx > 0)
        x[rows[both], off + (day_idx[both] - 1) * nt + (term_idx[both] - 1)] = 1.0
        return x


_GRAM_SCHEMA = T.StructType([
    T.StructField("xtx", T.ArrayType(T.DoubleType())), T.StructField("xty", T.ArrayType(T.DoubleType())),
    T.StructField("yty", T.DoubleType()), T.StructField("n", T.LongType()),
])


def _partial_gram(design: Design):
    def run(batches):
        xtx = np.zeros((design.p, design.p))
        xty = np.zeros(design.p)
        yty, n = 0.0, 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = design.matrix(pdf)
            count = pdf["n"].to_numpy()
            xtx += x.T @ (x * count[:, None])
            xty += x.T @ pdf["y"].to_numpy(dtype=float)
            yty += float(pdf["yy"].sum())
            n += int(count.sum())
        yield pd.DataFrame({"xtx": [xtx.ravel().tolist()], "xty": [xty.tolist()], "yty": [yty], "n": [n]})
    return run


def gram_sums(rows: DataFrame, design: Design) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Distributed X'X, X'y, y'y and n of the model rows."""
    parts = stored(rows.mapInPandas(_partial_gram(design), _GRAM_SCHEMA), "partial_sums")
    cells = parts.select(F.posexplode("xtx").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
    rhs = parts.select(F.posexplode("xty").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v"))
    tot = parts.agg(F.sum("yty").alias("yty"), F.sum("n").alias("n")).collect()[0]
    xtx = np.zeros(design.p * design.p)
    for r in cells.collect():
        xtx[r["i"]] = r["v"]
    xty = np.zeros(design.p)
    for r in rhs.collect():
        xty[r["i"]] = r["v"]
    return xtx.reshape(design.p, design.p), xty, float(tot["yty"] or 0.0), int(tot["n"] or 0)


def independent_columns(gram: np.ndarray, tol: float = DEPENDENCE_TOLERANCE) -> list[int]:
    """Columns kept in model order: a column is dropped when it is (numerically) a
    combination of the columns kept before it, or all zero.

    One right-looking Cholesky pass over the Gram matrix: after the kept
    columns before ``j`` are eliminated, the diagonal entry of ``j`` is its
    squared residual norm.  Dropped columns are not eliminated, so each test
    sees only the columns kept so far; the cost is one O(p^3) factorisation.
    """
    work = np.array(gram, dtype=float, copy=True)
    original = np.diag(gram).copy()
    keep: list[int] = []
    for j in range(work.shape[0]):
        d = work[j, j]
        if original[j] <= 0 or d <= tol * original[j]:
            continue
        keep.append(j)
        col = work[j + 1:, j] / math.sqrt(d)
        work[j + 1:, j + 1:] -= np.outer(col, col)
    return keep


def spd_inverse(a: np.ndarray) -> np.ndarray:
    """Inverse of a symmetric positive definite matrix by Gauss-Jordan elimination.

    Built from element-wise NumPy operations only: the fit runs in the Spark
    driver process, where multithreaded BLAS/LAPACK calls can stall.
    """
    n = a.shape[0]
    m = np.hstack([np.array(a, dtype=float), np.eye(n)])
    for k in range(n):
        m[k] /= m[k, k]
        col = m[:, k].copy()
        col[k] = 0.0
        m -= np.outer(col, m[k])
    return m[:, n:]


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def incomplete_beta(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(ln_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(ln_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if math.isnan(t):
        return float("nan")
    return incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


COEFFICIENT_SCHEMA = "term_name string, coef double, std_error double, t_value double, p_value double"


def fit_ols(spark: SparkSession, frame: DataFrame, y: str) -> tuple[DataFrame, list[tuple]]:
    """OLS of ``y`` on the model terms; coefficient table and (name, type, label) of kept terms."""
    rows = stored(model_rows(frame, y), "model_rows")
    levels = rows.agg(F.collect_set("programme_name").alias("n"), F.collect_set("day").alias("d"),
                      F.collect_set("start_hour").alias("h"), F.collect_set("term").alias("t")).collect()[0]
    design = Design(levels["n"], levels["d"], levels["h"], levels["t"])
    xtx, xty, yty, n = gram_sums(rows, design)
    keep = independent_columns(xtx)
    g = xtx[np.ix_(keep, keep)]
    inv = spd_inverse(g)
    beta = (inv * xty[keep]).sum(axis=1)
    rss = max(yty - float((beta * xty[keep]).sum()), 0.0)
    dof = n - len(keep)
    sigma2 = rss / dof if dof > 0 else float("nan")
    se = np.sqrt(np.maximum(np.diag(inv), 0.0) * sigma2)
    out, meta = [], []
    for idx, j in enumerate(keep):
        name, kind, label = design.columns[j]
        coef = float(beta[idx])
        err = float(se[idx])
        tval = coef / err if err > 0 else float("nan")
        out.append((name, coef, err, tval, t_two_sided_p(tval, dof) if dof > 0 else float("nan")))
        meta.append((name, kind, label if label is not None else name))
    return spark.createDataFrame(out, COEFFICIENT_SCHEMA), meta


def rank_drivers(spark: SparkSession, coefficients: DataFrame, meta: list[tuple], top: int = 8,
                 alpha: float = 0.01) -> DataFrame:
    """The ``top`` largest significantly positive coefficients with their kind and label."""
    labels = spark.createDataFrame(meta, "term_name string, variable_type string, variable string")
    sig = coefficients.filter((F.col("p_value") < alpha) & (F.col("coef") > 0))
    return (sig.join(labels, "term_name").orderBy(F.col("coef").desc()).limit(top)
               .select("variable_type", "variable", "coef", "p_value"))
