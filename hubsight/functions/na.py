"""Aggregates with explicit null rules.

The analyses use two kinds of sums: a *strict* sum that is null as soon as one
input is null (an incomplete total is unknown), and a *skipping* sum that
ignores nulls and is 0 when every input is null.  Spark's ``sum`` is neither
(it skips nulls but returns null on an all-null group), so both are spelled
out here.  All helpers are ordinary aggregate expressions and keep Spark's
partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sum_strict(c) -> Column:
    """Sum that is null when any input value is null."""
    c = _col(c)
    return F.when(F.count(F.lit(1)) == F.count(c), F.sum(c))


def sum_skip(c) -> Column:
    """Sum that skips nulls; 0 when every value is null or the group is empty."""
    c = _col(c)
    return F.coalesce(F.sum(c), F.lit(0))


def mean_strict(c) -> Column:
    """Mean that is null when any input value is null."""
    c = _col(c)
    return F.when(F.count(F.lit(1)) == F.count(c), F.avg(c))


def add_strict(*cols) -> Column:
    """Row-wise sum where one null makes the total null."""
    out = _col(cols[0])
    for c in cols[1:]:
        out = out + _col(c)
    return out


def add_skip(*cols) -> Column:
    """Row-wise sum treating nulls as 0."""
    out = F.coalesce(_col(cols[0]), F.lit(0))
    for c in cols[1:]:
        out = out + F.coalesce(_col(c), F.lit(0))
    return out


def safe_ratio(num, den) -> Column:
    """num / den, null when den is 0 or either side is null (never raises)."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def finite_or_zero(c) -> Column:
    """Replace null, NaN and infinite values by 0.0."""
    c = _col(c).cast("double")
    return (F.when(c.isNull() | F.isnan(c) | (c == float("inf")) | (c == float("-inf")), F.lit(0.0))
            .otherwise(c))
