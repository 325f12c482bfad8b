"""Cleaning of the raw activity export.

Pipeline (each step a DataFrame -> DataFrame function):

1. ``quantile_trim``           drop activities where both child and adult counts
                               are at or above their 90th percentile
2. ``with_calendar``           parse the typed date, derive weekday, month,
                               year, week of year and start hour
3. ``programme_volunteer_ratio``, ``overall_volunteer_shares``,
   ``hub_volunteer_shares``    base-year (2019) statistics
4. ``impute_volunteers``       fill pre-base-year volunteer counts from the
                               programme ratio and the hub's volunteer split
5. ``clean_activity``          all of the above plus the 20-column projection

Global statistics (quantiles, overall shares) are one-row aggregates used as
scalar subqueries: Spark computes them once with partial aggregation and
plugs the value into the row filter, with no join and no data on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hubsight.functions import calendar as cal
from hubsight.functions.na import add_skip, add_strict, finite_or_zero, safe_ratio
from hubsight.session import stored

BASE_YEAR = 2019
TRIM_QUANTILE = 0.9
PROGRAMME_KEY = ["programme_id", "programme_name", "programme_category_id"]
PARTICIPANT_COLUMNS = ["child_participants", "adult_participants",
                       "dss_client_participants", "referral_participants"]
VOLUNTEER_COLUMNS = ["school_volunteers", "hub_volunteers", "external_volunteers"]

CLEAN_COLUMNS = [
    "hub_random_id", "programme_id", "programme_name", "programme_category_id",
    "activity_date", "start_time", "end_time",
    "school_volunteers", "hub_volunteers", "external_volunteers",
    "child_participants", "adult_participants", "dss_client_participants",
    "referral_participants", "engaged_count",
    "day", "month", "year", "week_of_year", "start_hour",
]
CLEAN_SCHEMA = """hub_random_id long, programme_id long, programme_name string, programme_category_id long,
    activity_date date, start_time int, end_time int,
    school_volunteers double, hub_volunteers double, external_volunteers double,
    child_participants int, adult_participants int, dss_client_participants int,
    referral_participants int, engaged_count int,
    day string, month int, year int, week_of_year int, start_hour int"""
CLEAN_SORT = ["activity_date", "start_time", "end_time", "programme_id", "hub_random_id"]


# --------------------------------------------------------------------------- trim

def quantile_thresholds(df: DataFrame, columns: list[str], p: float,
                        approx_accuracy: int | None = None) -> Column:
    """Scalar-subquery struct holding the p-quantile of each column.

    Exact quantiles interpolate linearly between order statistics (position
    1 + (n-1)p).  Spark's exact ``percentile`` keeps one counter per distinct
    value and merges them map-side, which is cheap for count columns.  With
    ``approx_accuracy`` the Greenwald-Khanna sketch ``percentile_approx`` is
    used instead (rank error at most n / accuracy), for high-cardinality data.
    """
    if approx_accuracy is None:
        fields = [F.percentile(F.col(c), F.lit(p)).alias(c) for c in columns]
    else:
        fields = [F.percentile_approx(F.col(c), F.lit(p), F.lit(approx_accuracy)).cast("double").alias(c)
                  for c in columns]
    return df.select(F.struct(*fields)).scalar()


def quantile_trim(df: DataFrame, p: float = TRIM_QUANTILE, combine: str = "any",
                  approx_accuracy: int | None = None) -> DataFrame:
    """Drop outlier activities by the p-quantiles of child and adult counts.

    ``combine='any'`` keeps a row when at least one count is below its
    quantile, i.e. a row is dropped only when both are at or above it.
    ``combine='all'`` keeps a row only when both counts are below.
    """
    q = quantile_thresholds(df, ["child_participants", "adult_participants"], p, approx_accuracy)
    child_ok = F.col("child_participants") < q.getField("child_participants")
    adult_ok = F.col("adult_participants") < q.getField("adult_participants")
    if combine == "any":
        keep = child_ok | adult_ok
    elif combine == "all":
        keep = child_ok & adult_ok
    else:
        raise ValueError("combine must be 'any' or 'all'")
    return df.filter(keep)


# ------------------------------------------------------------------ calendar

def with_calendar(df: DataFrame) -> DataFrame:
    """Replace the typed ``activity_date`` by a DATE and add calendar columns."""
    d = F.col("activity_date")
    return (df.withColumn("activity_date", cal.parse_day_month_year("activity_date"))
              .withColumn("day", cal.weekday_abbrev(d))
              .withColumn("month", F.month(d))
              .withColumn("year", F.year(d))
              .withColumn("week_of_year", cal.week_of_year(d))
              .withColumn("start_hour", cal.hour_of_seconds("start_time")))


def parse_activity_calendar(raw: DataFrame) -> DataFrame:
    """Date and calendar fields of every raw activity row (repeats kept)."""
    df = with_calendar(raw.select("activity_id", "activity_date", "start_time", "end_time"))
    return df.select(
        "activity_id", "activity_date", "year", "month", "day", "week_of_year",
        cal.term_from_week("week_of_year").alias("term"),
        "start_hour",
        cal.duration_seconds("start_time", "end_time").alias("duration_sec"),
        cal.session_flag("start_time", "end_time").alias("session_flag"),
    )


# ----------------------------------------------------------- base-year stats

def _is_base(base_year: int) -> Column:
    return F.col("year") == F.lit(base_year)


def programme_volunteer_ratio(df: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Participants per volunteer of each programme in the base year (0 without volunteers).

    ``df`` holds trimmed rows with a ``year`` column.
    """
    base = df.filter(_is_base(base_year))
    agg = base.groupBy(*PROGRAMME_KEY).agg(
        F.sum(add_skip(*PARTICIPANT_COLUMNS)).alias("participants"),
        F.sum(add_skip(*VOLUNTEER_COLUMNS)).alias("volunteers"),
    )
    return agg.select(*PROGRAMME_KEY,
                      F.coalesce(safe_ratio("participants", "volunteers"), F.lit(0.0)).alias("p_v_ratio"))


def _strict_share_sum(c: str, cond: Column) -> Column:
    """Sum of ``c`` over rows meeting ``cond``; null if one of those rows has a null."""
    return F.when(F.count_if(cond) == F.count(F.when(cond, F.col(c))), F.sum(F.when(cond, F.col(c))))


def overall_volunteer_shares(df: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """One row: total base-year volunteers and the school / external / hub shares."""
    base = _is_base(base_year)
    total = F.sum(F.when(base, add_skip(*VOLUNTEER_COLUMNS)))
    return df.agg(
        F.coalesce(total, F.lit(0)).cast("bigint").alias("total_volunteers"),
        safe_ratio(_strict_share_sum("school_volunteers", base), total).alias("prop_school"),
        safe_ratio(_strict_share_sum("external_volunteers", base), total).alias("prop_external"),
        safe_ratio(_strict_share_sum("hub_volunteers", base), total).alias("prop_hub"),
    )


def hub_volunteer_shares(df: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Each hub's volunteer split in the base year.

    Hubs with base-year rows get their own shares (0 when undefined); hubs
    without base-year rows fall back to the overall shares.  One aggregation
    over all trimmed rows yields both the hub list and the base-year sums.
    """
    base = _is_base(base_year)
    overall = overall_volunteer_shares(df, base_year).select(
        F.struct("prop_school", "prop_external", "prop_hub")).scalar()
    total = F.sum(F.when(base, add_skip(*VOLUNTEER_COLUMNS)))
    per_hub = df.groupBy("hub_random_id").agg(
        F.count_if(base).alias("_n_base"),
        safe_ratio(_strict_share_sum("school_volunteers", base), total).alias("_school"),
        safe_ratio(_strict_share_sum("external_volunteers", base), total).alias("_external"),
        safe_ratio(_strict_share_sum("hub_volunteers", base), total).alias("_hub"),
    )

    def share(own: str, name: str) -> Column:
        return (F.when(F.col("_n_base") > 0, F.coalesce(F.col(own), F.lit(0.0)))
                .otherwise(overall.getField(name)).alias(name))

    return per_hub.select("hub_random_id", share("_school", "prop_school"),
                          share("_external", "prop_external"), share("_hub", "prop_hub"))


# ---------------------------------------------------------------- imputation

def impute_volunteers(df: DataFrame, base_year: int = BASE_YEAR,
                      recorded_source: str = "school") -> DataFrame:
    """Fill volunteer counts before the base year; keep recorded ones from it on.

    For rows before ``base_year``: v = total participants / programme ratio x
    hub share, per volunteer kind.  From ``base_year`` on, the recorded count is
    used: ``recorded_source='school'`` copies the recorded school volunteers
    into all three columns (the behaviour of the original analysis),
    ``'own'`` keeps each recorded column.  Null, undefined or infinite results
    become 0 and the rest are rounded half to even.  Adds ``imputed`` (1/0,
    null without a year).
    """
    if recorded_source not in ("school", "own"):
        raise ValueError("recorded_source must be 'school' or 'own'")
    # Written first, so that Spark knows their sizes and shuffles the activities only if they are large.
    ratio = stored(programme_volunteer_ratio(df, base_year), "programme_ratios")
    shares = stored(hub_volunteer_shares(df, base_year), "hub_shares")
    year = F.col("year")
    pre = year < F.lit(base_year)
    total = add_strict(*PARTICIPANT_COLUMNS)
    joined = (df.join(ratio, PROGRAMME_KEY, "left")
                .join(shares, "hub_random_id", "left")
                .withColumn("_per_share", F.try_divide(total.cast("double"), F.col("p_v_ratio"))))
    kinds = {"school_volunteers": "prop_school", "hub_volunteers": "prop_hub",
             "external_volunteers": "prop_external"}
    out = joined
    for target, share in kinds.items():
        recorded = F.col("school_volunteers" if recorded_source == "school" else target)
        value = (F.when(pre, F.col("_per_share") * F.col(share))
                 .when(year >= F.lit(base_year), recorded.cast("double")))
        out = out.withColumn("_" + target, F.bround(finite_or_zero(value), 0))
    out = out.withColumn("imputed", F.when(pre, 1).when(year.isNotNull(), 0).cast("int"))
    for target in kinds:
        out = out.withColumn(target, F.col("_" + target))
    return out.drop("p_v_ratio", "prop_school", "prop_hub", "prop_external", "_per_share",
                    *["_" + t for t in kinds])


# ------------------------------------------------------------------- clean

def clean_activity(raw: DataFrame, p: float = TRIM_QUANTILE, base_year: int = BASE_YEAR,
                   combine: str = "any", recorded_source: str = "school",
                   approx_accuracy: int | None = None) -> DataFrame:
    """The cleaned 20-column activity table (unsorted; see ``sort_clean``)."""
    trimmed = quantile_trim(raw, p, combine, approx_accuracy)
    # Written once: the statistics of the imputation read it several times, and parsing dates is what takes longest.
    dated = stored(with_calendar(trimmed).select(*CLEAN_COLUMNS), "dated_activity")
    imputed = impute_volunteers(dated, base_year, recorded_source)
    return imputed.select(*CLEAN_COLUMNS)


def clean_order() -> list[Column]:
    """Order of the written clean table: date, times, programme, hub; nulls last."""
    return [F.col(c).asc_nulls_last() for c in CLEAN_SORT]


def sort_clean(df: DataFrame) -> DataFrame:
    return df.orderBy(*clean_order())
