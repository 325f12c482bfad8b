"""Report tables built on the cleaned activities and the hub-year features.

The tables behind the analysis charts: box-plot statistics, growth leaders,
top-volunteer histories, weekday x week heat maps and duration / start-hour
profiles.  Everything is a grouped aggregation; the box statistics take exact
quartiles per group and then a second aggregation over the rows joined to
their (tiny, broadcast) group quartiles to find whiskers and outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubsight.functions import calendar as cal
from hubsight.functions.na import safe_ratio
from hubsight.operators.quantiles import exact_quantiles

VOLUNTEER_MEASURES = ["annual_school_volunteer", "annual_hub_volunteer",
                      "annual_external_volunteer", "annual_volunteer_all"]

# Growth-rate thresholds that make a hub a growth leader in a measure.
GROWTH_THRESHOLDS = {
    "annual_adult_prtcpnt": 0.15,
    "annual_child_prtcpnt": 0.2,
    "annual_dss_prtcpnt": 0.045,
    "annual_referral_prtcpnt": 0.19,
    "annual_prtcpnt_all": 0.185,
    "annual_school_volunteer": 0.16,
    "annual_hub_volunteer": 0.2,
    "annual_external_volunteer": 0.15,
}

BOX_COLUMNS = ["n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"]


def _key_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return cond


def box_summary(values: DataFrame, group_cols: list[str], value_col: str = "value") -> DataFrame:
    """Box-plot statistics of ``value_col`` per group (null group keys form their own group).

    q1/median/q3 interpolate linearly between order statistics; whiskers are
    the most extreme values within 1.5 IQR of the quartiles; outliers count
    the values beyond the whiskers.  Null values are ignored.
    """
    v = values.filter(F.col(value_col).isNotNull()).select(*group_cols, F.col(value_col).cast("double").alias("_v"))
    quartiles = exact_quantiles(v, group_cols, "_v", [0.25, 0.5, 0.75]).select(
        *[F.col(k).alias(f"_k_{k}") for k in group_cols], "n", F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median"), F.col("quantiles")[2].alias("q3"))
    joined = v.join(quartiles, _key_match(v, quartiles, group_cols), "inner")
    iqr = F.col("q3") - F.col("q1")
    lo = F.col("q1") - 1.5 * iqr
    hi = F.col("q3") + 1.5 * iqr
    return joined.groupBy(*group_cols).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("upper_whisker"),
        F.count_if((F.col("_v") < lo) | (F.col("_v") > hi)).alias("outliers"),
    )


def _long(features: DataFrame, measures: list[str], extra: list[str] | None = None) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                     for m in measures])
    return features.select("hub_random_id", "year", *(extra or []), F.inline(rows))


def volunteer_box_summary(features: DataFrame, trim_quantile: float = 0.999,
                          measures: list[str] | None = None) -> DataFrame:
    """Box statistics of hub-year volunteer totals by measure and year, values trimmed
    below each measure's ``trim_quantile`` (over all years)."""
    long = _long(features, measures or VOLUNTEER_MEASURES).filter(F.col("value").isNotNull())
    limits = exact_quantiles(long, ["measure"], "value", [trim_quantile]).select(
        F.col("measure").alias("_k_measure"), F.col("quantiles")[0].alias("_limit"))
    kept = (long.join(limits, long["measure"] == limits["_k_measure"], "inner")
                .filter(F.col("value") < F.col("_limit")).drop("_k_measure", "_limit"))
    return box_summary(kept, ["measure", "year"]).select("measure", "year", *BOX_COLUMNS)


def growth_leaders(with_growth: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Yearly series of hubs whose growth rate in a measure beats the measure's threshold."""
    thresholds = thresholds or GROWTH_THRESHOLDS
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"),
                              F.col(f"cagr_{m}").alias("cagr"), F.lit(t).alias("_threshold"))
                     for m, t in thresholds.items()])
    long = with_growth.select("hub_random_id", "year", F.inline(rows))
    return (long.filter(F.col("cagr") > F.col("_threshold"))
                .select("measure", "hub_random_id", "year", "value", "cagr"))


def top_volunteer_hubs_history(features: DataFrame, year: int = 2019, top: int = 5,
                               measures: tuple[str, ...] = ("annual_school_volunteer",
                                                            "annual_hub_volunteer")) -> DataFrame:
    """All years of the hubs ranking in the top ``top`` (ties kept) of ``year`` per measure."""
    long = _long(features, list(measures))
    in_year = long.filter((F.col("year") == year) & F.col("value").isNotNull())
    w = Window.partitionBy("measure").orderBy(F.col("value").desc())
    leaders = (in_year.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") <= top)
                      .select("measure", "hub_random_id").distinct())
    return long.join(leaders, ["measure", "hub_random_id"], "left_semi").select(
        "measure", "hub_random_id", "year", "value")


# ------------------------------------------------------------ time profiles

def _participant_profile(rows: DataFrame, keys: list[Column]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("child_participants").cast("bigint").alias("child_participants"),
        F.sum("adult_participants").cast("bigint").alias("adult_participants"),
        F.count(F.lit(1)).alias("n"),
    ).withColumn("avg_child_participants", safe_ratio("child_participants", "n")) \
     .withColumn("avg_adult_participants", safe_ratio("adult_participants", "n"))


def weekly_participant_profile(clean: DataFrame, year: int = 2019) -> DataFrame:
    """Participants by weekday and week of year: sums, activity count, averages per activity."""
    prof = _participant_profile(clean.filter(F.col("year") == year), [F.col("day"), F.col("week_of_year")])
    complete = prof.na.drop("any")
    order = F.array_position(F.array(*[F.lit(d) for d in cal.WEEKDAYS]), F.col("day"))
    return complete.orderBy(F.col("week_of_year").asc(), order.asc())


def weekly_heatmap(profile: DataFrame, who: str) -> DataFrame:
    """Heat-map cells with non-zero average ``who`` ('child' or 'adult') participants and a label."""
    avg = f"avg_{who}_participants"
    rounded = F.bround(F.col(avg), 0).cast("bigint")
    label = F.concat(F.lit("Day: "), F.col("day"),
                     F.lit("\nWeek of year: "), F.col("week_of_year").cast("string"),
                     F.lit(f"\nAverage {who} participants: "), rounded.cast("string"))
    return (profile.filter(F.col(avg) != 0)
                   .select("day", "week_of_year", avg, rounded.alias("rounded"), label.alias("label")))


def duration_profile(clean: DataFrame, year: int = 2019, min_n: int = 100) -> DataFrame:
    """Participants by activity duration (null duration a group) for durations with > min_n rows."""
    rows = clean.filter(F.col("year") == year)
    prof = _participant_profile(rows, [cal.duration_seconds("start_time", "end_time").alias("duration")])
    return (prof.filter(F.col("n") > min_n)
                .orderBy(F.col("avg_child_participants").desc(), F.col("avg_adult_participants").desc()))


def start_hour_profile(clean: DataFrame, year: int = 2019, min_n: int = 100) -> DataFrame:
    """Participants by starting hour for hours with > min_n rows."""
    rows = clean.filter((F.col("year") == year) & F.col("start_hour").isNotNull())
    prof = _participant_profile(rows, [F.col("start_hour")])
    return (prof.filter(F.col("n") > min_n)
                .orderBy(F.col("avg_child_participants").desc(), F.col("avg_adult_participants").desc()))


def monthly_activity_trend(clean: DataFrame) -> DataFrame:
    """Activities, distinct hubs and participants per programme category and month."""
    return clean.filter(F.col("activity_date").isNotNull()).groupBy(
        "programme_category_id", "year", "month").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_distinct("hub_random_id").alias("hubs"),
        F.sum(F.col("child_participants") + F.col("adult_participants")).cast("bigint").alias("participants"),
    )


def volunteer_totals(clean: DataFrame, year: int = 2019) -> DataFrame:
    """Total school, hub and external volunteers of a year, one row."""
    rows = clean.filter(F.col("year") == year)
    return rows.agg(*[F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(f"total_{name}_volunteer")
                      for c, name in [("school_volunteers", "school"), ("hub_volunteers", "hub"),
                                      ("external_volunteers", "external")]])
