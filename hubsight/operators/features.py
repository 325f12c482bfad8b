"""Hub-level features built from the cleaned activity table.

``hub_year_features`` is the central table of the analyses: one row per hub
and year with yearly totals, monthly averages, the peer averages of the year
and the hub's status.  Peer averages are a ``groupBy(year)`` joined back on
the year (a handful of rows, broadcast by AQE at run time) instead of a window
over the whole year, which would put every hub of a year into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubsight.functions import calendar as cal
from hubsight.functions.na import add_skip, add_strict, mean_strict, safe_ratio, sum_skip, sum_strict

STATUS_CUTOFF = "2019-12-01"
GROWTH_BASE_YEAR = 2016
GROWTH_END_YEAR = 2019

# The eleven yearly measures that get a growth rate, in table order.
ANNUAL_MEASURES = [
    "annual_child_prtcpnt", "annual_adult_prtcpnt", "annual_dss_prtcpnt", "annual_referral_prtcpnt",
    "annual_program_count", "annual_activity_count",
    "annual_school_volunteer", "annual_hub_volunteer", "annual_external_volunteer",
    "annual_prtcpnt_all", "annual_volunteer_all",
]

# Peer average column -> the hub-year measure it averages over the year.
PEER_AVERAGES = {
    "avg_hub_annual_prtcpnt": "annual_prtcpnt_all",
    "avg_hub_annual_activity_count": "annual_activity_count",
    "avg_hub_annual_program_count": "annual_program_count",
    "avg_hub_prtcpnt_per_activity": "avg_prtcpnt_per_activity",
    "avg_hub_annual_volunteer": "annual_volunteer_all",
}

HUB_YEAR_FEATURE_COLUMNS = [
    "hub_random_id", "year",
    "annual_child_prtcpnt", "annual_adult_prtcpnt", "annual_dss_prtcpnt", "annual_referral_prtcpnt",
    "annual_program_count", "annual_activity_count",
    "annual_school_volunteer", "annual_hub_volunteer", "annual_external_volunteer",
    "annual_prtcpnt_all", "avg_mthly_prtcpnt_all", "avg_prtcpnt_per_activity", "avg_mthly_activity_all",
    "annual_volunteer_all", "avg_mthly_volunteer_all",
    *PEER_AVERAGES,
    "status_at_dec_19", "years_in_operation",
]

CAGR_COLUMNS = [f"cagr_{m}" for m in ANNUAL_MEASURES]


def hub_status(clean: DataFrame, cutoff: str = STATUS_CUTOFF) -> DataFrame:
    """Per hub: still active at ``cutoff`` (1/0) and years between first and last activity."""
    span = clean.groupBy("hub_random_id").agg(
        F.min("activity_date").alias("first"), F.max("activity_date").alias("last"))
    last = F.col("last")
    return span.select(
        "hub_random_id",
        F.when(last < F.to_date(F.lit(cutoff)), 0).when(last.isNotNull(), 1).cast("int").alias("status_at_dec_19"),
        cal.fractional_years("first", "last").alias("years_in_operation"),
    )


def top_three_programmes(clean: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most frequent programmes per hub and year (exactly ``top``; ties by name, id)."""
    counts = clean.groupBy("hub_random_id", "year", "programme_name", "programme_id").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("hub_random_id", "year").orderBy(
        F.col("n").desc(), F.col("programme_name").asc(), F.col("programme_id").asc())
    return (counts.withColumn("_rn", F.row_number().over(w))
                  .filter(F.col("_rn") <= top).drop("_rn"))


def _yearly_totals(clean: DataFrame) -> DataFrame:
    return clean.groupBy("hub_random_id", "year").agg(
        sum_strict("child_participants").cast("bigint").alias("annual_child_prtcpnt"),
        sum_strict("adult_participants").cast("bigint").alias("annual_adult_prtcpnt"),
        sum_skip("dss_client_participants").cast("bigint").alias("annual_dss_prtcpnt"),
        sum_strict("referral_participants").cast("bigint").alias("annual_referral_prtcpnt"),
        F.count_distinct("programme_id").cast("bigint").alias("annual_program_count"),
        F.count(F.lit(1)).alias("annual_activity_count"),
        sum_strict("school_volunteers").cast("double").alias("annual_school_volunteer"),
        sum_strict("hub_volunteers").cast("double").alias("annual_hub_volunteer"),
        sum_strict("external_volunteers").cast("double").alias("annual_external_volunteer"),
    )


def hub_year_features(clean: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """Hub-year feature table with monthly averages, peer averages and status."""
    if status is None:
        status = hub_status(clean)
    totals = _yearly_totals(clean)
    derived = (totals
               .withColumn("annual_prtcpnt_all",
                           add_skip("annual_child_prtcpnt", "annual_adult_prtcpnt",
                                    "annual_dss_prtcpnt", "annual_referral_prtcpnt").cast("bigint"))
               .withColumn("avg_mthly_prtcpnt_all", F.bround(F.col("annual_prtcpnt_all") / 12.0, 1))
               .withColumn("avg_prtcpnt_per_activity", safe_ratio("annual_prtcpnt_all", "annual_activity_count"))
               .withColumn("avg_mthly_activity_all", F.bround(F.col("annual_activity_count") / 12.0, 1))
               .withColumn("annual_volunteer_all",
                           add_strict("annual_school_volunteer", "annual_hub_volunteer",
                                      "annual_external_volunteer"))
               .withColumn("avg_mthly_volunteer_all", F.bround(F.col("annual_volunteer_all") / 12.0, 1)))
    peers = derived.groupBy(F.col("year").alias("_peer_year")).agg(
        *[mean_strict(src).alias(name) for name, src in PEER_AVERAGES.items()])
    with_peers = derived.join(peers, derived["year"].eqNullSafe(peers["_peer_year"]), "left").drop("_peer_year")
    return with_peers.join(status, "hub_random_id", "left").select(*HUB_YEAR_FEATURE_COLUMNS)


def _value_in_year(measure: str, year: int) -> Column:
    return F.max(F.when(F.col("year") == F.lit(year), F.col(measure).cast("double")))


def hub_cagr(features: DataFrame, base_year: int = GROWTH_BASE_YEAR, end_year: int = GROWTH_END_YEAR,
             measures: list[str] | None = None) -> DataFrame:
    """Compound yearly growth from ``base_year`` to ``end_year`` of each measure, one row per hub.

    Computed with one conditional aggregation per hub (no reshaping): null
    when a year or value is missing or the base value is 0.
    """
    measures = measures or ANNUAL_MEASURES
    years = end_year - base_year
    agg = features.groupBy("hub_random_id").agg(
        *[_value_in_year(m, end_year).alias(f"_e_{m}") for m in measures],
        *[_value_in_year(m, base_year).alias(f"_b_{m}") for m in measures],
    )
    return agg.select(
        "hub_random_id",
        *[(F.pow(F.try_divide(F.col(f"_e_{m}"), F.col(f"_b_{m}")), F.lit(1.0 / years)) - 1).alias(f"cagr_{m}")
          for m in measures],
    )


def hub_features_with_growth(features: DataFrame, growth: DataFrame | None = None) -> DataFrame:
    """Hub-year features with the hub's growth rates repeated on each of its years."""
    if growth is None:
        growth = hub_cagr(features)
    return features.join(growth, "hub_random_id", "left")


def hub_feature_long(features: DataFrame) -> DataFrame:
    """One row per hub, year and feature name with the value as double."""
    value_cols = [c for c in features.columns if c not in ("hub_random_id", "year")]
    wide = features.select("hub_random_id", "year", *[F.col(c).cast("double").alias(c) for c in value_cols])
    return wide.unpivot(["hub_random_id", "year"], value_cols, "variable", "value")


def hub_measure_by_year(features: DataFrame, years: tuple[int, ...] = (2016, 2017, 2018, 2019),
                        measures: list[str] | None = None) -> DataFrame:
    """For each hub and measure, one column per year holding the measure's value."""
    measures = measures or ANNUAL_MEASURES
    agg = features.groupBy("hub_random_id").agg(
        *[_value_in_year(m, y).alias(f"{m}__{y}") for m in measures for y in years])
    rows = F.array(*[F.struct(F.lit(m).alias("variable"),
                              *[F.col(f"{m}__{y}").alias(f"y{y}") for y in years]) for m in measures])
    return agg.select("hub_random_id", F.inline(rows))


def ranked_hubs(features: DataFrame, year: int, ascending: bool, n: int = 10) -> DataFrame:
    """First ``n`` hubs of a year by total participants (ties by hub id), with rank 1..n.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task
    keeps its own n best rows, so no full sort happens.
    """
    total = F.col("annual_prtcpnt_all")
    order = [total.asc_nulls_last() if ascending else total.desc_nulls_last(), F.col("hub_random_id").asc()]
    top = features.filter(F.col("year") == year).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def year_averages_row(features: DataFrame, year: int = 2019) -> DataFrame:
    """Peer averages of one year and the mean years in operation of its active hubs."""
    in_year = features.filter(F.col("year") == year)
    return in_year.agg(
        *[F.max(c).alias(c) for c in PEER_AVERAGES],
        F.avg(F.when(F.col("status_at_dec_19") == 1, F.col("years_in_operation"))).alias("mean_years_active_hubs"),
    )


def hub_retention(features: DataFrame) -> DataFrame:
    """For each opening year and each later year with data: hubs that opened, and those that still ran."""
    rows = features.filter("year is not null").select("hub_random_id", F.col("year").cast("int").alias("year"))
    opening = rows.groupBy("hub_random_id").agg(F.min("year").alias("opening_year"))
    opened = opening.groupBy("opening_year").agg(F.count(F.lit(1)).alias("opened"))
    active = (rows.distinct().join(opening, "hub_random_id")
              .groupBy("opening_year", "year").agg(F.count(F.lit(1)).alias("active")))
    # Both sides hold one row per year.
    cells = opened.join(rows.select("year").distinct(), F.col("year") >= F.col("opening_year"))
    cells = cells.join(active, ["opening_year", "year"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return cells.select("opening_year", "year", "opened", "active", (F.col("active") / F.col("opened")).alias("share"))


def programme_growth(clean: DataFrame, first: int = 2016, last: int = 2019) -> DataFrame:
    """Compound yearly growth of each programme's participants from its first to its last active year, ranked.

    Equal growth, compared after rounding to 9 decimals, shares a rank.
    """
    people = sum((F.coalesce(F.col(f"{k}_participants"), F.lit(0)) for k in ("child", "adult", "dss_client", "referral")), F.lit(0))
    yearly = (clean.filter(F.col("year").between(first, last)).groupBy("programme_id", F.col("year").cast("int").alias("year"))
              .agg(F.max("programme_name").alias("programme_name"), F.sum(people).cast("bigint").alias("people")))
    ends = yearly.groupBy("programme_id").agg(
        F.max("programme_name").alias("programme_name"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("people", "year").alias("first_participants"), F.max_by("people", "year").alias("last_participants"))
    years = F.col("last_year") - F.col("first_year")
    grown = F.when((years > 0) & (F.col("first_participants") > 0) & (F.col("last_participants") >= 0),
                   F.pow(F.col("last_participants") / F.col("first_participants"), 1 / years) - 1)
    ends = ends.withColumn("cagr", grown).withColumn("_rounded", F.round("cagr", 9))
    # The catalogue of programmes is small; ranks are taken over its distinct growth rates.
    rates = ends.filter("cagr is not null").groupBy("_rounded").agg(F.count(F.lit(1)).alias("n"))
    above = F.sum("n").over(Window.orderBy(F.desc("_rounded")).rowsBetween(Window.unboundedPreceding, -1))
    ranks = rates.select("_rounded", (F.coalesce(above, F.lit(0)) + 1).alias("growth_rank"))
    return ends.join(ranks, "_rounded", "left").select(
        "programme_id", "programme_name", "first_year", "last_year", "first_participants", "last_participants",
        "cagr", "growth_rank")


def area_participation(features: DataFrame, locations: DataFrame, areas: DataFrame) -> DataFrame:
    """Hubs, activities, participants and volunteers per area and year; a null area holds hubs of no area."""
    named = areas.select("lga_code", "lga_name")
    place = locations.join(named, "lga_code").select("hub_random_id", "lga_code")
    rows = features.filter("year is not null").withColumn("year", F.col("year").cast("int"))
    sums = (rows.join(place, "hub_random_id", "left").groupBy("lga_code", "year").agg(
        F.countDistinct("hub_random_id").alias("hubs"), F.sum("annual_activity_count").alias("activities"),
        F.sum("annual_prtcpnt_all").alias("participants"), F.sum("annual_volunteer_all").alias("volunteers")))
    nowhere = areas.sparkSession.createDataFrame([(None, None)], "lga_code string, lga_name string")
    years = [r["year"] for r in rows.select("year").distinct().collect()]
    cells = named.union(nowhere).select(F.col("lga_code").alias("_code"), "lga_name", F.explode(
        F.array(*map(F.lit, years)).cast("array<int>")).alias("_year"))
    found = cells.join(sums, (F.col("_year") == F.col("year")) & F.col("_code").eqNullSafe(F.col("lga_code")), "left")
    zero = lambda c, t: F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
    return found.select(F.col("_code").alias("lga_code"), "lga_name", F.col("_year").alias("year"), zero("hubs", "bigint"),
                        zero("activities", "bigint"), zero("participants", "bigint"), zero("volunteers", "double"))
