"""Whole jobs: read the tables of a data folder and run one analysis.

Each function takes ``(spark, data_dir)`` and returns a DataFrame with the
published column names and types of that result.  They are thin: reading,
wiring operators together and the final projection; the work itself lives in
``hubsight.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hubsight.operators import changes, cleaning, features, quality, regression, reports, segments, spatial
from hubsight.session import file_system, new_work_path, stored
from hubsight.streaming import updates as streams
from hubsight.sources import export, versions
from hubsight.sources.tables import read_table, table_path


# ------------------------------------------------------------------ inputs

def raw_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_raw")


def _version(spark: SparkSession, data_dir: str, name: str, inputs: list[str], write, out_dir: str | None = None) -> str:
    """Folder of the current version of a table made from tables of the data folder; ``write`` makes it if they changed."""
    root = out_dir or versions.tables_dir(spark, name, data_dir)
    state = versions.input_state(spark, *[table_path(data_dir, t) for t in inputs])
    return versions.kept_version(spark, root, state, write)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table, written once for all jobs: sorted, and in one folder a year, so that jobs read only theirs."""
    def write(folder: str) -> None:
        clean = cleaning.clean_activity(raw_activity(spark, data_dir))
        versions.write_sorted(clean, folder, cleaning.clean_order(), split_by="year")

    folder = _version(spark, data_dir, "clean_activity", ["activity_raw"], write)
    return spark.read.schema(cleaning.CLEAN_SCHEMA).parquet(folder).select(*cleaning.CLEAN_COLUMNS)


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hub-year feature table, written once for all jobs."""
    return spark.read.parquet(_version(
        spark, data_dir, "hub_year_features", ["activity_raw"],
        lambda folder: features.hub_year_features(cleaned(spark, data_dir)).write.parquet(folder)))


def _trimmed_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_activity(spark, data_dir).select(
        "activity_id", "hub_random_id", *cleaning.PROGRAMME_KEY, "activity_date", "start_time",
        *cleaning.PARTICIPANT_COLUMNS, *cleaning.VOLUNTEER_COLUMNS)
    return stored(cleaning.with_calendar(cleaning.quantile_trim(raw)), "trimmed_activity")


# ---------------------------------------------------------------- cleaning

def parse_activity_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_activity_calendar(raw_activity(spark, data_dir))


def quantile_trim_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quantile_trim(raw_activity(spark, data_dir)).select(
        "activity_id", "hub_random_id", "programme_id", "child_participants", "adult_participants")


def approx_quantile_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.quantile_trim(raw_activity(spark, data_dir), approx_accuracy=10_000).select(
        "activity_id", "hub_random_id", "programme_id", "child_participants", "adult_participants")


def programme_volunteer_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.programme_volunteer_ratio(_trimmed_with_year(spark, data_dir))


def overall_volunteer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.overall_volunteer_shares(_trimmed_with_year(spark, data_dir))


def hub_volunteer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.hub_volunteer_shares(_trimmed_with_year(spark, data_dir))


def impute_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.impute_volunteers(_trimmed_with_year(spark, data_dir)).select(
        "activity_id", "hub_random_id", "year", "school_volunteers", "hub_volunteers",
        "external_volunteers", "imputed")


def clean_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sort_clean(cleaned(spark, data_dir))


# ---------------------------------------------------------------- features

def hub_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hub_status(cleaned(spark, data_dir))


def top_three_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.top_three_programmes(cleaned(spark, data_dir))


def hub_year_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features_table(spark, data_dir)


def hub_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hub_cagr(features_table(spark, data_dir))


def hub_features_with_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hub_features_with_growth(features_table(spark, data_dir)).select(
        "hub_random_id", "year", "annual_prtcpnt_all", *features.CAGR_COLUMNS)


def hub_feature_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hub_feature_long(features_table(spark, data_dir))


def hub_measure_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hub_measure_by_year(features_table(spark, data_dir))


def hub_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.hub_retention(features_table(spark, data_dir))


def programme_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.programme_growth(cleaned(spark, data_dir))


def top_ten_hubs_by_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.ranked_hubs(features_table(spark, data_dir), 2019, ascending=False).select(
        "hub_random_id", "annual_prtcpnt_all", "annual_activity_count", "annual_volunteer_all", "rank")


def bottom10_hubs_by_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.ranked_hubs(features_table(spark, data_dir), 2019, ascending=True).select(
        "hub_random_id", "annual_prtcpnt_all", "annual_activity_count", "rank")


def year_averages_row(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.year_averages_row(features_table(spark, data_dir))


# ----------------------------------------------------------------- reports

def volunteer_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volunteer_box_summary(features_table(spark, data_dir))


def growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.growth_leaders(features.hub_features_with_growth(features_table(spark, data_dir)))


def top_volunteer_hubs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_volunteer_hubs_history(features_table(spark, data_dir))


def weekly_participant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_participant_profile(cleaned(spark, data_dir))


def weekly_heatmap_child(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_heatmap(reports.weekly_participant_profile(cleaned(spark, data_dir)), "child")


def weekly_heatmap_adult(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_heatmap(reports.weekly_participant_profile(cleaned(spark, data_dir)), "adult")


def duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_profile(cleaned(spark, data_dir))


def start_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.start_hour_profile(cleaned(spark, data_dir))


def monthly_activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_activity_trend(cleaned(spark, data_dir))


def volunteer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volunteer_totals(cleaned(spark, data_dir))


# ----------------------------------------------------------------- quality

def dedupe_activity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_activity_rows(raw_activity(spark, data_dir)).select(
        "activity_id", "hub_random_id", "last_modified_at", "child_participants")


def programme_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.programme_catalog(raw_activity(spark, data_dir))


def activity_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.activity_quality_report(raw_activity(spark, data_dir))


def term_from_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.term_from_calendar(raw_activity(spark, data_dir), read_table(spark, data_dir, "term_dates"))


def approx_participant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_participant_quantiles(raw_activity(spark, data_dir))


def approx_distinct_hubs_per_programme(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_hubs_per_programme(raw_activity(spark, data_dir))


# ------------------------------------------------------------- change feed

def merged_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current activity rows (all raw columns) with the whole change feed applied."""
    target = quality.latest_activity_rows(raw_activity(spark, data_dir))
    return changes.merge_activity_updates(target, read_table(spark, data_dir, "activity_updates"))


FEED = ["activity_raw", "activity_updates"]


def _merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Folder of the current version of the merged table (``activity``) and the rejected changes (``rejects``)."""
    def write(folder: str) -> None:
        feed = changes.normalised_changes(read_table(spark, data_dir, "activity_updates"))
        changes.orphan_changes(feed, raw_activity(spark, data_dir)).write.parquet(f"{folder}/rejects")
        merged_activity(spark, data_dir).write.parquet(f"{folder}/activity")

    return _version(spark, data_dir, "merged_activity", FEED, write, out_dir)


def merge_activity_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Put the merged activity table and the rejected changes in place of the previous ones; read the table back.

    They are versions below ``out_dir`` (see ``sources.versions``).  A rerun on the same input changes nothing.
    """
    return spark.read.parquet(f"{_merge(spark, data_dir, out_dir)}/activity").select(*changes.MERGED_COLUMNS)


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.late_change_report(read_table(spark, data_dir, "activity_updates"))


def refresh_hub_year_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Put the feature table of the merged activities in place of the previous one, a version below ``out_dir``.

    Without new changes the table stays as it is.
    """
    def write(folder: str) -> None:
        merged = spark.read.parquet(f"{_merge(spark, data_dir)}/activity").drop("applied_change_id")
        clean = stored(cleaning.clean_activity(merged), "clean_activity")
        features.hub_year_features(clean).write.parquet(folder)

    return spark.read.parquet(_version(spark, data_dir, "refreshed_features", FEED, write, out_dir)).select(
        "hub_random_id", "year", "annual_prtcpnt_all", "annual_activity_count", "annual_volunteer_all")


def _change_files(data_dir: str) -> str:
    """Pattern for the change feed, whether it is one file or a folder of part files."""
    return table_path(data_dir, "activity_updates") + "*"


def stream_activity_updates_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change feed of a data folder into a winners sink, then apply it.

    A later run with the same ``out_dir`` takes up where the last one stopped and reads only new files.  Changes of
    unknown activities go, with a reason, to a table of rejects below ``out_dir``, each run in place of the last.
    """
    work = out_dir or new_work_path(spark, "activity_updates_stream")
    query = streams.stream_winning_changes(spark, _change_files(data_dir), f"{work}/sink", f"{work}/checkpoint")
    query.awaitTermination()
    raw = raw_activity(spark, data_dir)
    state = versions.input_state(spark, table_path(data_dir, "activity_raw"), f"{work}/sink")
    versions.kept_version(spark, f"{work}/rejects", state,
                          lambda folder: streams.stream_rejects(spark, raw, f"{work}/sink").write.parquet(folder))
    target = quality.latest_activity_rows(raw)
    return streams.current_activity_table(spark, target, f"{work}/sink").select(*changes.MERGED_COLUMNS)


def stream_hub_daily_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Changes per hub and day; a later run with the same ``out_dir`` counts only new files."""
    work = out_dir or new_work_path(spark, "hub_daily_changes_stream")
    query = streams.stream_hub_daily_changes(spark, _change_files(data_dir), f"{work}/sink", f"{work}/checkpoint")
    query.awaitTermination()
    return streams.hub_daily_changes_table(spark, f"{work}/sink")


# ----------------------------------------------------------------- spatial

def _areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lga_areas")


def _geocoded_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.geocode_places(read_table(spark, data_dir, "places_of_interest"),
                                  read_table(spark, data_dir, "geocoded_addresses"))


def geocode_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return _geocoded_places(spark, data_dir)


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.area_centroids(_areas(spark, data_dir))


def areas_in_metres(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.areas_in_metres(_areas(spark, data_dir))


def area_wkt(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.area_wkt(_areas(spark, data_dir))


def sample_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.sample_areas(_areas(spark, data_dir))


def centroids_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    places = spatial.located_places(_geocoded_places(spark, data_dir))
    return spatial.centroids_within_radius(places, spatial.area_centroids(_areas(spark, data_dir)))


def areas_intersecting_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    places = spatial.located_places(_geocoded_places(spark, data_dir))
    return spatial.areas_intersecting_radius(places, _areas(spark, data_dir))


def place_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    geocoded = stored(_geocoded_places(spark, data_dir), "geocoded_places")
    places = spatial.located_places(geocoded)
    areas = _areas(spark, data_dir)
    touching = spatial.areas_intersecting_radius(places, areas)
    inside = spatial.centroids_within_radius(places, spatial.area_centroids(areas))
    return spatial.place_area_summary(geocoded, touching, inside)


def nearest_active_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.nearest_active_hub(_geocoded_places(spark, data_dir), features.hub_status(cleaned(spark, data_dir)),
                                      read_table(spark, data_dir, "hub_locations"))


def hub_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.hub_area_check(read_table(spark, data_dir, "hub_locations"), _areas(spark, data_dir))


def area_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.area_participation(features_table(spark, data_dir), read_table(spark, data_dir, "hub_locations"),
                                       _areas(spark, data_dir))


# ---------------------------------------------------------------- segments

SEGMENT_YEAR = 2019


def _points(spark: SparkSession, hyf: DataFrame, year: int) -> DataFrame:
    """Complete scaled feature rows of a year, written once: every k-means pass reads them."""
    return stored(segments.complete_points(segments.scaled_hub_features(hyf, year)), "hub_points")


def _segments_of(spark: SparkSession, hyf: DataFrame, year: int) -> DataFrame:
    return stored(segments.hub_segments(_points(spark, hyf, year), year), "hub_segments")


def scaled_hub_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.scaled_hub_features(features_table(spark, data_dir), SEGMENT_YEAR)


def kmeans_wss_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.kmeans_wss_sweep(spark, _points(spark, features_table(spark, data_dir), SEGMENT_YEAR))


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.silhouette_sweep(spark, _points(spark, features_table(spark, data_dir), SEGMENT_YEAR))


def hub_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _segments_of(spark, features_table(spark, data_dir), SEGMENT_YEAR)


def hub_segment_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, features_table(spark, data_dir), SEGMENT_YEAR)
    return segments.hub_segment_fit(points, stored(segments.hub_segments(points, SEGMENT_YEAR), "hub_segments"))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    hyf = features_table(spark, data_dir)
    scaled = segments.scaled_hub_features(hyf, SEGMENT_YEAR)
    return segments.segment_profile(scaled, _segments_of(spark, hyf, SEGMENT_YEAR), SEGMENT_YEAR)


def _all_year_segments(spark: SparkSession, hyf: DataFrame, known: dict[int, DataFrame] | None = None) -> DataFrame:
    """Segments of all years; those of the years in ``known`` are not made again."""
    known = known or {}
    parts = [known[y] if y in known else _segments_of(spark, hyf, y) for y in segments.SEGMENT_YEARS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hub_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    hyf = features_table(spark, data_dir)
    return segments.hub_segment_history(hyf, _all_year_segments(spark, hyf))


def hub_segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.segment_stability(_all_year_segments(spark, features_table(spark, data_dir)))


def segment_programme_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned(spark, data_dir)
    hyf = stored(features.hub_year_features(clean), "hub_year_features")
    return segments.segment_programme_totals(features.top_three_programmes(clean),
                                             _segments_of(spark, hyf, SEGMENT_YEAR), SEGMENT_YEAR)


def programme_segment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaned(spark, data_dir)
    hyf = stored(features.hub_year_features(clean), "hub_year_features")
    return segments.programme_segment_table(clean, _segments_of(spark, hyf, SEGMENT_YEAR), SEGMENT_YEAR)


def hub_feature_projection_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    hyf = features_table(spark, data_dir)
    points = _points(spark, hyf, SEGMENT_YEAR)
    return segments.principal_projection(points, segments.hub_segments(points, SEGMENT_YEAR))


def segment_growth_box(spark: SparkSession, data_dir: str) -> DataFrame:
    hyf = features_table(spark, data_dir)
    history = segments.hub_segment_history(hyf, _segments_of(spark, hyf, SEGMENT_YEAR))
    return segments.segment_growth_box(features.hub_features_with_growth(hyf), history)


# -------------------------------------------------------------- regression

def regression_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression.regression_frame(cleaned(spark, data_dir))


def _fit(spark: SparkSession, data_dir: str, y: str):
    frame = stored(regression.regression_frame(cleaned(spark, data_dir)), "regression_frame")
    return regression.fit_ols(spark, frame, y)


def regression_coefficients(spark: SparkSession, data_dir: str, y: str = "child_participants") -> DataFrame:
    return _fit(spark, data_dir, y)[0]


def _drivers(spark: SparkSession, data_dir: str, y: str) -> DataFrame:
    coefficients, meta = _fit(spark, data_dir, y)
    return regression.rank_drivers(spark, coefficients, meta)


def drivers_child_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drivers(spark, data_dir, "child_participants")


def drivers_adult_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drivers(spark, data_dir, "adult_participants")


def drivers_school_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drivers(spark, data_dir, "school_volunteers")


def drivers_hub_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drivers(spark, data_dir, "hub_volunteers")


def drivers_external_volunteers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drivers(spark, data_dir, "external_volunteers")


# ------------------------------------------------------------------ ingest

def ingest_activity_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Put the valid export rows, by year, and the quarantine in place of the previous ones; read the table back.

    Both stand in one version below ``out_dir``, as ``activity`` and ``quarantine``.
    """
    folder = _version(spark, data_dir, "activity_export", ["activity_raw"], lambda folder: export.write_activity_export(
        raw_activity(spark, data_dir), f"{folder}/activity", f"{folder}/quarantine"), out_dir)
    table = spark.read.parquet(f"{folder}/activity")
    return table.withColumn("year", F.col("year").cast("int")).select(*export.ACTIVITY_COLUMNS)


# ------------------------------------------------------------------- batch

def _written(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its success marker exists)."""
    files, marker = file_system(spark, f"{path}/_SUCCESS")
    return files.exists(marker)


def batch_tables(spark: SparkSession, clean: DataFrame) -> dict:
    """Builders of the tables of the full analysis run, in run order, all from one cleaned table."""
    hyf = lambda: stored(features.hub_year_features(clean), "hub_year_features")
    cache: dict = {}

    def once(key, build):
        if key not in cache:
            cache[key] = build()
        return cache[key]

    def segments_2019():
        return once("seg2019", lambda: _segments_of(spark, once("hyf", hyf), SEGMENT_YEAR))

    def fit(y):
        frame = once("frame", lambda: stored(regression.regression_frame(clean), "regression_frame"))
        coefficients, meta = regression.fit_ols(spark, frame, y)
        return regression.rank_drivers(spark, coefficients, meta)

    return {
        "clean_activity": lambda: cleaning.sort_clean(clean),
        "hub_status": lambda: features.hub_status(clean),
        "top_three_programmes": lambda: features.top_three_programmes(clean),
        "hub_year_features": lambda: once("hyf", hyf),
        "hub_cagr": lambda: features.hub_cagr(once("hyf", hyf)),
        "hub_features_with_growth": lambda: features.hub_features_with_growth(once("hyf", hyf)).select(
            "hub_random_id", "year", "annual_prtcpnt_all", *features.CAGR_COLUMNS),
        "hub_segments": lambda: _all_year_segments(spark, once("hyf", hyf), {SEGMENT_YEAR: segments_2019()}),
        "segment_profile": lambda: segments.segment_profile(
            segments.scaled_hub_features(once("hyf", hyf), SEGMENT_YEAR), segments_2019(), SEGMENT_YEAR),
        "weekly_participant_profile": lambda: reports.weekly_participant_profile(clean),
        "duration_profile": lambda: reports.duration_profile(clean),
        "start_hour_profile": lambda: reports.start_hour_profile(clean),
        "volunteer_box_summary": lambda: reports.volunteer_box_summary(once("hyf", hyf)),
        "growth_leaders": lambda: reports.growth_leaders(features.hub_features_with_growth(once("hyf", hyf))),
        "drivers_school_volunteers": lambda: fit("school_volunteers"),
        "drivers_hub_volunteers": lambda: fit("hub_volunteers"),
        "drivers_external_volunteers": lambda: fit("external_volunteers"),
        "volunteer_totals": lambda: reports.volunteer_totals(clean),
    }


def hub_analysis_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean once, write every table of the full run below ``out_dir``, report their row counts.

    A table whose write finished (success marker present) is not rebuilt, so
    a rerun after a stop resumes at the first unwritten table; a table whose
    write failed part-way is overwritten whole.
    """
    state = versions.input_state(spark, table_path(data_dir, "activity_raw"))
    out = (out_dir or f"{versions.tables_dir(spark, 'hub_analysis', data_dir)}/{state}").rstrip("/")
    clean = cleaned(spark, data_dir)
    counts = []
    for name, build in batch_tables(spark, clean).items():
        path = f"{out}/{name}"
        if not _written(spark, path):
            build().write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")
