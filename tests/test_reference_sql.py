"""Each job against reference SQL run by DuckDB over the same Parquet tables.

The sample folder is compared for every job; the folder of awkward rows
(nulls, repeated rows and keys), when present beside it, for the cleaning
and feature chain.
"""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duck_connection
from hubsight.operators import changes_sql, cleaning_sql, features_sql, quality_sql, reports_sql
from hubsight.plans import jobs

CASES = {
    "parse_activity_calendar": (jobs.parse_activity_calendar, cleaning_sql.PARSE_ACTIVITY_CALENDAR_SQL),
    "quantile_trim_activity": (jobs.quantile_trim_activity, cleaning_sql.QUANTILE_TRIM_ACTIVITY_SQL),
    "programme_volunteer_ratio": (jobs.programme_volunteer_ratio, cleaning_sql.PROGRAMME_VOLUNTEER_RATIO_SQL),
    "overall_volunteer_shares": (jobs.overall_volunteer_shares, cleaning_sql.OVERALL_VOLUNTEER_SHARES_SQL),
    "hub_volunteer_shares": (jobs.hub_volunteer_shares, cleaning_sql.HUB_VOLUNTEER_SHARES_SQL),
    "impute_volunteers": (jobs.impute_volunteers, cleaning_sql.IMPUTE_VOLUNTEERS_SQL),
    "clean_activity": (jobs.clean_activity, cleaning_sql.CLEAN_ACTIVITY_SQL),
    "hub_status": (jobs.hub_status, features_sql.HUB_STATUS_SQL),
    "top_three_programmes": (jobs.top_three_programmes, features_sql.TOP_THREE_PROGRAMMES_SQL),
    "hub_year_features": (jobs.hub_year_features, features_sql.HUB_YEAR_FEATURES_SQL),
    "hub_cagr": (jobs.hub_cagr, features_sql.HUB_CAGR_SQL),
    "hub_features_with_growth": (jobs.hub_features_with_growth, features_sql.HUB_FEATURES_WITH_GROWTH_SQL),
    "hub_feature_long": (jobs.hub_feature_long, features_sql.HUB_FEATURE_LONG_SQL),
    "hub_measure_by_year": (jobs.hub_measure_by_year, features_sql.HUB_MEASURE_BY_YEAR_SQL),
    "top_ten_hubs_by_participants": (jobs.top_ten_hubs_by_participants,
                                     features_sql.TOP_TEN_HUBS_BY_PARTICIPANTS_SQL),
    "bottom10_hubs_by_participants": (jobs.bottom10_hubs_by_participants,
                                      features_sql.BOTTOM10_HUBS_BY_PARTICIPANTS_SQL),
    "year_averages_row": (jobs.year_averages_row, features_sql.YEAR_AVERAGES_ROW_SQL),
    "volunteer_box_summary": (jobs.volunteer_box_summary, reports_sql.VOLUNTEER_BOX_SUMMARY_SQL),
    "growth_leaders": (jobs.growth_leaders, reports_sql.GROWTH_LEADERS_SQL),
    "top_volunteer_hubs_history": (jobs.top_volunteer_hubs_history, reports_sql.TOP_VOLUNTEER_HUBS_HISTORY_SQL),
    "weekly_participant_profile": (jobs.weekly_participant_profile, reports_sql.WEEKLY_PARTICIPANT_PROFILE_SQL),
    "weekly_heatmap_child": (jobs.weekly_heatmap_child, reports_sql.WEEKLY_HEATMAP_CHILD_SQL),
    "weekly_heatmap_adult": (jobs.weekly_heatmap_adult, reports_sql.WEEKLY_HEATMAP_ADULT_SQL),
    "duration_profile": (jobs.duration_profile, reports_sql.DURATION_PROFILE_SQL),
    "start_hour_profile": (jobs.start_hour_profile, reports_sql.START_HOUR_PROFILE_SQL),
    "monthly_activity_trend": (jobs.monthly_activity_trend, reports_sql.MONTHLY_ACTIVITY_TREND_SQL),
    "volunteer_totals": (jobs.volunteer_totals, reports_sql.VOLUNTEER_TOTALS_SQL),
    "dedupe_activity_rows": (jobs.dedupe_activity_rows, quality_sql.DEDUPE_ACTIVITY_ROWS_SQL),
    "programme_catalog": (jobs.programme_catalog, quality_sql.PROGRAMME_CATALOG_SQL),
    "activity_quality_report": (jobs.activity_quality_report, quality_sql.ACTIVITY_QUALITY_REPORT_SQL),
    "term_from_calendar": (jobs.term_from_calendar, quality_sql.TERM_FROM_CALENDAR_SQL),
    "merge_activity_updates": (jobs.merge_activity_updates, changes_sql.MERGE_ACTIVITY_UPDATES_SQL),
    "late_change_report": (jobs.late_change_report, changes_sql.LATE_CHANGE_REPORT_SQL),
    "refresh_hub_year_features": (jobs.refresh_hub_year_features, changes_sql.REFRESH_HUB_YEAR_FEATURES_SQL),
    "stream_hub_daily_changes": (jobs.stream_hub_daily_changes, changes_sql.STREAM_HUB_DAILY_CHANGES_SQL),
}

ODD_CASES = ["clean_activity", "hub_year_features", "hub_features_with_growth", "merge_activity_updates",
             "activity_quality_report"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), duck_connection(small_dir), sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_awkward_rows_match_reference_sql(spark, data_root, name):
    odd = f"{data_root}/odd"
    if not os.path.exists(f"{odd}/activity_raw.parquet"):
        pytest.skip("no folder of awkward rows beside the samples")
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck_connection(odd), sql)
