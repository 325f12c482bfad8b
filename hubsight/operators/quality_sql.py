"""Reference SQL (DuckDB dialect) for de-duplication, quality counts, catalog and term lookup."""

from hubsight.operators.cleaning_sql import CALENDAR_CTES

DEDUPE_ACTIVITY_ROWS_SQL = """
SELECT activity_id, hub_random_id, last_modified_at, child_participants FROM (
  SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY last_modified_at DESC NULLS LAST) AS rn
  FROM activity_raw
) WHERE rn = 1
"""

PROGRAMME_CATALOG_SQL = """
SELECT DISTINCT programme_id, programme_name, programme_category_id, service_type_id, category_name, short_name
FROM activity_raw
"""

ACTIVITY_QUALITY_REPORT_SQL = "WITH trimmed AS (SELECT * FROM activity_raw)," + CALENDAR_CTES + r""",
counts AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE activity_date IS NULL) AS bad_date,
    count(*) FILTER (WHERE start_time IS NULL) AS null_time,
    count(*) FILTER (WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time <> 0
                     AND end_time < start_time) AS end_before_start,
    count(*) FILTER (WHERE start_time IS NULL OR start_time = 0 OR end_time = 0) AS not_a_session,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_raw)) AS repeated_row,
    count(*) - count(DISTINCT activity_id) AS repeated_activity_id,
    count(*) FILTER (WHERE year >= 2019 AND (school_volunteers IS NULL OR hub_volunteers IS NULL
                     OR external_volunteers IS NULL)) AS missing_volunteers_2019_on,
    count(*) FILTER (WHERE programme_name <> regexp_replace(programme_name, '^\s+|\s+$', '', 'g')
                     OR contains(programme_name, chr(160))
                     OR NOT regexp_matches(programme_name, '[a-z]')) AS untidy_programme_name
  FROM cal
)
SELECT "check", CAST(rows AS BIGINT) AS rows, rows::DOUBLE / total AS share FROM counts
UNPIVOT (rows FOR "check" IN (bad_date, null_time, end_before_start, not_a_session, repeated_row,
                              repeated_activity_id, missing_volunteers_2019_on, untidy_programme_name))
"""

TERM_FROM_CALENDAR_SQL = "WITH trimmed AS (SELECT * FROM activity_raw)," + CALENDAR_CTES + """,
terms AS (SELECT DISTINCT school_year, term, start_date, end_date FROM term_dates WHERE state_code = '2')
SELECT c.activity_id, c.activity_date,
  CAST(CASE WHEN c.week_of_year <= 16 THEN 1 WHEN c.week_of_year <= 28 THEN 2 WHEN c.week_of_year <= 40 THEN 3
            WHEN c.week_of_year IS NOT NULL THEN 4 END AS INTEGER) AS term_by_week,
  t.term AS term_by_date, t.school_year
FROM cal c LEFT JOIN terms t ON c.activity_date BETWEEN t.start_date AND t.end_date
"""
