"""Reference SQL (DuckDB dialect) for the change-feed results."""

from hubsight.operators.cleaning_sql import CALENDAR_CTES, IMPUTE_CTES, trim_ctes

_COUNTS = ["child_participants", "adult_participants", "dss_client_participants", "referral_participants",
           "school_volunteers", "hub_volunteers", "external_volunteers"]

# Latest row per activity, changes once per change_id, winning change per
# activity and the merged table with every raw column: relation ``merged``.
MERGE_CTES = """
target AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY last_modified_at DESC NULLS LAST) AS rn
    FROM activity_raw) WHERE rn = 1
),
changes AS (
  SELECT * EXCLUDE (rn, change_type), lower(trim(change_type)) AS change_type FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM activity_updates) WHERE rn = 1
),
winner AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY modified_at DESC, change_id DESC) AS rn
    FROM changes) WHERE rn = 1
),
merged AS (
  SELECT t.activity_id, t.hub_random_id, t.programme_id, t.programme_name, t.programme_category_id,
    t.service_type_id, t.category_name, t.short_name, t.activity_date, t.start_time, t.end_time,
    """ + ",\n    ".join(
    f"CASE WHEN w.change_id IS NOT NULL THEN w.{c} ELSE t.{c} END AS {c}" for c in _COUNTS) + """,
    t.engaged_count,
    CASE WHEN w.change_id IS NOT NULL THEN w.modified_by ELSE t.last_modified_by END AS last_modified_by,
    CASE WHEN w.change_id IS NOT NULL THEN w.modified_at ELSE t.last_modified_at END AS last_modified_at,
    t.status, t.is_active, w.change_id AS applied_change_id
  FROM target t LEFT JOIN winner w ON t.activity_id = w.activity_id
  WHERE w.change_id IS NULL OR w.change_type <> 'delete'
)
"""

MERGE_ACTIVITY_UPDATES_SQL = "WITH " + MERGE_CTES + """
SELECT activity_id, hub_random_id, """ + ", ".join(_COUNTS) + """, last_modified_at, applied_change_id
FROM merged
"""

LATE_CHANGE_REPORT_SQL = """
WITH changes AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM activity_updates) WHERE rn = 1
)
SELECT hub_random_id, CAST(date_trunc('month', modified_at AT TIME ZONE 'UTC') AS DATE) AS month,
  count(*) AS changes,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(modified_at) > 86400000000) AS late,
  CAST(max(floor((epoch_us(received_at) - epoch_us(modified_at)) / 1000000)) AS BIGINT) AS max_delay_sec
FROM changes GROUP BY ALL
"""

REFRESH_HUB_YEAR_FEATURES_SQL = "WITH " + MERGE_CTES + "," + trim_ctes("merged") + "," + CALENDAR_CTES + "," \
    + IMPUTE_CTES + """,
totals AS (
  SELECT hub_random_id, year,
    CAST(CASE WHEN count(*) = count(child_participants) THEN sum(child_participants) END AS BIGINT) AS c,
    CAST(CASE WHEN count(*) = count(adult_participants) THEN sum(adult_participants) END AS BIGINT) AS a,
    CAST(coalesce(sum(dss_client_participants), 0) AS BIGINT) AS d,
    CAST(CASE WHEN count(*) = count(referral_participants) THEN sum(referral_participants) END AS BIGINT) AS r,
    count(*) AS annual_activity_count,
    (CASE WHEN count(*) = count(school_volunteers) THEN sum(school_volunteers) END)
    + (CASE WHEN count(*) = count(hub_volunteers) THEN sum(hub_volunteers) END)
    + (CASE WHEN count(*) = count(external_volunteers) THEN sum(external_volunteers) END) AS annual_volunteer_all
  FROM clean GROUP BY hub_random_id, year
)
SELECT hub_random_id, year,
  CAST(coalesce(c, 0) + coalesce(a, 0) + coalesce(d, 0) + coalesce(r, 0) AS BIGINT) AS annual_prtcpnt_all,
  annual_activity_count, CAST(annual_volunteer_all AS DOUBLE) AS annual_volunteer_all
FROM totals
"""

STREAM_HUB_DAILY_CHANGES_SQL = """
WITH changes AS (
  SELECT * EXCLUDE (rn, change_type), lower(trim(change_type)) AS change_type FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id) AS rn FROM activity_updates) WHERE rn = 1
)
SELECT hub_random_id, CAST(modified_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS changes,
  count(*) FILTER (WHERE change_type = 'upsert') AS upserts,
  count(*) FILTER (WHERE change_type = 'delete') AS deletes,
  count(DISTINCT activity_id) AS activities
FROM changes GROUP BY ALL
"""
