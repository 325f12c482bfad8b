"""Reference SQL (DuckDB dialect) for the report tables, over the raw tables."""

from hubsight.operators.features_sql import FEATURE_CTES

_GROWTH_THRESHOLDS = [
    ("annual_adult_prtcpnt", 0.15), ("annual_child_prtcpnt", 0.2), ("annual_dss_prtcpnt", 0.045),
    ("annual_referral_prtcpnt", 0.19), ("annual_prtcpnt_all", 0.185), ("annual_school_volunteer", 0.16),
    ("annual_hub_volunteer", 0.2), ("annual_external_volunteer", 0.15),
]


def _box(source: str, keys: str) -> str:
    """Box statistics of ``value`` in relation ``source`` grouped by ``keys``."""
    return f"""
box_q AS (
  SELECT {keys}, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3
  FROM {source} GROUP BY {keys}
),
box_j AS (
  SELECT s.value, q.* FROM {source} s JOIN box_q q ON {" AND ".join(
        f"s.{k} IS NOT DISTINCT FROM q.{k}" for k in keys.split(", "))}
)
SELECT {keys}, n, q1, median, q3,
  min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS lower_whisker,
  max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS upper_whisker,
  CAST(count(CASE WHEN value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) THEN 1 END) AS BIGINT)
    AS outliers
FROM box_j GROUP BY {keys}, n, q1, median, q3
"""


VOLUNTEER_BOX_SUMMARY_SQL = "WITH " + FEATURE_CTES + """,
vlong AS (
  SELECT * FROM (
    SELECT year, annual_school_volunteer, annual_hub_volunteer, annual_external_volunteer, annual_volunteer_all
    FROM features
  ) UNPIVOT (value FOR measure IN (annual_school_volunteer, annual_hub_volunteer, annual_external_volunteer,
                                   annual_volunteer_all))
),
limits AS (SELECT measure, quantile_cont(value, 0.999) AS lim FROM vlong GROUP BY measure),
kept AS (SELECT v.measure, v.year, v.value FROM vlong v JOIN limits l USING (measure) WHERE v.value < l.lim),
""" + _box("kept", "measure, year")

GROWTH_LEADERS_SQL = "WITH " + FEATURE_CTES + ",\nwg AS (SELECT f.*, g.* EXCLUDE (hub_random_id) FROM features f " \
    "LEFT JOIN growth g USING (hub_random_id))\n" + "\nUNION ALL\n".join(
        f"SELECT '{m}' AS measure, hub_random_id, year, {m}::DOUBLE AS value, cagr_{m} AS cagr "
        f"FROM wg WHERE cagr_{m} > {t}" for m, t in _GROWTH_THRESHOLDS)

TOP_VOLUNTEER_HUBS_HISTORY_SQL = "WITH " + FEATURE_CTES + """,
tl AS (
  SELECT hub_random_id, year, measure, value FROM (
    SELECT hub_random_id, year, annual_school_volunteer::DOUBLE AS annual_school_volunteer,
      annual_hub_volunteer::DOUBLE AS annual_hub_volunteer FROM features
  ) UNPIVOT INCLUDE NULLS (value FOR measure IN (annual_school_volunteer, annual_hub_volunteer))
),
leaders AS (
  SELECT DISTINCT measure, hub_random_id FROM (
    SELECT measure, hub_random_id, rank() OVER (PARTITION BY measure ORDER BY value DESC) AS r
    FROM tl WHERE year = 2019 AND value IS NOT NULL
  ) WHERE r <= 5
)
SELECT t.measure, t.hub_random_id, t.year, t.value FROM tl t
JOIN leaders l ON t.measure = l.measure AND t.hub_random_id = l.hub_random_id
"""

_WEEKLY = """,
weekly AS (
  SELECT day, week_of_year, CAST(sum(child_participants) AS BIGINT) AS child_participants,
    CAST(sum(adult_participants) AS BIGINT) AS adult_participants, count(*) AS n,
    sum(child_participants)::DOUBLE / count(*) AS avg_child_participants,
    sum(adult_participants)::DOUBLE / count(*) AS avg_adult_participants
  FROM clean WHERE year = 2019 GROUP BY day, week_of_year
),
weekly_complete AS (
  SELECT * FROM weekly WHERE day IS NOT NULL AND week_of_year IS NOT NULL AND child_participants IS NOT NULL
    AND adult_participants IS NOT NULL
)
"""

WEEKLY_PARTICIPANT_PROFILE_SQL = "WITH " + FEATURE_CTES + _WEEKLY + """
SELECT * FROM weekly_complete
ORDER BY week_of_year, list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], day)
"""


def _heatmap(who: str) -> str:
    return "WITH " + FEATURE_CTES + _WEEKLY + f"""
SELECT day, week_of_year, avg_{who}_participants,
  CAST(round_even(avg_{who}_participants, 0) AS BIGINT) AS rounded,
  'Day: ' || day || chr(10) || 'Week of year: ' || week_of_year || chr(10)
    || 'Average {who} participants: ' || CAST(round_even(avg_{who}_participants, 0) AS BIGINT) AS label
FROM weekly_complete WHERE avg_{who}_participants != 0
"""


WEEKLY_HEATMAP_CHILD_SQL = _heatmap("child")
WEEKLY_HEATMAP_ADULT_SQL = _heatmap("adult")


def _profile(key_expr: str, key: str, extra_where: str) -> str:
    return "WITH " + FEATURE_CTES + f"""
SELECT {key_expr} AS {key}, CAST(sum(child_participants) AS BIGINT) AS child_participants,
  CAST(sum(adult_participants) AS BIGINT) AS adult_participants, count(*) AS n,
  sum(child_participants)::DOUBLE / count(*) AS avg_child_participants,
  sum(adult_participants)::DOUBLE / count(*) AS avg_adult_participants
FROM clean WHERE year = 2019 {extra_where}
GROUP BY {key_expr} HAVING count(*) > 100
ORDER BY avg_child_participants DESC, avg_adult_participants DESC
"""


DURATION_PROFILE_SQL = _profile("CAST(end_time - start_time AS INTEGER)", "duration", "")
START_HOUR_PROFILE_SQL = _profile("start_hour", "start_hour", "AND start_hour IS NOT NULL")

MONTHLY_ACTIVITY_TREND_SQL = "WITH " + FEATURE_CTES + """
SELECT programme_category_id, year, month, count(*) AS activities, count(DISTINCT hub_random_id) AS hubs,
  CAST(sum(child_participants + adult_participants) AS BIGINT) AS participants
FROM clean WHERE activity_date IS NOT NULL GROUP BY programme_category_id, year, month
"""

VOLUNTEER_TOTALS_SQL = "WITH " + FEATURE_CTES + """
SELECT coalesce(sum(school_volunteers), 0)::DOUBLE AS total_school_volunteer,
  coalesce(sum(hub_volunteers), 0)::DOUBLE AS total_hub_volunteer,
  coalesce(sum(external_volunteers), 0)::DOUBLE AS total_external_volunteer
FROM clean WHERE year = 2019
"""
