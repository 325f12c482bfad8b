"""Reference SQL (DuckDB dialect) for the cleaning results.

Each constant states, in plain SQL over the raw tables registered as views
under their own names, what the matching operator returns.  The tests run
these in DuckDB and compare the rows with the Spark result.
"""



def trim_ctes(source: str) -> str:
    """Quantile trim of the rows of relation ``source``: relation ``trimmed``."""
    return f"""
q AS (
  SELECT quantile_cont(child_participants, 0.9) AS qc, quantile_cont(adult_participants, 0.9) AS qa
  FROM {source}
),
trimmed AS (
  SELECT r.* FROM {source} r, q
  WHERE r.child_participants < q.qc OR r.adult_participants < q.qa
)
"""


TRIM_CTES = trim_ctes("activity_raw")

# Date parsing and calendar fields of relation ``trimmed``: relation ``cal``.
CALENDAR_CTES = r"""
stripped AS (
  SELECT t.*, regexp_replace(t.activity_date, '^\s+|\s+$', '', 'g') AS date_text FROM trimmed t
),
dated AS (
  SELECT s.* EXCLUDE (activity_date, date_text),
    CASE WHEN regexp_matches(date_text, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$') THEN
      CAST(try_strptime(
        regexp_extract(date_text, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 3) || '-' ||
        lpad(regexp_extract(date_text, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 2), 2, '0') || '-' ||
        lpad(regexp_extract(date_text, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4})$', 1), 2, '0'),
        '%Y-%m-%d') AS DATE)
    END AS activity_date
  FROM stripped s
),
cal AS (
  SELECT d.*,
    strftime(activity_date, '%a') AS day,
    CAST(month(activity_date) AS INTEGER) AS month,
    CAST(year(activity_date) AS INTEGER) AS year,
    CAST((dayofyear(activity_date) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
    CAST(floor(start_time / 3600) AS INTEGER) AS start_hour
  FROM dated d
)
"""

# Base-year statistics and imputation over ``cal``: relations ``ratio``,
# ``overall``, ``shares``, ``imputed`` and the 20-column ``clean``.
IMPUTE_CTES = r"""
ratio AS (
  SELECT programme_id, programme_name, programme_category_id,
    coalesce(
      sum(coalesce(child_participants, 0) + coalesce(adult_participants, 0)
          + coalesce(dss_client_participants, 0) + coalesce(referral_participants, 0))::DOUBLE
      / nullif(sum(coalesce(school_volunteers, 0) + coalesce(hub_volunteers, 0)
                   + coalesce(external_volunteers, 0)), 0),
      0) AS p_v_ratio
  FROM cal WHERE year = 2019
  GROUP BY programme_id, programme_name, programme_category_id
),
overall AS (
  SELECT
    CAST(coalesce(sum(coalesce(school_volunteers, 0) + coalesce(hub_volunteers, 0)
                      + coalesce(external_volunteers, 0)), 0) AS BIGINT) AS total_volunteers,
    (CASE WHEN count(*) = count(school_volunteers) THEN sum(school_volunteers) END)::DOUBLE
      / nullif(sum(coalesce(school_volunteers, 0) + coalesce(hub_volunteers, 0) + coalesce(external_volunteers, 0)), 0)
      AS prop_school,
    (CASE WHEN count(*) = count(external_volunteers) THEN sum(external_volunteers) END)::DOUBLE
      / nullif(sum(coalesce(school_volunteers, 0) + coalesce(hub_volunteers, 0) + coalesce(external_volunteers, 0)), 0)
      AS prop_external,
    (CASE WHEN count(*) = count(hub_volunteers) THEN sum(hub_volunteers) END)::DOUBLE
      / nullif(sum(coalesce(school_volunteers, 0) + coalesce(hub_volunteers, 0) + coalesce(external_volunteers, 0)), 0)
      AS prop_hub
  FROM cal WHERE year = 2019
),
hub_base AS (
  SELECT hub_random_id,
    (CASE WHEN count(*) = count(school_volunteers) THEN sum(school_volunteers) END)::DOUBLE
      / nullif(sum(coalesce(school_volunteers, 0) + coalesce(hub_volunteers, 0) + coalesce(external_volunteers, 0)), 0)
      AS prop_school,
    (CASE WHEN count(*) = count(external_volunteers) THEN sum(external_volunteers) END)::DOUBLE
      / nullif(sum(coalesce(school_volunteers, 0) + coalesce(hub_volunteers, 0) + coalesce(external_volunteers, 0)), 0)
      AS prop_external,
    (CASE WHEN count(*) = count(hub_volunteers) THEN sum(hub_volunteers) END)::DOUBLE
      / nullif(sum(coalesce(school_volunteers, 0) + coalesce(hub_volunteers, 0) + coalesce(external_volunteers, 0)), 0)
      AS prop_hub
  FROM cal WHERE year = 2019
  GROUP BY hub_random_id
),
hubs AS (SELECT DISTINCT hub_random_id FROM cal),
shares AS (
  SELECT h.hub_random_id,
    CASE WHEN b.hub_random_id IS NOT NULL THEN coalesce(b.prop_school, 0) ELSE o.prop_school END AS prop_school,
    CASE WHEN b.hub_random_id IS NOT NULL THEN coalesce(b.prop_external, 0) ELSE o.prop_external END AS prop_external,
    CASE WHEN b.hub_random_id IS NOT NULL THEN coalesce(b.prop_hub, 0) ELSE o.prop_hub END AS prop_hub
  FROM hubs h LEFT JOIN hub_base b ON h.hub_random_id = b.hub_random_id CROSS JOIN overall o
),
raw_imputed AS (
  SELECT c.*,
    CASE WHEN c.year < 2019 THEN
      (c.child_participants + c.adult_participants + c.dss_client_participants + c.referral_participants)
        / nullif(r.p_v_ratio, 0) * s.prop_school
      WHEN c.year >= 2019 THEN c.school_volunteers END AS v_school,
    CASE WHEN c.year < 2019 THEN
      (c.child_participants + c.adult_participants + c.dss_client_participants + c.referral_participants)
        / nullif(r.p_v_ratio, 0) * s.prop_hub
      WHEN c.year >= 2019 THEN c.school_volunteers END AS v_hub,
    CASE WHEN c.year < 2019 THEN
      (c.child_participants + c.adult_participants + c.dss_client_participants + c.referral_participants)
        / nullif(r.p_v_ratio, 0) * s.prop_external
      WHEN c.year >= 2019 THEN c.school_volunteers END AS v_external,
    CASE WHEN c.year < 2019 THEN 1 WHEN c.year >= 2019 THEN 0 END AS imputed
  FROM cal c
  LEFT JOIN ratio r ON c.programme_id = r.programme_id AND c.programme_name = r.programme_name
                   AND c.programme_category_id = r.programme_category_id
  LEFT JOIN shares s ON c.hub_random_id = s.hub_random_id
),
imputed AS (
  SELECT i.* EXCLUDE (school_volunteers, hub_volunteers, external_volunteers, v_school, v_hub, v_external),
    CASE WHEN v_school IS NULL OR isnan(v_school::DOUBLE) OR isinf(v_school::DOUBLE) THEN 0.0
         ELSE round_even(v_school::DOUBLE, 0) END AS school_volunteers,
    CASE WHEN v_hub IS NULL OR isnan(v_hub::DOUBLE) OR isinf(v_hub::DOUBLE) THEN 0.0
         ELSE round_even(v_hub::DOUBLE, 0) END AS hub_volunteers,
    CASE WHEN v_external IS NULL OR isnan(v_external::DOUBLE) OR isinf(v_external::DOUBLE) THEN 0.0
         ELSE round_even(v_external::DOUBLE, 0) END AS external_volunteers
  FROM raw_imputed i
),
clean AS (
  SELECT hub_random_id, programme_id, programme_name, programme_category_id, activity_date, start_time, end_time,
    school_volunteers, hub_volunteers, external_volunteers, child_participants, adult_participants,
    dss_client_participants, referral_participants, engaged_count, day, month, year, week_of_year, start_hour
  FROM imputed
)
"""

CLEANING_CTES = TRIM_CTES + "," + CALENDAR_CTES + "," + IMPUTE_CTES

PARSE_ACTIVITY_CALENDAR_SQL = "WITH trimmed AS (SELECT * FROM activity_raw)," + CALENDAR_CTES + r"""
SELECT activity_id, activity_date, year, month, day, week_of_year,
  CAST(CASE WHEN week_of_year <= 16 THEN 1 WHEN week_of_year <= 28 THEN 2 WHEN week_of_year <= 40 THEN 3
            WHEN week_of_year IS NOT NULL THEN 4 END AS INTEGER) AS term,
  start_hour,
  CAST(end_time - start_time AS INTEGER) AS duration_sec,
  CASE WHEN start_time IS NULL OR start_time = 0 OR end_time = 0 THEN 'Not a session' ELSE 'Session' END
    AS session_flag
FROM cal
"""

QUANTILE_TRIM_ACTIVITY_SQL = "WITH " + CLEANING_CTES + """
SELECT activity_id, hub_random_id, programme_id, child_participants, adult_participants FROM trimmed
"""

PROGRAMME_VOLUNTEER_RATIO_SQL = "WITH " + CLEANING_CTES + """
SELECT programme_id, programme_name, programme_category_id, p_v_ratio FROM ratio
"""

OVERALL_VOLUNTEER_SHARES_SQL = "WITH " + CLEANING_CTES + """
SELECT total_volunteers, prop_school, prop_external, prop_hub FROM overall
"""

HUB_VOLUNTEER_SHARES_SQL = "WITH " + CLEANING_CTES + """
SELECT hub_random_id, prop_school, prop_external, prop_hub FROM shares
"""

IMPUTE_VOLUNTEERS_SQL = "WITH " + CLEANING_CTES + """
SELECT activity_id, hub_random_id, year, school_volunteers, hub_volunteers, external_volunteers,
  CAST(imputed AS INTEGER) AS imputed
FROM imputed
"""

CLEAN_ACTIVITY_SQL = "WITH " + CLEANING_CTES + """
SELECT * FROM clean
ORDER BY activity_date NULLS LAST, start_time NULLS LAST, end_time NULLS LAST, programme_id NULLS LAST,
  hub_random_id NULLS LAST
"""
