"""Reference SQL (DuckDB dialect) for the hub feature results, over the raw tables."""

from hubsight.operators.cleaning_sql import CLEANING_CTES

_FEATURE_VALUES = [
    "annual_child_prtcpnt", "annual_adult_prtcpnt", "annual_dss_prtcpnt", "annual_referral_prtcpnt",
    "annual_program_count", "annual_activity_count",
    "annual_school_volunteer", "annual_hub_volunteer", "annual_external_volunteer",
    "annual_prtcpnt_all", "avg_mthly_prtcpnt_all", "avg_prtcpnt_per_activity", "avg_mthly_activity_all",
    "annual_volunteer_all", "avg_mthly_volunteer_all",
    "avg_hub_annual_prtcpnt", "avg_hub_annual_activity_count", "avg_hub_annual_program_count",
    "avg_hub_prtcpnt_per_activity", "avg_hub_annual_volunteer",
    "status_at_dec_19", "years_in_operation",
]

_MEASURES = [
    "annual_child_prtcpnt", "annual_adult_prtcpnt", "annual_dss_prtcpnt", "annual_referral_prtcpnt",
    "annual_program_count", "annual_activity_count",
    "annual_school_volunteer", "annual_hub_volunteer", "annual_external_volunteer",
    "annual_prtcpnt_all", "annual_volunteer_all",
]


def _strict_sum(c: str) -> str:
    return f"CASE WHEN count(*) = count({c}) THEN sum({c}) END"


def _strict_peer_mean(c: str) -> str:
    return (f"CASE WHEN count(*) OVER (PARTITION BY year) = count({c}) OVER (PARTITION BY year) "
            f"THEN avg({c}) OVER (PARTITION BY year) END")


# Hub status and the hub-year feature table over ``clean``: relations
# ``status`` and ``features``.
FEATURE_CTES = CLEANING_CTES + f""",
span AS (
  SELECT hub_random_id, min(activity_date) AS f, max(activity_date) AS l FROM clean GROUP BY hub_random_id
),
span_k0 AS (SELECT *, date_diff('year', f, l) AS k0 FROM span),
span_k AS (SELECT *, CASE WHEN f + to_years(CAST(k0 AS INTEGER)) > l THEN k0 - 1 ELSE k0 END AS k FROM span_k0),
status AS (
  SELECT hub_random_id,
    CAST(CASE WHEN l < DATE '2019-12-01' THEN 0 WHEN l IS NOT NULL THEN 1 END AS INTEGER) AS status_at_dec_19,
    round_even(k + date_diff('day', CAST(f + to_years(CAST(k AS INTEGER)) AS DATE), l)::DOUBLE
      / date_diff('day', CAST(f + to_years(CAST(k AS INTEGER)) AS DATE),
                  CAST(f + to_years(CAST(k + 1 AS INTEGER)) AS DATE)), 1) AS years_in_operation
  FROM span_k
),
totals AS (
  SELECT hub_random_id, year,
    CAST({_strict_sum('child_participants')} AS BIGINT) AS annual_child_prtcpnt,
    CAST({_strict_sum('adult_participants')} AS BIGINT) AS annual_adult_prtcpnt,
    CAST(coalesce(sum(dss_client_participants), 0) AS BIGINT) AS annual_dss_prtcpnt,
    CAST({_strict_sum('referral_participants')} AS BIGINT) AS annual_referral_prtcpnt,
    CAST(count(DISTINCT programme_id) AS BIGINT) AS annual_program_count,
    CAST(count(*) AS BIGINT) AS annual_activity_count,
    CAST({_strict_sum('school_volunteers')} AS DOUBLE) AS annual_school_volunteer,
    CAST({_strict_sum('hub_volunteers')} AS DOUBLE) AS annual_hub_volunteer,
    CAST({_strict_sum('external_volunteers')} AS DOUBLE) AS annual_external_volunteer
  FROM clean GROUP BY hub_random_id, year
),
derived AS (
  SELECT *,
    CAST(coalesce(annual_child_prtcpnt, 0) + coalesce(annual_adult_prtcpnt, 0) + coalesce(annual_dss_prtcpnt, 0)
         + coalesce(annual_referral_prtcpnt, 0) AS BIGINT) AS annual_prtcpnt_all,
    annual_school_volunteer + annual_hub_volunteer + annual_external_volunteer AS annual_volunteer_all
  FROM totals
),
derived2 AS (
  SELECT *,
    round_even(annual_prtcpnt_all / 12.0, 1) AS avg_mthly_prtcpnt_all,
    annual_prtcpnt_all::DOUBLE / annual_activity_count AS avg_prtcpnt_per_activity,
    round_even(annual_activity_count / 12.0, 1) AS avg_mthly_activity_all,
    round_even(annual_volunteer_all / 12.0, 1) AS avg_mthly_volunteer_all
  FROM derived
),
peers AS (
  SELECT *,
    {_strict_peer_mean('annual_prtcpnt_all')} AS avg_hub_annual_prtcpnt,
    {_strict_peer_mean('annual_activity_count')} AS avg_hub_annual_activity_count,
    {_strict_peer_mean('annual_program_count')} AS avg_hub_annual_program_count,
    {_strict_peer_mean('avg_prtcpnt_per_activity')} AS avg_hub_prtcpnt_per_activity,
    {_strict_peer_mean('annual_volunteer_all')} AS avg_hub_annual_volunteer
  FROM derived2
),
features AS (
  SELECT p.hub_random_id, p.year,
    annual_child_prtcpnt, annual_adult_prtcpnt, annual_dss_prtcpnt, annual_referral_prtcpnt,
    annual_program_count, annual_activity_count,
    annual_school_volunteer, annual_hub_volunteer, annual_external_volunteer,
    annual_prtcpnt_all, avg_mthly_prtcpnt_all, avg_prtcpnt_per_activity, avg_mthly_activity_all,
    annual_volunteer_all, avg_mthly_volunteer_all,
    avg_hub_annual_prtcpnt, avg_hub_annual_activity_count, avg_hub_annual_program_count,
    avg_hub_prtcpnt_per_activity, avg_hub_annual_volunteer,
    s.status_at_dec_19, s.years_in_operation
  FROM peers p LEFT JOIN status s ON p.hub_random_id = s.hub_random_id
),
growth AS (
  SELECT hub_random_id,
    {", ".join(
        f"pow(max(CASE WHEN year = 2019 THEN {m}::DOUBLE END) / "
        f"nullif(max(CASE WHEN year = 2016 THEN {m}::DOUBLE END), 0), 1.0 / 3) - 1 AS cagr_{m}"
        for m in _MEASURES)}
  FROM features GROUP BY hub_random_id
)
"""

HUB_STATUS_SQL = "WITH " + FEATURE_CTES + "SELECT * FROM status"

TOP_THREE_PROGRAMMES_SQL = "WITH " + FEATURE_CTES + """,
counts AS (
  SELECT hub_random_id, year, programme_name, programme_id, count(*) AS n
  FROM clean GROUP BY hub_random_id, year, programme_name, programme_id
)
SELECT hub_random_id, year, programme_name, programme_id, n FROM (
  SELECT *, row_number() OVER (PARTITION BY hub_random_id, year ORDER BY n DESC, programme_name, programme_id) AS rn
  FROM counts
) WHERE rn <= 3
"""

HUB_YEAR_FEATURES_SQL = "WITH " + FEATURE_CTES + "SELECT * FROM features"

HUB_CAGR_SQL = "WITH " + FEATURE_CTES + "SELECT * FROM growth"

HUB_FEATURES_WITH_GROWTH_SQL = "WITH " + FEATURE_CTES + f"""
SELECT f.hub_random_id, f.year, f.annual_prtcpnt_all, {", ".join(f"g.cagr_{m}" for m in _MEASURES)}
FROM features f LEFT JOIN growth g ON f.hub_random_id = g.hub_random_id
"""

HUB_FEATURE_LONG_SQL = "WITH " + FEATURE_CTES + """,
wide AS (SELECT hub_random_id, year, COLUMNS(* EXCLUDE (hub_random_id, year))::DOUBLE FROM features),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR variable IN (""" + ", ".join(_FEATURE_VALUES) + """)))
SELECT hub_random_id, year, variable, value FROM long
"""

HUB_MEASURE_BY_YEAR_SQL = "WITH " + FEATURE_CTES + """,
wide AS (SELECT hub_random_id, year, """ + ", ".join(f"{m}::DOUBLE AS {m}" for m in _MEASURES) + """ FROM features),
long AS (SELECT * FROM wide UNPIVOT INCLUDE NULLS (value FOR variable IN (""" + ", ".join(_MEASURES) + """)))
SELECT hub_random_id, variable,
  max(CASE WHEN year = 2016 THEN value END) AS y2016,
  max(CASE WHEN year = 2017 THEN value END) AS y2017,
  max(CASE WHEN year = 2018 THEN value END) AS y2018,
  max(CASE WHEN year = 2019 THEN value END) AS y2019
FROM long GROUP BY hub_random_id, variable
"""

TOP_TEN_HUBS_BY_PARTICIPANTS_SQL = "WITH " + FEATURE_CTES + """
SELECT hub_random_id, annual_prtcpnt_all, annual_activity_count, annual_volunteer_all,
  CAST(row_number() OVER (ORDER BY annual_prtcpnt_all DESC NULLS LAST, hub_random_id) AS INTEGER) AS rank
FROM features WHERE year = 2019
ORDER BY annual_prtcpnt_all DESC NULLS LAST, hub_random_id LIMIT 10
"""

BOTTOM10_HUBS_BY_PARTICIPANTS_SQL = "WITH " + FEATURE_CTES + """
SELECT hub_random_id, annual_prtcpnt_all, annual_activity_count,
  CAST(row_number() OVER (ORDER BY annual_prtcpnt_all ASC NULLS LAST, hub_random_id) AS INTEGER) AS rank
FROM features WHERE year = 2019
ORDER BY annual_prtcpnt_all ASC NULLS LAST, hub_random_id LIMIT 10
"""

YEAR_AVERAGES_ROW_SQL = "WITH " + FEATURE_CTES + """
SELECT max(avg_hub_annual_prtcpnt) AS avg_hub_annual_prtcpnt,
  max(avg_hub_annual_activity_count) AS avg_hub_annual_activity_count,
  max(avg_hub_annual_program_count) AS avg_hub_annual_program_count,
  max(avg_hub_prtcpnt_per_activity) AS avg_hub_prtcpnt_per_activity,
  max(avg_hub_annual_volunteer) AS avg_hub_annual_volunteer,
  avg(CASE WHEN status_at_dec_19 = 1 THEN years_in_operation END) AS mean_years_active_hubs
FROM features WHERE year = 2019
"""
