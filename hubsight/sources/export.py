"""Ingest of the raw activity export: valid rows by year, the rest quarantined.

A row is valid when its activity date parses as day/month/four-digit year
(separated by '/' or '-') to a real calendar day.  Valid rows lose the audit
columns and gain ``year``; the table is written partitioned by year so later
jobs that read one year prune the others.  Every other row goes, unchanged
and with a reason, to a quarantine table.  Both writes overwrite, so a rerun
replaces the previous output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubsight.functions import calendar as cal
from hubsight.sources.tables import AUDIT_COLUMNS

ACTIVITY_COLUMNS = [
    "activity_id", "hub_random_id", "programme_id", "programme_name", "programme_category_id",
    "service_type_id", "category_name", "short_name", "activity_date", "year", "start_time", "end_time",
    "child_participants", "adult_participants", "dss_client_participants", "referral_participants",
    "school_volunteers", "hub_volunteers", "external_volunteers", "engaged_count",
]


def with_parsed_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_date", cal.parse_day_month_year("activity_date"))


def valid_activity(parsed: DataFrame) -> DataFrame:
    """Rows with a calendar date: typed date, its year, audit columns dropped."""
    return (parsed.filter(F.col("_date").isNotNull())
                  .withColumn("activity_date", F.col("_date"))
                  .withColumn("year", F.year("_date"))
                  .drop("_date", *AUDIT_COLUMNS)
                  .select(*ACTIVITY_COLUMNS))


def quarantined_activity(parsed: DataFrame) -> DataFrame:
    """Rows without a calendar date, unchanged, with the reason they were set aside."""
    reason = (F.when(F.col("activity_date").isNull(), F.lit("missing activity_date"))
               .when(cal.strip_spaces("activity_date").rlike(cal.DAY_MONTH_YEAR_PATTERN),
                     F.lit("activity_date is not a calendar day"))
               .otherwise(F.lit("activity_date is not day/month/year")))
    return parsed.filter(F.col("_date").isNull()).drop("_date").withColumn("reason", reason)


def write_activity_export(raw: DataFrame, activity_path: str, quarantine_path: str) -> None:
    """Write the valid rows partitioned by year and the quarantine, replacing earlier output."""
    parsed = with_parsed_date(raw)
    # The writer sorts every task's rows by year; dealt by year in parts of bounded size, no task sorts all it read.
    valid_activity(parsed).hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(activity_path)
    quarantined_activity(parsed).write.mode("overwrite").parquet(quarantine_path)
