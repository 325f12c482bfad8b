"""Declared schemas and readers for the activity, change-feed and spatial tables.

Tables are read with a fixed schema (no inference), so a file with a drifted
column type fails at read instead of producing silently different results,
and Spark can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIVITY_RAW_SCHEMA = T.StructType([
    T.StructField("activity_id", T.LongType()),
    T.StructField("hub_random_id", T.LongType()),
    T.StructField("programme_id", T.LongType()),
    T.StructField("programme_name", T.StringType()),
    T.StructField("programme_category_id", T.LongType()),
    T.StructField("service_type_id", T.LongType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("short_name", T.StringType()),
    T.StructField("activity_date", T.StringType()),
    T.StructField("start_time", T.IntegerType()),
    T.StructField("end_time", T.IntegerType()),
    T.StructField("child_participants", T.IntegerType()),
    T.StructField("adult_participants", T.IntegerType()),
    T.StructField("dss_client_participants", T.IntegerType()),
    T.StructField("referral_participants", T.IntegerType()),
    T.StructField("school_volunteers", T.IntegerType()),
    T.StructField("hub_volunteers", T.IntegerType()),
    T.StructField("external_volunteers", T.IntegerType()),
    T.StructField("engaged_count", T.IntegerType()),
    T.StructField("last_modified_by", T.StringType()),
    T.StructField("last_modified_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

# The seven per-activity counts an edit can change.
COUNT_COLUMNS = [
    "child_participants", "adult_participants", "dss_client_participants",
    "referral_participants", "school_volunteers", "hub_volunteers", "external_volunteers",
]

AUDIT_COLUMNS = ["last_modified_by", "last_modified_at", "status", "is_active"]

_CSV_FIELDS = [f for f in ACTIVITY_RAW_SCHEMA if f.name not in AUDIT_COLUMNS]

ACTIVITY_UPDATES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("activity_id", T.LongType()),
    T.StructField("hub_random_id", T.LongType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("modified_by", T.StringType()),
] + [T.StructField(c, T.IntegerType()) for c in COUNT_COLUMNS])

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

LGA_AREAS_SCHEMA = T.StructType([
    T.StructField("lga_code", T.StringType()),
    T.StructField("lga_name", T.StringType()),
    T.StructField("state_code", T.StringType()),
    T.StructField("area_sqkm", T.DoubleType()),
    T.StructField("ring", T.ArrayType(POINT)),
    T.StructField("srid", T.IntegerType()),
])

HUB_LOCATIONS_SCHEMA = T.StructType([
    T.StructField("hub_random_id", T.LongType()),
    T.StructField("lga_code", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

TERM_DATES_SCHEMA = T.StructType([
    T.StructField("state_code", T.StringType()),
    T.StructField("school_year", T.IntegerType()),
    T.StructField("term", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

PLACES_OF_INTEREST_SCHEMA = T.StructType([
    T.StructField("poi_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("radius_of_interest", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

GEOCODED_ADDRESSES_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("geocoded_at", T.TimestampType()),
    T.StructField("confidence", T.DoubleType()),
])

SCHEMAS = {
    "activity_raw": ACTIVITY_RAW_SCHEMA,
    "activity_updates": ACTIVITY_UPDATES_SCHEMA,
    "lga_areas": LGA_AREAS_SCHEMA,
    "hub_locations": HUB_LOCATIONS_SCHEMA,
    "term_dates": TERM_DATES_SCHEMA,
    "places_of_interest": PLACES_OF_INTEREST_SCHEMA,
    "geocoded_addresses": GEOCODED_ADDRESSES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _csv_text(spark: SparkSession, path: str) -> DataFrame:
    """The activity columns of a CSV export as text, found by their names in the header; empty text is null.

    Quoted values may hold line breaks, so a file is read by one task; a large
    export should come as several files with the same header.
    """
    text = (spark.read.option("header", True).option("multiLine", True).option("lineSep", "\n").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return text.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) for f in _CSV_FIELDS])


def read_activity_csv(spark: SparkSession, path: str) -> DataFrame:
    """Activity rows of a CSV export with declared types, without the audit columns.

    Columns may stand in any order and among others.  A value that does not
    fit its column's type becomes null and its row stays; ``unfit_values``
    counts them.
    """
    return _csv_text(spark, path).select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in _CSV_FIELDS])


def unfit_values(spark: SparkSession, path: str) -> DataFrame:
    """``(column_name, n_unfit)``: how many values of each column of a CSV export do not fit its declared type."""
    counts = [F.struct(F.lit(f.name).alias("column_name"),
                       F.count_if(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()).alias("n_unfit"))
              for f in _CSV_FIELDS]
    return _csv_text(spark, path).agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
