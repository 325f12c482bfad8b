"""Table readers with declared schemas and the raw-export ingestion job."""

from hubsight.sources.tables import (
    ACTIVITY_RAW_SCHEMA,
    ACTIVITY_UPDATES_SCHEMA,
    AUDIT_COLUMNS,
    COUNT_COLUMNS,
    read_activity_csv,
    read_table,
    table_path,
    unfit_values,
)

__all__ = [
    "ACTIVITY_RAW_SCHEMA",
    "ACTIVITY_UPDATES_SCHEMA",
    "AUDIT_COLUMNS",
    "COUNT_COLUMNS",
    "read_activity_csv",
    "read_table",
    "table_path",
    "unfit_values",
]
