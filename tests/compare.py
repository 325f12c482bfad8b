"""Row-set comparison of a Spark result with a DuckDB result of reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = ["activity_raw", "activity_updates", "lga_areas", "term_dates",
                  "places_of_interest", "geocoded_addresses"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def normalise_rows(rows, digits=6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, con, sql, digits=6, ordered=False):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    cols = con.execute(sql).description
    want_cols = [c[0] for c in cols]
    assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        g = [tuple(_norm(v, digits) for v in r) for r in got]
        w = [tuple(_norm(v, digits) for v in r) for r in want]
    else:
        g = normalise_rows(got, digits)
        w = normalise_rows(want, digits)
    for i, (a, b) in enumerate(zip(g, w)):
        assert a == b, f"row {i}: spark={a} sql={b}"
