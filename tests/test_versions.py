"""The clean table is written once, sorted and by year, and made anew when its input changes."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hubsight.operators import cleaning
from hubsight.plans import jobs
from hubsight.session import new_work_path
from hubsight.sources import ACTIVITY_RAW_SCHEMA, read_table, table_path, versions


def test_clean_table_is_shared_until_the_input_changes(spark, small_dir):
    data_dir = new_work_path(spark, "changing")
    raw = read_table(spark, small_dir, "activity_raw").repartition(3)
    raw.write.parquet(table_path(data_dir, "activity_raw"))
    first, again = jobs.cleaned(spark, data_dir), jobs.cleaned(spark, data_dir)
    assert first.inputFiles() == again.inputFiles() and first.columns == cleaning.CLEAN_COLUMNS
    rows = first.count()
    raw.filter("child_participants < 3").write.mode("append").parquet(table_path(data_dir, "activity_raw"))
    changed = jobs.cleaned(spark, data_dir)
    assert not set(changed.inputFiles()) & set(first.inputFiles()) and changed.count() > rows
    assert first.count() == rows, "jobs that still read the old version are not disturbed"


def test_clean_table_is_sorted_and_split_by_year(spark, small_dir):
    clean = jobs.cleaned(spark, small_dir)
    year = clean.filter("year = 2019")
    assert "PartitionFilters: [isnotnull(year" in year._jdf.queryExecution().toString()
    for file in clean.inputFiles():
        rows = pq.read_table(file.removeprefix("file://"), partitioning=None, columns=cleaning.CLEAN_SORT).to_pylist()
        keys = [[(r[c] is None, r[c] or 0) if c != "activity_date" else (r[c] is None, str(r[c])) for c in cleaning.CLEAN_SORT]
                for r in rows]
        assert keys == sorted(keys)


def test_large_table_is_sorted_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(versions, "SORTED_ROWS", 100, raising=False)
    path = new_work_path(spark, "sorted")
    versions.write_sorted(spark.range(1000).select((-F.col("id")).alias("n")), path, [F.asc("n")])
    parts = [pq.read_table(file)["n"].to_pylist() for file in sorted(glob.glob(f"{path}/*.parquet"))]
    assert len(parts) >= 10 and max(map(len, parts)) <= 200 and sum(parts, []) == list(range(-999, 1))


def test_empty_input(spark):
    data_dir = new_work_path(spark, "no_rows")
    raw = spark.createDataFrame([], ACTIVITY_RAW_SCHEMA)
    raw.write.parquet(table_path(data_dir, "activity_raw"))
    assert jobs.cleaned(spark, data_dir).count() == 0


def test_failed_write_leaves_the_old_version(spark):
    root = new_work_path(spark, "table")
    first = versions.kept_version(spark, root, "a", lambda path: spark.range(3).write.parquet(path))

    def fail(path: str) -> None:
        spark.range(5).write.parquet(path)
        raise OSError("no space left")

    with pytest.raises(OSError):
        versions.kept_version(spark, root, "b", fail)
    assert versions.current_version(spark, root) == first and versions.current_version(spark, root, "b") is None
    second = versions.kept_version(spark, root, "b", lambda path: spark.range(5).write.parquet(path))
    assert versions.current_version(spark, root) == second and versions.current_version(spark, root, "a") == first
    assert spark.read.parquet(second).count() == 5 and len(glob.glob(os.path.join(root, "_versions", "0*"))) == 2
