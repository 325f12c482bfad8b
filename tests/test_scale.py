"""Steps that must not hold, sort or shuffle more than they need; all rows are made up."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from hubsight.operators import cleaning, regression
from hubsight.plans import jobs
from hubsight.sources import ACTIVITY_RAW_SCHEMA, export


@pytest.fixture(scope="module")
def raw(spark):
    given = {"activity_id": F.col("id"), "hub_random_id": F.col("id") % 3, "programme_id": F.col("id") % 2, "programme_name": F.lit("Play"),
             "programme_category_id": F.lit(1), "activity_date": F.concat(F.lit("3/7/"), 2018 + F.col("id") % 2), "start_time": F.lit(36000),
             "end_time": F.lit(39600), "child_participants": F.col("id") % 10, "adult_participants": F.lit(2)}
    return spark.range(200).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ACTIVITY_RAW_SCHEMA])


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_imputation_reads_finished_statistics(raw):
    dated = cleaning.with_calendar(raw)
    assert "Aggregate" not in plan(cleaning.impute_volunteers(dated)) and cleaning.impute_volunteers(dated).count() == 200


def test_export_gathers_the_rows_of_a_year(raw, tmp_path):
    export.write_activity_export(raw.repartition(20), f"{tmp_path}/activity", f"{tmp_path}/quarantine")
    assert len(glob.glob(f"{tmp_path}/activity/year=2018/*.parquet")) == 1


def test_equal_activities_are_one_model_row(raw):
    frame = regression.regression_frame(cleaning.with_calendar(raw))
    rows = regression.model_rows(frame, "child_participants").collect()
    assert [(r["n"], r["y"], r["yy"]) for r in rows] == [(100, 500.0, 3300.0)]


def test_batch_segments_every_year_once(spark, raw, monkeypatch):
    made = []
    monkeypatch.setattr(jobs, "_segments_of", lambda spark, hyf, year: made.append(year) or spark.createDataFrame(
        [(1, year, 1)], "hub_random_id long, year int, cluster int"))
    tables = jobs.batch_tables(spark, cleaning.clean_activity(raw))
    assert tables["hub_segments"]().count() == 4 and tables["segment_profile"]() is not None
    assert sorted(made) == [2016, 2017, 2018, 2019]
