"""Export ingest: every input row is either written or quarantined, and a rerun replaces the output."""

from __future__ import annotations

import tempfile

from hubsight.plans import jobs
from hubsight.session import new_work_path
from hubsight.sources import export, read_activity_csv, unfit_values
from hubsight.sources.versions import current_version


def test_rows_are_kept_or_quarantined_and_rerun_replaces(spark, small_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = jobs.ingest_activity_export(spark, small_dir, out).count()
    second = jobs.ingest_activity_export(spark, small_dir, out)
    quarantine = spark.read.parquet(f"{current_version(spark, out)}/quarantine")
    assert second.columns == export.ACTIVITY_COLUMNS
    assert second.count() == first
    assert first + quarantine.count() == jobs.raw_activity(spark, small_dir).count()
    assert quarantine.filter("reason is null").count() == 0


def test_dates_are_parsed_or_set_aside(spark):
    # Made-up rows: a valid date, one with spaces and dashes, an impossible day, and free text.
    rows = [(1, "3/7/2019"), (2, " 13-02-2020 "), (3, "31/2/2019"), (4, "next week"), (5, None)]
    raw = spark.createDataFrame(rows, "activity_id bigint, activity_date string")
    parsed = export.with_parsed_date(raw)
    kept = {r["activity_id"]: str(r["_date"]) for r in parsed.filter("_date is not null").collect()}
    assert kept == {1: "2019-07-03", 2: "2020-02-13"}
    reasons = {r["activity_id"]: r["reason"] for r in export.quarantined_activity(parsed).collect()}
    assert reasons == {3: "activity_date is not a calendar day", 4: "activity_date is not day/month/year",
                       5: "missing activity_date"}


def test_csv_columns_are_found_by_name(spark):
    # Made-up export: columns out of order, one that the load ignores, odd text and numbers that do not fit.
    names = [" two  blanks ", 'a "quoted", \\ name\\', "line\nbreak\r\nand\rmore", "Zoë 日本", "", None]
    numbers = ["930", "noon", "9.5", "", None, "99999999999"]
    others = [c for c in export.ACTIVITY_COLUMNS if c not in ("programme_name", "start_time", "activity_id", "year")]
    rows = spark.createDataFrame([(n, str(i), "x", t) for i, (n, t) in enumerate(zip(names, numbers))],
                                 "programme_name string, activity_id string, `programme_id.1` string, start_time string")
    path = new_work_path(spark, "export_csv")
    (rows.selectExpr("*", *[f"cast(null as string) {c}" for c in others]).write.option("header", True).option("quoteAll", True)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    found = {r["activity_id"]: (r["programme_name"], r["start_time"]) for r in read_activity_csv(spark, path).collect()}
    assert found == dict(enumerate(zip([n or None for n in names], [930, None, None, None, None, None])))
    assert {r["column_name"]: r["n_unfit"] for r in unfit_values(spark, path).filter("n_unfit > 0").collect()} == {"start_time": 3}
