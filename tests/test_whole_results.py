"""Rows that must not get lost: late, unnamed or keyless ones.  All rows are made up for the tests."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import hash_text
from tidemark.operators.validate import ExportRules, quarantine
from tidemark.sources.exports import land_exports
from tidemark.plans.person_exports import REFRESH_LOG_SCHEMA
from tidemark.plans.refresh_queries import change_volume_forecast
from tidemark.sources.store import new_run_folder
from tidemark.streaming.jobs import streaming_refresh_status


def run(i, day, status="SUCCESS", source="USPROD", rows=10):
    at = datetime(2026, 3, day, 8)
    return (i, at, 30, 1, "extract", source, status, rows if status == "SUCCESS" else None, at, None)


def test_a_failed_run_six_days_late_counts(spark, tmp_path):
    root = new_run_folder(spark, "late-status")

    def deliver(name, row):
        pq.write_table(spark.createDataFrame([row], REFRESH_LOG_SCHEMA).toArrow(), tmp_path / f"refresh_history_{name}.parquet")
        return streaming_refresh_status(spark, str(tmp_path), out=root).first()

    assert deliver("first", run(2, 8)).failed_runs == 0
    row = deliver("late", run(1, 2, "FAILED"))
    assert (row.failed_runs, row.refresh_run_id, row.status) == (1, 2, "SUCCESS")


def test_runs_without_a_source_name_are_forecast(spark):
    folder = new_run_folder(spark, "unnamed-log")
    rows = [run(i, i, source=None, rows=500 if i == 9 else 10 + i % 2) for i in range(1, 10)]
    spark.createDataFrame(rows, REFRESH_LOG_SCHEMA).write.parquet(f"{folder}/refresh_history.parquet")
    got = change_volume_forecast(spark, folder).collect()
    assert len(got) == 9 and [r.refresh_run_id for r in got if r.volume_outlier] == [9]


def test_rows_without_a_key_get_a_verdict(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, 5, "b")], "snapshot_at int, job_id int, name string")
    rules = ExportRules(export="snapshot_at", key="job_id", required=(), max_length={})
    assert sorted(r.repeats for r in quarantine(rows, rules).collect()) == [1, 2]


def test_two_exports_of_one_day_landed_separately(spark):
    out = new_run_folder(spark, "two-exports")
    for hour in (1, 2, 2):
        rows = spark.createDataFrame([(hour,)], "job_id int").withColumn("snapshot_at", F.lit(datetime(2026, 3, 2, hour)).cast("timestamp_ntz"))
        land_exports(rows.withColumn("export_date", F.to_date("snapshot_at")), out)
    assert sorted(r.job_id for r in spark.read.parquet(out).collect()) == [1, 2]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_hash_text_ignores_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.sql("select timestamp_ntz'2026-03-08 02:30:00.25' as at, date'2026-12-01' as day")
        assert row.select(hash_text(row, ["at", "day"])).first()[0] == "2026-Mar-08-02:30:00^2026-Dec-01-00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
