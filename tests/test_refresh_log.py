"""Refresh-log reports.  The log rows in the first test are made up for it."""

from datetime import datetime

from pyspark.sql import functions as F

from tidemark.plans.person_exports import REFRESH_LOG_SCHEMA
from tidemark.plans.refresh_queries import change_volume_forecast, latest_status, load_report


def log_rows(spark):
    def run(i, at, group, step, obj, status="SUCCESS", rows=10):
        return (i, at, group, step, obj, "USPROD", status, rows if status == "SUCCESS" else None, at, None)

    day = datetime(2026, 3, 8)
    return spark.createDataFrame(
        [
            run(1, datetime(2026, 3, 8, 0, 0), 30, 1, "extract"),
            run(2, datetime(2026, 3, 7, 23, 59, 59), 30, 1, "extract"),
            run(3, datetime(2026, 3, 8, 8, 0), 31, 1, "other"),
            run(4, datetime(2026, 3, 8, 8, 0), 30, 2, "capture"),
            run(5, datetime(2026, 3, 8, 8, 0), 30, 1, "extract", "FAILED"),
            run(6, datetime(2026, 3, 8, 9, 0), 30, 1, "extract"),
            run(6, datetime(2026, 3, 8, 9, 0), 30, 1, "extract"),
            run(7, datetime(2026, 3, 9, 8, 0), 30, 1, "extract", "RUNNING"),
        ],
        REFRESH_LOG_SCHEMA,
    ), day


def test_load_report_leaves_out_midnight_earlier_days_and_other_groups(spark):
    log, day = log_rows(spark)
    got = [r.refresh_run_id for r in load_report(log, 30, day).collect()]
    assert got == [5, 4, 6, 6, 7]


def test_latest_status_counts_each_failed_run_once(spark):
    log, _ = log_rows(spark)
    status = {(r.refresh_group, r.object_name): r for r in latest_status(log).collect()}
    extract = status[(30, "extract")]
    assert (extract.refresh_run_id, extract.status, extract.rows_processed, extract.failed_runs) == (7, "RUNNING", None, 1)


def test_forecast_has_one_row_per_successful_run(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = change_volume_forecast(spark, folder)
    log = spark.read.parquet(f"{folder}/refresh_history.parquet").dropDuplicates(["refresh_run_id"])
    ok = log.filter((F.col("status") == "SUCCESS") & F.col("finished_at").isNotNull())
    assert out.count() == ok.count()
    assert out.filter(F.col("expected_rows").isNull()).count() == 0
