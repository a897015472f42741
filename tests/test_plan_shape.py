"""Physical plans: built-in expressions only, pruned scans, pushed filters."""

from datetime import datetime

from tidemark.operators.changes import detect_changes
from tidemark.operators.temporal import as_of, flag_current
from tidemark.operators.validate import JOB_RULES, quarantine
from tidemark.plans import job_queries, person_queries
from tidemark.plans.job_deliveries import job_delta_export_load
from tidemark.plans.job_exports import JobExports, JobLoader
from tidemark.sources.store import new_run_folder
from tidemark.sources.tables import read_job_snapshot


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_hot_path(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for df in [
        job_queries.job_current_versions(spark, folder),
        job_queries.job_changes_per_load(spark, folder),
        person_queries.person_current_versions(spark, folder),
    ]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_change_join_reads_only_the_two_hashes_of_history_and_does_not_move_them(spark, data_root):
    ex = JobExports.from_folder(spark, f"{data_root}/sf0.001")
    loader = JobLoader(spark, new_run_folder(spark, "test"), ex)
    loader.replay(ex.times[:2])
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with loader.history.in_buckets(loader.history.visible_loads()) as stored:
            text = plan(detect_changes(ex.extract(ex.times[2]), stored, ex.spec))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    history_side = text[text.index("LeftAnti") :].split("\n   +- ")[-1]
    assert "ReadSchema: struct<key_hash:string,attr_hash:string>" in history_side
    assert "Bucketed: true" in history_side and "Exchange" not in history_side


def test_point_in_time_filter_reaches_the_scan(spark, data_root):
    ex = JobExports.from_folder(spark, f"{data_root}/sf0.001")
    loader = JobLoader(spark, new_run_folder(spark, "test"), ex)
    loader.replay(ex.times[:2])
    text = plan(as_of(loader.history.read(), datetime(2030, 1, 1)))
    assert "PushedFilters: [IsNotNull(load_date), LessThanOrEqual(load_date" in text


def test_current_flag_uses_an_aggregate_not_a_window_over_rows(spark, data_root):
    ex = JobExports.from_folder(spark, f"{data_root}/sf0.001")
    text = plan(flag_current(ex.history()))
    assert "HashAggregate" in text


def test_verdicts_group_the_export_once(spark, data_root):
    verdicts = quarantine(read_job_snapshot(spark, f"{data_root}/sf0.001"), JOB_RULES)
    verdicts.collect()
    ran = plan(verdicts).split("== Initial Plan ==")[0]
    assert ran.count("Scan parquet") == 1 and "ReusedExchange" in ran


def test_loads_of_exports_and_deliveries_read_only_their_own_folder(spark, data_root, monkeypatch):
    scans, extract = [], JobLoader.validated_extract

    def noted(loader, t):
        scans.append(plan(loader.exports.rows_of(t)))
        return extract(loader, t)

    monkeypatch.setattr(JobLoader, "validated_extract", noted)
    job_delta_export_load(spark, f"{data_root}/sf0.001")
    assert scans and all("PartitionFilters: [isnotnull(export_date" in text for text in scans)
