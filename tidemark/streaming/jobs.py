"""Streaming jobs over the job exports, the person exports and the refresh log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.operators.dimension import PersonSources
from tidemark.plans.job_exports import JobExports, JobLoader
from tidemark.plans.person_exports import REFRESH_LOG_SCHEMA, PersonExports, PersonRefresh
from tidemark.plans.refresh_queries import latest_status
from tidemark.sources.store import HistoryTable, ToggleTable, new_run_folder
from tidemark.sources.tables import JOB_SNAPSHOT_SCHEMA, PERSON_SNAPSHOT_SCHEMA
from tidemark.streaming.capture import ExportLoads, ExportStreamCapture, export_stream


def job_loads(spark: SparkSession, root: str):
    def make(landed: DataFrame) -> ExportLoads:
        exports = JobExports(landed)
        loader = JobLoader(spark, root, exports)
        return ExportLoads(
            loader.history,
            loader.load,
            lambda t, times: loader.capture.rebuild_from(t, times, exports.extract),
        )

    return make


def person_loads(spark: SparkSession, root: str, sources: PersonSources):
    given = PersonExports(sources)

    def make(landed: DataFrame) -> ExportLoads:
        given.keep_exclusions()  # once for all batches: the other sources do not change while the stream runs
        exports = given.of_people(landed)
        refresh = PersonRefresh(spark, root, exports)
        return ExportLoads(
            refresh.history,
            refresh.refresh,
            lambda t, times: refresh.capture.rebuild_from(t, times, exports.extract),
        )

    return make


def capture_stream(spark: SparkSession, capture: ExportStreamCapture, source: DataFrame) -> HistoryTable:
    """Run the stream over everything available, then close the input."""
    query = capture.run(source)
    query.awaitTermination()
    capture.finish()
    return HistoryTable(spark, f"{capture.root}/history")


def streaming_job_capture(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Capture job changes from the job exports read as a stream."""
    root = out or new_run_folder(spark, "job-stream")
    capture = ExportStreamCapture(spark, root, JOB_SNAPSHOT_SCHEMA, job_loads(spark, root))
    source = export_stream(spark, folder, "job_snapshot", JOB_SNAPSHOT_SCHEMA)
    return capture_stream(spark, capture, source).read()


def streaming_person_capture(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Capture person dimension changes from person exports read as a stream."""
    root = out or new_run_folder(spark, "person-stream")
    sources = PersonSources.from_folder(spark, folder)
    capture = ExportStreamCapture(spark, root, PERSON_SNAPSHOT_SCHEMA, person_loads(spark, root, sources))
    source = export_stream(spark, folder, "person_snapshot", PERSON_SNAPSHOT_SCHEMA)
    return capture_stream(spark, capture, source).read()


STATUS_SCHEMA = T.StructType(
    [
        T.StructField("refresh_group", T.IntegerType()),
        T.StructField("object_name", T.StringType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("refresh_run_id", T.LongType()),
        T.StructField("job_runtime", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_processed", T.LongType()),
        T.StructField("failed_runs", T.LongType()),
    ]
)


def streaming_refresh_status(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep the latest status per refreshed object from the refresh log as a stream.

    Every batch is landed under its own number, so a repeated batch replaces itself, and the
    status is computed from all landed runs.  A run counts however late its row arrives.
    """
    root = out or new_run_folder(spark, "refresh-status")
    result = ToggleTable(spark, f"{root}/status", STATUS_SCHEMA)

    def land(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/runs/batch={number}")
        landed = batch.sparkSession.read.schema(REFRESH_LOG_SCHEMA).parquet(f"{root}/runs")
        result.publish(latest_status(landed.select(REFRESH_LOG_SCHEMA.names)))

    query = (
        export_stream(spark, folder, "refresh_history", REFRESH_LOG_SCHEMA)
        .writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return result.read()
