"""Streaming capture: any arrival order and any restart give the batch history."""

import os
import tempfile
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidemark.plans.job_exports import JobExports
from tidemark.plans.refresh_queries import refresh_latest_status
from tidemark.sources.store import new_run_folder
from tidemark.sources.tables import JOB_SNAPSHOT_SCHEMA
from tidemark.streaming.capture import ExportStreamCapture, export_stream
from tidemark.streaming.jobs import job_loads, streaming_refresh_status


def delivery_files(source: str, late_every: int = 17) -> list:
    """Split an export table into arrival-ordered pieces.

    Each export's rows come in one piece, except rows whose job_id is a multiple
    of ``late_every``: they come in a separate piece after the next export.
    """
    table = pq.read_table(source)
    times = sorted(set(table.column("snapshot_at").to_pylist()))
    late = pa.array([j is not None and j % late_every == 0 for j in table.column("job_id").to_pylist()])
    pieces = []
    for i, t in enumerate(times):
        this = pc.equal(table.column("snapshot_at"), t)
        pieces.append(table.filter(pc.and_(this, pc.invert(late))))
        if i > 0:
            pieces.append(table.filter(pc.and_(pc.equal(table.column("snapshot_at"), times[i - 1]), late)))
    pieces.append(table.filter(pc.and_(pc.equal(table.column("snapshot_at"), times[-1]), late)))
    return pieces


def deliver(folder: str, pieces, start: int) -> None:
    for i, piece in enumerate(pieces, start=start):
        path = f"{folder}/job_snapshot-{i:03d}.parquet"
        pq.write_table(piece, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def run(spark, folder, root, lateness):
    capture = ExportStreamCapture(spark, root, JOB_SNAPSHOT_SCHEMA, job_loads(spark, root), lateness=lateness)
    capture.run(export_stream(spark, folder, "job_snapshot", JOB_SNAPSHOT_SCHEMA)).awaitTermination()
    return capture


def check_stream(spark, data_root, lateness):
    pieces = delivery_files(f"{data_root}/sf0.001/job_snapshot.parquet")
    inbox = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = new_run_folder(spark, "test-stream")
    half = len(pieces) // 2
    deliver(inbox, pieces[:half], 0)
    run(spark, inbox, root, lateness)
    deliver(inbox, pieces[half:], half)
    capture = run(spark, inbox, root, lateness)
    capture.finish()
    capture.finish()
    history = capture.make_loads(capture.landed()).history.read()
    expected = JobExports.from_folder(spark, f"{data_root}/sf0.001").history()
    cols = [c for c in expected.columns if c != "sk"]
    got = sorted(map(tuple, history.select(cols).collect()), key=repr)
    assert got == sorted(map(tuple, expected.select(cols).collect()), key=repr)
    assert history.select("sk").distinct().count() == history.count()


def test_stream_with_late_rows_and_a_restart(spark, data_root):
    check_stream(spark, data_root, lateness=1)


def test_stream_that_loads_too_early_is_repaired(spark, data_root):
    check_stream(spark, data_root, lateness=0)


def test_streaming_refresh_status_matches_batch(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root = new_run_folder(spark, "test-status")
    first = streaming_refresh_status(spark, folder, out=root)
    again = streaming_refresh_status(spark, folder, out=root)
    expected = sorted(map(tuple, refresh_latest_status(spark, folder).collect()))
    assert sorted(map(tuple, first.collect())) == expected
    assert sorted(map(tuple, again.collect())) == expected
    assert first.filter(F.col("failed_runs") > 0).count() > 0


def test_streaming_person_capture_equals_the_replayed_history(spark, data_root):
    from tidemark.plans.person_exports import PersonExports
    from tidemark.streaming.jobs import streaming_person_capture

    folder = f"{data_root}/sf0.001"
    got = streaming_person_capture(spark, folder)
    expected = PersonExports.from_folder(spark, folder).history()
    cols = [c for c in expected.columns if c != "person_change_capture_sk"]
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
        map(tuple, expected.select(cols).collect()), key=repr
    )


def test_a_table_stored_as_a_folder_of_part_files_is_streamed_whole(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    exports = spark.read.parquet(f"{data_root}/sf0.001/job_snapshot.parquet")
    exports.repartition(3).write.parquet(f"{folder}/job_snapshot.parquet")
    seen = []
    stream = export_stream(spark, folder, "job_snapshot", JOB_SNAPSHOT_SCHEMA)
    writer = stream.writeStream.foreachBatch(lambda batch, number: seen.extend(batch.collect()))
    writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert sorted(seen, key=repr) == sorted(exports.select(JOB_SNAPSHOT_SCHEMA.names).collect(), key=repr)


def test_a_row_that_arrives_again_in_a_later_file_stays_valid(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.001/job_snapshot.parquet")
    first = table.filter(pc.equal(table.column("snapshot_at"), min(table.column("snapshot_at").to_pylist())))
    inbox, root = tempfile.mkdtemp(prefix="run-", dir="/tmp"), new_run_folder(spark, "test-stream")
    deliver(inbox, [first, first.slice(0, 20)], 0)
    capture = run(spark, inbox, root, lateness=1)
    capture.finish()
    history = capture.make_loads(capture.landed()).history.read()
    expected = JobExports(spark.read.schema(JOB_SNAPSHOT_SCHEMA).parquet(f"{inbox}/job_snapshot-000.parquet")).history()
    assert sorted(r.job_id for r in history.collect()) == sorted(r.job_id for r in expected.collect())


def test_people_in_a_folder_of_part_files_are_captured(spark, data_root):
    from tidemark.plans.person_exports import PersonExports
    from tidemark.streaming.jobs import streaming_person_capture

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(f"{data_root}/sf0.001"):
        if name != "person_snapshot.parquet":
            os.symlink(f"{data_root}/sf0.001/{name}", f"{folder}/{name}")
    people = pq.read_table(f"{data_root}/sf0.001/person_snapshot.parquet")
    first_two = sorted(set(people.column("snapshot_at").to_pylist()))[:2]
    os.mkdir(f"{folder}/person_snapshot.parquet")
    for i, t in enumerate(first_two):
        pq.write_table(people.filter(pc.equal(people.column("snapshot_at"), t)), f"{folder}/person_snapshot.parquet/part-{i}.parquet")
    got = streaming_person_capture(spark, folder)
    expected = PersonExports.from_folder(spark, folder).history()
    cols = [c for c in expected.columns if c != "person_change_capture_sk"]
    assert got.count() == expected.count() > 0
    assert got.select(cols).exceptAll(expected.select(cols)).isEmpty()


def test_late_rows_of_several_batches_are_rebuilt_once(spark):
    done, calls = [], []

    class Loads:
        loaded = staticmethod(lambda: list(done))

        def load(self, t):
            calls.append(("load", t.day))
            done.append(t)

        def rebuild_from(self, t, times):
            calls.append(("rebuild", t.day, [u.day for u in times]))
            done[:] = [u for u in done if u < t] + [u for u in times if u >= t]

    schema = "job_id long, snapshot_at timestamp_ntz"
    capture = ExportStreamCapture(spark, new_run_folder(spark, "test-stream"), spark.createDataFrame([], schema).schema, lambda landed: Loads())
    for number, days in enumerate([(2,), (3,), (4,), (2,), (1, 2), (5,)]):
        capture.process_batch(spark.createDataFrame([(number, datetime(2026, 3, day)) for day in days], schema), number)
    assert calls == [("load", 2), ("rebuild", 1, [1, 2]), ("load", 3)]
    capture.process_batch(spark.createDataFrame([(6, datetime(2026, 3, 3))], schema), 6)
    assert len(calls) == 3
    capture.finish()
    capture.finish()
    assert calls[3:] == [("rebuild", 3, [1, 2, 3]), ("load", 4), ("load", 5)]
