"""Stored validity intervals equal those worked out from the whole history, whatever happens to its loads."""

from tidemark.operators.temporal import type2_intervals
from tidemark.plans.job_exports import JobExports, JobLoader
from tidemark.plans.job_queries import job_type2_intervals
from tidemark.plans.layout import cluster_history
from tidemark.plans.stored_intervals import StoredIntervals
from tidemark.sources.store import new_run_folder

COLUMNS = ["sk", "job_id", "key_hash", "attr_hash", "effective_date", "terminate_date"]


def test_intervals_follow_loads_rebuilds_and_layouts(spark, data_root):
    folder = f"{data_root}/sf0.001"
    loader = JobLoader(spark, new_run_folder(spark, "intervals"), JobExports.from_folder(spark, folder))
    history, times = loader.history, loader.exports.times
    kept = StoredIntervals(history)

    def agree():
        want = type2_intervals(history.read()).select(COLUMNS).collect()
        got = job_type2_intervals(spark, folder, stored=history.root).collect()
        assert sorted(got, key=str) == sorted(want, key=str)
        return sum(r.terminate_date is not None for r in want)

    late = times[2]
    loader.load(times[0])
    assert kept.update() == [times[0]] and agree() == 0
    for t in (times[1], times[3], times[4]):
        loader.load(t)
        assert kept.update() == [t] and kept.update() == []
    assert agree() > 0

    loader.take_in_late(late)
    history.refresh()
    assert kept.update() == [late, times[3], times[4]]
    agree()
    cluster_history(history)
    assert agree() > 0
