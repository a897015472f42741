"""Job and person loads on the shared test tables: laws that hold for any data."""

from pyspark.sql import functions as F

from tidemark.operators.keys import assign_surrogate_keys
from tidemark.operators.temporal import as_of, flag_current, type2_intervals
from tidemark.plans import job_queries, person_queries
from tidemark.plans.capture import number_versions, unseen_versions
from tidemark.plans.job_exports import JobExports, JobLoader
from tidemark.plans.layout import cluster_history
from tidemark.plans.person_exports import PersonExports, PersonRefresh
from tidemark.sources.store import new_run_folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_replay_equals_single_pass_history_and_rerun_adds_nothing(spark, data_root):
    ex = JobExports.from_folder(spark, f"{data_root}/sf0.001")
    loader = JobLoader(spark, new_run_folder(spark, "test"), ex)
    history = loader.replay()
    assert rows(history.read()) == rows(ex.history())
    before = history.read().count()
    JobLoader(spark, loader.root, ex).replay()
    assert JobLoader(spark, loader.root, ex).history.read().count() == before
    entries = history.visible_loads()
    assert [e.load_date for e in entries] == ex.times
    assert sum(e.rows_written for e in entries) == before
    quarantined = spark.read.parquet(f"{loader.root}/quarantine")
    assert quarantined.filter(F.col("verdict") == "valid").count() == 0


def test_restart_inside_a_load_discards_partial_output(spark, data_root):
    ex = JobExports.from_folder(spark, f"{data_root}/sf0.001")
    root = new_run_folder(spark, "test")
    first = JobLoader(spark, root, ex)
    first.replay(ex.times[:2])
    t = ex.times[2]
    delta = unseen_versions(ex.extract(t), first.history.read(), ex.spec)
    first.history.stage(number_versions(delta, ex.spec, 5), first.history.next_load_no(), t)
    assert first.history.read().count() == ex.history(ex.times[:2]).count()
    resumed = JobLoader(spark, root, ex).replay()
    assert rows(resumed.read()) == rows(ex.history())


def test_late_export_gives_the_in_order_history(spark, data_root):
    ex = JobExports.from_folder(spark, f"{data_root}/sf0.001")
    late = ex.times[2]
    loader = JobLoader(spark, new_run_folder(spark, "test"), ex)
    loader.replay([t for t in ex.times if t != late])
    before = {r.sk: tuple(r) for r in loader.history.read().filter(F.col("load_date") < late).collect()}
    repaired = loader.take_in_late(late).read()
    drop_sk = [c for c in repaired.columns if c != "sk"]
    assert rows(repaired.select(drop_sk)) == rows(ex.history().select(drop_sk))
    after = {r.sk: tuple(r) for r in repaired.filter(F.col("load_date") < late).collect()}
    assert after == before
    assert repaired.select("sk").distinct().count() == repaired.count()


def test_clustering_keeps_every_row_and_later_loads(spark, data_root):
    ex = JobExports.from_folder(spark, f"{data_root}/sf0.001")
    loader = JobLoader(spark, new_run_folder(spark, "test"), ex)
    loader.replay(ex.times[:4])
    before = rows(loader.history.read())
    cluster_history(loader.history)
    assert rows(loader.history.read()) == before
    loader.replay()
    assert rows(loader.history.read()) == rows(ex.history())


def test_surrogate_keys_ignore_partitioning(spark, data_root):
    ex = JobExports.from_folder(spark, f"{data_root}/sf0.001")
    extract = ex.extracts()
    a = assign_surrogate_keys(extract.repartition(1), "sk", 7, ["key_hash", "attr_hash"], "md5", "load_date")
    b = assign_surrogate_keys(extract.repartition(13, "job_id"), "sk", 7, ["key_hash", "attr_hash"], "md5", "load_date")
    pick = ["job_id", "load_date", "sk"]
    assert rows(a.select(pick)) == rows(b.select(pick))
    sks = sorted(r.sk for r in a.collect())
    assert sks == list(range(7, 7 + len(sks)))


def test_as_of_equals_interval_containment(spark, data_root):
    ex = JobExports.from_folder(spark, f"{data_root}/sf0.001")
    history = ex.history()
    intervals = type2_intervals(history)
    for t in ex.times:
        inside = intervals.filter(
            (F.col("effective_date") <= t) & (F.col("terminate_date").isNull() | (F.col("terminate_date") > t))
        )
        assert sorted(r.sk for r in inside.collect()) == sorted(r.sk for r in as_of(history, t).collect())
    current = flag_current(history).filter(F.col("current_version") == "Y")
    assert rows(current.drop("current_version")) == rows(as_of(history, ex.times[-1]))


def test_person_refreshes_equal_single_pass_history(spark, data_root):
    ex = PersonExports.from_folder(spark, f"{data_root}/sf0.001")
    refresh = PersonRefresh(spark, new_run_folder(spark, "test"), ex)
    history = refresh.replay(ex.times[:3])
    assert rows(history.read()) == rows(ex.history(ex.times[:3]))
    log = refresh.log.read()
    assert log.count() == 6
    assert sorted(r.step for r in log.collect()) == [1, 1, 1, 2, 2, 2]
    assert rows(refresh.published.read()) == rows(ex.extract(ex.times[2]))
    again = refresh.refresh(ex.times[2])
    assert again.count() == 0


def test_person_history_laws(spark, data_root):
    folder = f"{data_root}/sf0.001"
    current = person_queries.person_current_versions(spark, folder)
    per_person = current.groupBy("person_id").agg(F.count_if(F.col("current_version") == "Y").alias("y"))
    assert per_person.filter(F.col("y") == 0).count() == 0
    first = PersonExports.from_folder(spark, folder)
    loads = person_queries.person_rows_per_load(spark, folder).orderBy("load_date").first()
    assert loads.rows_captured == first.extract(first.times[0]).count()


def test_job_report_laws(spark, data_root):
    folder = f"{data_root}/sf0.001"
    history = JobExports.from_folder(spark, folder).history()
    n = history.count()
    depth = job_queries.job_version_depth(spark, folder).collect()
    assert sum(r.versions * r.keys for r in depth) == n
    integrity = {r.rule: r.violations for r in job_queries.history_integrity_check(spark, folder).collect()}
    assert integrity == dict.fromkeys(
        ["duplicate_sk", "null_required", "bad_hash_form", "duplicate_version", "key_hash_mismatch"], 0
    )
    changes = job_queries.job_changes_per_load(spark, folder).collect()
    loaded = {r.load_date: r.rows_captured for r in job_queries.job_rows_per_load(spark, folder).collect()}
    for r in changes:
        assert r.new_keys + r.changed_keys == loaded.get(r.snapshot_at, 0)
    series = job_queries.current_key_count_series(spark, folder).orderBy("at").collect()
    assert series[-1].versions_stored == n
    quantiles = job_queries.approx_version_lifetime_quantiles(spark, folder).collect()
    lifetimes = sorted(
        (r.terminate_date - r.effective_date).total_seconds()
        for r in type2_intervals(history).filter(F.col("terminate_date").isNotNull()).collect()
    )
    for q in quantiles:
        assert q.lifetime_seconds in lifetimes
        rank = lifetimes.index(q.lifetime_seconds)
        assert abs(rank - q.quantile * len(lifetimes)) <= 0.01 * len(lifetimes) + lifetimes.count(q.lifetime_seconds)


def test_approximate_distinct_counts_are_within_five_percent(spark, data_root):
    folder = f"{data_root}/sf0.001"
    est = {r.snapshot_at: r for r in job_queries.approx_distinct_keys_per_export(spark, folder).collect()}
    exact = job_queries.job_attr_hash(spark, folder).groupBy("snapshot_at").agg(
        F.countDistinct("job_id").alias("k"), F.countDistinct("job_id", "attr_hash").alias("v")
    )
    for r in exact.collect():
        assert abs(est[r.snapshot_at].est_keys - r.k) <= 0.05 * r.k
        assert abs(est[r.snapshot_at].est_versions - r.v) <= 0.05 * r.v
