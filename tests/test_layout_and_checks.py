"""Where a history's rows are stored, and checks that find planted faults.  Planted rows are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.operators.audit import shared_fingerprints
from tidemark.operators.dimension import PersonSources, exclusion_set
from tidemark.plans import job_queries, person_queries
from tidemark.plans.capture import LateLoad
from tidemark.plans.job_exports import JobExports, JobLoader
from tidemark.plans.layout import cluster_history, compact_history
from tidemark.plans.person_exports import PersonExports, PersonRefresh
from tidemark.sources.store import new_run_folder


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def loader(spark, data_root):
    """A job history of four loads, with the third export missing."""
    ex = JobExports.from_folder(spark, f"{data_root}/sf0.001")
    loader = JobLoader(spark, new_run_folder(spark, "layout"), ex)
    loader.replay([t for t in ex.times[:5] if t != ex.times[2]])
    return loader


def test_compaction_then_clustering_then_a_late_export(spark, loader):
    ex, history = loader.exports, loader.history
    before = rows(history.read())
    n_before, n_after = compact_history(history)
    assert n_after < n_before and n_after == len(history.read().inputFiles())
    assert rows(history.read()) == before
    assert loader.load(ex.times[1]).count() == 0

    cluster_history(history)
    assert rows(history.read()) == before
    located = history.read().select("key_hash", F.input_file_name().alias("file"))
    placed = located.groupBy("key_hash").agg(F.count("*").alias("n"), F.countDistinct("file").alias("files"))
    assert placed.filter("n > 1").count() > 0
    assert placed.filter("files > 1").count() == 0

    # the rebuild retires some loads of the shared folder and keeps the others
    repaired = loader.take_in_late(ex.times[2]).read().drop("sk")
    assert rows(repaired) == rows(ex.history(ex.times[:5]).drop("sk"))
    folder = f"{loader.root}/history"
    assert job_queries.job_rows_per_load(spark, "", stored=folder).agg(F.sum("rows_captured")).first()[0] == repaired.count()


def test_integrity_check_finds_faults_in_a_stored_history(spark, loader):
    history = loader.history
    stored = new_run_folder(spark, "faulty")
    copy = JobLoader(spark, stored, loader.exports)
    copy.load(loader.exports.times[0])
    extra = copy.history.read().limit(1)
    t = loader.exports.times[1]
    copy.history.commit([copy.history.stage(extra.withColumn("load_date", F.lit(t).cast("timestamp_ntz")), 2, t)])
    found = {r.rule: r.violations for r in job_queries.history_integrity_check(spark, "", stored=f"{stored}/history").collect()}
    assert (found["duplicate_sk"], found["duplicate_version"], found["null_required"]) == (1, 1, 0)
    assert history.read().count() > 0


def test_person_integrity_rules(spark):
    folder = new_run_folder(spark, "person-store")
    a, b = datetime(2026, 3, 1), datetime(2026, 3, 2)
    planted = [
        (1, 10, a, "s", "k10", "v1"), (1, 10, a, "s", "k10", "v1"),  # a repeated row: one shared surrogate key
        (2, 10, b, "s", "k10", "v1"),  # the version again, at a later load
        (3, 11, a, "s", "k11", "v1"), (4, 11, b, "s", "k11-b", "v2"),  # one person, two key fingerprints
        (5, 12, a, "s", "k11", "v3"),  # a fingerprint of somebody else
        (None, None, a, None, None, "v4"), (None, 13, a, "s", "k13", None),
    ]
    schema = "person_change_capture_sk long, person_id long, load_date timestamp_ntz, source_name string, source_key_hash string, source_attr_hash string"
    spark.createDataFrame(planted, schema).write.parquet(f"{folder}/person_history_store.parquet")
    found = {r.rule: r.violations for r in person_queries.person_history_integrity_check(spark, folder).collect()}
    assert found == {"duplicate_sk": 1, "null_required": 2, "duplicate_version": 1, "split_key": 1, "shared_key": 1}


def test_a_late_person_refresh_leaves_readers_on_the_newest_extract(spark, data_root):
    ex = PersonExports.from_folder(spark, f"{data_root}/sf0.001")
    refresh = PersonRefresh(spark, new_run_folder(spark, "late-refresh"), ex)
    refresh.refresh(ex.times[1])
    before = rows(refresh.published.read())
    with pytest.raises(LateLoad):
        refresh.refresh(ex.times[0])
    assert rows(refresh.published.read()) == before


def test_a_planted_collision_is_reported(spark):
    planted = spark.createDataFrame([("h1", "a"), ("h1", "a"), ("h2", "b"), ("h2", "c"), ("h2", "d")], "hash string, value string")
    assert rows(shared_fingerprints(planted, [], "hash", "value", "test")) == [("test", "h2", 3)]


def test_exclusions_at_a_firm_with_many_placements_and_enterprises(spark):
    frame = lambda data, schema: spark.createDataFrame(data, schema)
    n = 3000
    sources = PersonSources(
        person=None,
        users=None,
        candidates=frame([(i, f"f{i}", 1) for i in range(n)], "candidate_id long, fed_id string, fed_id_type_fk long"),
        firms=frame([(7, 0)], "firm_id long, track_res_over_suppliers int"),
        assignments=frame([(i, 7) for i in range(n)], "candidate_fk long, owning_buyer_firm_fk long"),
        roles=frame([(7, i) for i in range(n)], "firm_id long, business_org_fk long"),
        organizations=frame([(i, i) for i in range(n)], "business_organization_id long, enterprise_fk long"),
        ineligible=frame([(i, i if i % 2 else n + i) for i in range(n)], "candidate_fk long, enterprise_fk long"),
    )
    assert sorted(r.candidate_id for r in exclusion_set(sources).collect()) == list(range(1, n, 2))
