"""Landed exports, and two person sources in one history.  People written out here are made up."""

from collections import Counter
from dataclasses import fields, replace
from datetime import datetime

import pytest

from tidemark.operators.dimension import PersonSources
from tidemark.plans import person_queries
from tidemark.plans.job_exports import JobExports
from tidemark.plans.person_exports import PersonExports, PersonRefresh, replay_sources
from tidemark.sources.store import HistoryTable, new_run_folder
from tidemark.sources.tables import PERSON_SNAPSHOT_SCHEMA
from tidemark.spec import PERSON_SPEC

T1, T2, T3 = (datetime(2026, 5, day, 8) for day in (1, 2, 3))


def rows_scanned(df) -> int:
    """Run the query and return how many rows its scan read."""
    run = df.select("*")._jdf.queryExecution()
    run.toRdd().count()
    return run.executedPlan().collectLeaves().apply(0).metrics().apply("numOutputRows").value()


def test_a_load_reads_only_the_rows_of_its_export(spark, data_root):
    ex = JobExports.from_folder(spark, f"{data_root}/sf0.001")
    landed = ex.landed(new_run_folder(spark, "exports"))
    assert landed.times == ex.times
    for t in ex.times:
        rows = landed.rows_of(t)
        assert rows.columns == ex.snapshot.columns
        assert Counter(rows.collect()) == Counter(ex.rows_of(t).collect())
        assert rows_scanned(rows) == rows.count() < rows_scanned(ex.rows_of(t))


def _source(spark, main, name, rows):
    none = {f.name: getattr(main, f.name).limit(0) for f in fields(main)}
    people = spark.createDataFrame([(i, None, None, None, last, "Ann", middle, title, t) for i, last, middle, title, t in rows], PERSON_SNAPSHOT_SCHEMA)
    spec = replace(PERSON_SPEC, source_name=name, key=("source_name", *PERSON_SPEC.key))
    return PersonExports(PersonSources(**{**none, "person": people}), spec)


@pytest.fixture(scope="module")
def main(spark, data_root):
    return PersonSources.from_folder(spark, f"{data_root}/sf0.001")


def test_sources_that_share_ids_and_load_times_stay_apart(spark, main):
    root = new_run_folder(spark, "sources")
    a = _source(spark, main, "A", [(1, "Moss", None, "x", T1), (1, "Moss", None, "x", T2), (1, "Reed", None, "x", T3)])
    # the same person in both sources, and two rows of one load that differ only in NULL versus empty text
    b = _source(spark, main, "B", [(1, "Moss", None, "x", T1), (2, "Hill", None, "", T2), (2, "Hill", "", None, T2), (1, "Reed", None, "x", T2)])
    refreshes = [PersonRefresh(spark, root, ex, extract=f"extract-{ex.spec.source_name}") for ex in (a, b)]
    replay_sources(refreshes)
    history = HistoryTable(spark, f"{root}/history")
    found = history.read().collect()
    stored = Counter((r.source_name, r.person_id, r.last_name, r.middle_name, r.title, r.load_date) for r in found)
    assert stored == Counter([
        ("A", 1, "Moss", None, "x", T1), ("A", 1, "Reed", None, "x", T3), ("B", 1, "Moss", None, "x", T1),
        ("B", 2, "Hill", None, "", T2), ("B", 2, "Hill", "", None, T2), ("B", 1, "Reed", None, "x", T2),
    ])
    keys = {(r.source_name, r.person_id): r.source_key_hash for r in found}
    assert len(set(keys.values())) == 3 == len({(r.source_name, r.person_id, r.source_key_hash) for r in found})
    by_load = sorted(found, key=lambda r: r.person_change_capture_sk)
    assert [r.person_change_capture_sk for r in by_load] == [1, 2, 3, 4, 5, 6]
    assert [r.load_date for r in by_load] == sorted(r.load_date for r in found)

    runs = refreshes[0].log.rows()
    assert Counter((r["source_name"], r["step"]) for r in runs) == {("A", 1): 3, ("A", 2): 3, ("B", 1): 2, ("B", 2): 2}
    assert len({r["refresh_run_id"] for r in runs}) == len(runs)
    replay_sources([PersonRefresh(spark, root, ex, extract=f"extract-{ex.spec.source_name}") for ex in (a, b)])
    assert Counter(HistoryTable(spark, f"{root}/history").read().collect()) == Counter(found)


def test_each_source_keeps_the_history_it_has_alone(spark, data_root, main):
    folder = f"{data_root}/sf0.001"
    both = person_queries.person_multi_source_history(spark, folder)
    kept = [c for c in both.columns if c not in ("person_change_capture_sk", "source_key_hash")]
    alone = PersonRefresh(spark, new_run_folder(spark, "alone"), PersonExports(main)).replay().read()
    assert Counter(both.filter("source_name = 'USPROD'").select(kept).collect()) == Counter(alone.select(kept).collect())
    branch = both.filter("source_name = 'EUPROD'")
    people = spark.read.parquet(f"{folder}/person_branch_snapshot.parquet").select("person_id").distinct().count()
    assert branch.select("person_id").distinct().count() == people
    assert branch.filter("user_name is not null or candidate_id is not null or do_not_rehire_flag <> 'N'").count() == 0
