"""Deliveries of changes only, corrected people, shortened attribute lists and reads of both histories."""

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import functions as F

from tidemark.operators.changes import removals
from tidemark.plans import cross_queries, job_exports, person_exports, person_queries
from tidemark.plans.capture import backfill
from tidemark.plans.job_deliveries import job_delta_export_load
from tidemark.plans.job_exports import JobExports, JobLoader
from tidemark.plans.job_queries import job_history_rehash, job_state_diff
from tidemark.plans.person_exports import PersonExports
from tidemark.sources.store import new_run_folder
from tidemark.spec import JOB_SPEC, PERSON_SPEC


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_deliveries_give_what_full_exports_would(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ex = JobExports.from_folder(spark, folder)
    columns = ex.snapshot.columns
    state = defaultdict(list)
    for r in ex.rows_of(ex.times[-1]).collect():
        state[r.job_id].append(tuple(r))
    deliveries = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/job_delta.parquet").collect():
        if r.snapshot_at > ex.times[-1]:
            deliveries[r.snapshot_at].append(r)
    full = []
    for t in sorted(deliveries):
        for job in {r.job_id for r in deliveries[t]}:
            state[job] = [tuple(r[c] for c in columns) for r in deliveries[t] if r.job_id == job and not r.deleted]
        full += [(*r[:-1], t) for of_job in state.values() for r in of_job]
    exports = JobExports(ex.snapshot.union(spark.createDataFrame(full, ex.snapshot.schema)))

    out = new_run_folder(spark, "deliveries")
    found = job_delta_export_load(spark, folder, out)
    versions = found.filter("record = 'version'")
    assert rows(versions.drop("record", "sk")) == rows(exports.history().drop("sk"))
    gone = removals(exports.snapshot.select("job_id", "snapshot_at"), "job_id", "snapshot_at")
    stones = found.filter("record = 'tombstone'")
    assert rows(stones.select("job_id", "load_date")) == rows(gone.select("job_id", "removed_at"))
    assert versions.filter(F.col("load_date") > ex.times[-1]).count() and stones.filter(F.col("load_date") > ex.times[-1]).count()
    assert versions.select("sk").distinct().count() == versions.count()
    before = rows(found)
    assert rows(job_delta_export_load(spark, folder, out)) == before


def test_without_later_deliveries_only_the_full_exports_count(spark, data_root):
    source, folder = f"{data_root}/sf0.001", new_run_folder(spark, "no-deliveries")
    ex = JobExports.from_folder(spark, source)
    ex.snapshot.write.parquet(f"{folder}/job_snapshot.parquet")
    early = spark.read.parquet(f"{source}/job_delta.parquet").filter(F.col("snapshot_at") <= ex.times[-1])
    early.write.parquet(f"{folder}/job_delta.parquet")
    found = job_delta_export_load(spark, folder)
    assert rows(found.filter("record = 'version'").drop("record")) == rows(ex.history())
    gone = removals(ex.snapshot, "job_id", "snapshot_at")
    assert rows(found.filter("record = 'tombstone'").select("job_id", "load_date")) == rows(gone.select("job_id", "removed_at"))


def test_removals_of_keys_that_come_back_repeat_or_are_null(spark):
    # made-up exports 1, 3, 4 and 9
    seen = [("back", 1), ("back", 4), ("back", 4), ("kept", 1), ("kept", 3), ("kept", 4), ("kept", 9), ("new", 9), (None, 3), (None, None), ("none", None)]
    found = removals(spark.createDataFrame(seen, "job string, export int"), "job", "export")
    assert found.columns == ["job", "last_seen_at", "removed_at"]
    assert rows(found) == rows(spark.createDataFrame([("back", 1, 3), ("back", 4, 9), (None, 3, 4)], "job string, a int, b int"))


def test_a_shorter_attribute_list_captures_nothing_again(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ex = JobExports.from_folder(spark, folder)
    spec = replace(JOB_SPEC, attributes=JOB_SPEC.attributes[:-1])
    shorter = JobExports(ex.snapshot, spec)
    out = new_run_folder(spark, "rehash")
    found = job_history_rehash(spark, folder, out=out)
    # the kept row of a pair is the earliest; which of the untracked notes it had is part of the row
    assert rows(found.drop("sk")) == rows(shorter.history().drop("sk"))
    loader = JobLoader(spark, f"{out}/without-attr_5", shorter)
    next_day = ex.times[-1] + timedelta(days=1)
    again = shorter.extract(ex.times[-1]).withColumn("load_date", F.lit(next_day).cast("timestamp_ntz"))
    assert loader.capture.load(again, next_day).count() == 0


def test_corrections_are_captured_by_the_next_refresh(spark, data_root):
    folder, out = f"{data_root}/sf0.001", new_run_folder(spark, "corrections")
    found = person_queries.person_correction_refresh(spark, folder, out)
    corrections = spark.read.parquet(f"{folder}/person_correction.parquet")
    assert found.count() > 0
    assert found.join(corrections, "person_id", "left_anti").count() == 0
    assert found.select("load_date").distinct().count() == 1
    assert person_queries.person_correction_refresh(spark, folder, out).count() == 0


def test_the_last_correction_of_a_field_holds_and_null_clears(spark):
    # invented people
    people = spark.createDataFrame(
        [(1, "Ash", "Kim", "B", "x"), (1, "Ash", "Kim", "C", "y"), (2, "Fir", "Lee", None, None)],
        "person_id long, last_name string, first_name string, middle_name string, title string",
    )
    corrections = spark.createDataFrame(
        [(5, 1, "title", None), (3, 1, "title", "z"), (6, 2, "middle_name", ""), (7, 2, "Title", "q"), (8, 9, "title", "q")],
        "correction_id long, person_id long, field string, new_value string",
    )
    assert rows(person_queries.correct_people(people, corrections)) == [
        (1, "Ash", "Kim", "B", None), (1, "Ash", "Kim", "C", None), (2, "Fir", "Lee", "", None),
    ]


def test_listings_get_the_version_current_at_their_time(spark, data_root):
    folder = f"{data_root}/sf0.001"
    versions = defaultdict(list)
    for r in PersonExports.from_folder(spark, folder).history().collect():
        if r.candidate_id is not None:
            versions[r.candidate_id].append(r)
    expected = []
    for r in spark.read.parquet(f"{folder}/cand_ineligible_for_rehire.parquet").distinct().collect():
        own = versions[r.candidate_fk] if r.listed_at else []
        times = [v.load_date for v in own]
        t = max([x for x in times if x <= r.listed_at], default=min(times)) if own else None
        found = [(v.person_change_capture_sk, v.person_id, v.display_name, v.title, v.load_date) for v in own if v.load_date == t]
        expected += [(r.candidate_fk, r.enterprise_fk, r.reason, r.listed_at, *v) for v in found or [(None,) * 5]]
    assert rows(person_queries.rehire_listing_person_versions(spark, folder)) == sorted(expected, key=repr)


def test_both_histories_stand_at_one_instant(spark, data_root):
    folder = f"{data_root}/sf0.001"
    at = JobExports.from_folder(spark, folder).times[1]
    found = defaultdict(set)
    for r in cross_queries.histories_as_of(spark, folder, at).collect():
        found[r.history].add((r.business_id, r.sk, r.load_date))
    for name, exports, key in (("job", JobExports, "job_id"), ("person", PersonExports, "person_id")):
        stored = [(r[key], r[0], r.load_date) for r in exports.from_folder(spark, folder).history().collect() if r.load_date <= at]
        latest = {k: max(t for other, _, t in stored if other == k) for k in {k for k, *_ in stored}}
        assert found[name] == {r for r in stored if r[2] == latest[r[0]]}


def test_a_history_of_leading_columns_holds_the_same_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    for exports, last in ((JobExports.from_folder(spark, folder), "job_id"), (PersonExports.from_folder(spark, folder), "person_id")):
        at, columns = exports.times[2], exports.spec.columns
        whole, narrow = exports.history(), exports.until(at).history(last_column=last)
        assert narrow.columns == [c for c in whole.columns if c not in columns[columns.index(last) + 1 :]]
        assert rows(narrow) == rows(whole.filter(F.col("load_date") <= at).select(*narrow.columns))


def made_histories(monkeypatch):
    made = []
    for module in (job_exports, person_exports):
        monkeypatch.setattr(module, "backfill", lambda *a, **b: made.append(backfill(*a, **b)) or made[-1])
    return made


def test_shared_instant_needs_no_later_export_and_no_column_behind_the_key(spark, data_root, monkeypatch):
    folder, made = f"{data_root}/sf0.001", made_histories(monkeypatch)
    at = JobExports.from_folder(spark, folder).times[1]
    cross_queries.histories_as_of(spark, folder, at)
    assert len(made) == 2 and all(h.filter(F.col("load_date") > at).isEmpty() for h in made)
    assert not {"fk_1", "last_name"} & {c for h in made for c in h.columns}


def test_state_diff_moves_no_column_behind_the_key(spark, data_root, monkeypatch):
    made = made_histories(monkeypatch)
    job_state_diff(spark, f"{data_root}/sf0.001")
    assert [h.columns for h in made] == [["sk", "job_id", "load_date", "source_name", "key_hash", "attr_hash"]]


def test_person_versions_of_given_people(spark, data_root):
    folder = f"{data_root}/sf0.001"
    everyone = person_queries.person_type2_intervals(spark, folder)
    ids = [r.person_id for r in everyone.groupBy("person_id").count().orderBy(F.desc("count"), "person_id").limit(2).collect()]
    found = person_queries.person_version_lookup(spark, folder, [*ids, ids[0], -1])
    assert rows(found) == rows(everyone.filter(F.col("person_id").isin(ids)))


def test_person_fingerprints_follow_their_texts(spark, data_root):
    found = person_queries.person_numeric_hashes(spark, f"{data_root}/sf0.001")
    assert found.count() > 0
    assert found.filter("key_text <> cast(person_id as string)").count() == 0
    for text, number in (("key_text", "source_key_hash"), ("attribute_text", "attribute_hash")):
        assert found.select(text).distinct().count() == found.select(number).distinct().count() == found.select(text, number).distinct().count()
    assert found.filter(F.size(F.split("attribute_text", r"\^")) < len(PERSON_SPEC.attributes)).count() == 0
