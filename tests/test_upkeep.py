"""Upkeep of stored histories: withdrawn exports, archived versions, load summaries, early reads and takeovers."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tidemark.functions.time import ntz
from tidemark.operators import audit
from tidemark.operators.temporal import as_of
from tidemark.plans import person_queries
from tidemark.plans.job_exports import JobExports, JobLoader
from tidemark.plans.layout import archive_history, stored_as_of
from tidemark.plans.load_summaries import LoadSummaries
from tidemark.plans.person_exports import PersonExports
from tidemark.plans.takeover import take_over_history
from tidemark.sources.store import HistoryTable, new_run_folder
from tidemark.spec import PERSON_SPEC


@pytest.fixture(scope="module")
def exports(spark, data_root):
    found = JobExports.from_folder(spark, f"{data_root}/sf0.001").landed(new_run_folder(spark, "exports"))
    found.keep_extracts()
    return found


def _versions(rows):
    return sorted((r.job_id, r.attr_hash, r.load_date) for r in rows.select("job_id", "attr_hash", "load_date").collect())


def test_archived_versions_are_not_captured_again(spark, exports):
    loader = JobLoader(spark, new_run_folder(spark, "archive"), exports)
    times = exports.times
    history = loader.replay(times[:4])
    cut = times[3]
    before = history.read().checkpoint()
    assert archive_history(history, cut) > 0 and archive_history(history, cut) == 0
    live, archived = history.read(), history.read(history.archived_loads())
    assert sorted(live.union(archived).drop("attr_4").collect(), key=str) == sorted(before.drop("attr_4").collect(), key=str)
    assert _versions(as_of(live, cut)) == _versions(as_of(before, cut))
    loader.replay(times[:6])
    whole = history.read().union(history.read(history.archived_loads()))
    assert _versions(whole) == _versions(exports.history(times[:6]))

    # taking an export back out brings archived versions back, as they can become current again
    loader.withdraw(times[2])
    rest = [t for t in times[:6] if t != times[2]]
    assert not history.archived_loads() and _versions(history.read()) == _versions(exports.history(rest))
    assert history.read().select("sk").distinct().count() == history.read().count()
    log = history.entries()
    loader.withdraw(times[2])
    loader.replay(rest)
    assert history.entries() == log
    assert _versions(loader.take_in_late(times[2]).read()) == _versions(exports.history(times[:6]))


def test_summaries_and_early_reads(spark, exports):
    loader = JobLoader(spark, new_run_folder(spark, "summaries"), exports)
    summaries = LoadSummaries(loader.history, "job_id")
    assert summaries.distinct_keys_by_span().count() == 0
    times = exports.times[:4]
    for t in times:
        loader.load(t)
        summaries.update()
    summaries.update()
    keys = defaultdict(set)
    for r in loader.history.read().select("job_id", "load_date").collect():
        keys[r.load_date].add(r.job_id)
    want = {(a, b): len(set().union(*[k for t, k in keys.items() if a <= t <= b])) for a in keys for b in keys if a <= b}
    got = {(r.from_load, r.to_load): r.est_keys for r in summaries.distinct_keys_by_span().collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k], rel=0.05) for k in want)
    assert summaries.table.read().count() == len(keys)

    early = stored_as_of(loader.history, times[1])
    assert _versions(early) == _versions(as_of(loader.history.read(), times[1]))
    assert early.inputFiles() and not [f for f in early.inputFiles() if "load_no=3" in f or "load_no=4" in f]


def test_listings_count_from_their_own_time(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = person_queries.person_history_dated_listings(spark, folder)
    ex = PersonExports.from_folder(spark, folder)
    want = {}
    for t in ex.times:
        known = ex.sources.ineligible.filter(F.coalesce(F.col("listed_at") <= ntz(t), F.lit(True)))
        for r in PersonExports(replace(ex.sources, ineligible=known)).extract(t).collect():
            want.setdefault((r.person_id, r.attribute_hash), (t, r.do_not_rehire_flag))
    found = {(r.person_id, r.source_attr_hash): (r.load_date, r.do_not_rehire_flag) for r in got.collect()}
    assert found == want
    with pytest.raises(ValueError):
        PersonExports(ex.sources, dated_listings=True).extracts()


def test_takeover_equals_plain_repair(spark, data_root):
    old = spark.read.parquet(f"{data_root}/sf0.001/person_history_store.parquet")
    root = new_run_folder(spark, "takeover")
    new = take_over_history(old, root, PERSON_SPEC).read()
    sk, values = PERSON_SPEC.sk_column, [*PERSON_SPEC.columns, "load_date", "source_name"]
    dated = [r for r in old.collect() if r.load_date and r.source_name]
    text = lambda r: (r.person_id, *["" if r[c] is None else str(r[c]) for c in PERSON_SPEC.attributes])
    first = {}
    for r in dated:
        first[text(r)] = min(first.get(text(r), r.load_date), r.load_date)
    want = {}
    for r in dated:
        if r.load_date == first[text(r)]:
            row = tuple(r[c] for c in values)
            want[row] = min(want.get(row, r[sk]), r[sk])
    uses, top = Counter(want.values()), max(r[sk] for r in old.collect())
    got = {tuple(r[c] for c in values): r[sk] for r in new.collect()}
    assert got.keys() == want.keys() and len(set(got.values())) == new.count() == len(want)
    assert all(got[row] == key if uses[key] == 1 else got[row] > top for row, key in want.items())
    assert spark.read.parquet(f"{root}/set_aside").count() == old.count() - len(dated)
    assert spark.read.parquet(f"{root}/replaced_keys").count() == sum(n for n in uses.values() if n > 1)
    counts = audit.stored_history_violations(new, PERSON_SPEC, "person_id").collect()
    assert counts and all(r[-1] == 0 for r in counts)
    again = take_over_history(new, new_run_folder(spark, "takeover"), PERSON_SPEC).read()
    assert sorted(again.collect(), key=str) == sorted(new.collect(), key=str)
    assert HistoryTable(spark, f"{root}/history").max_sk() == max(got.values())
