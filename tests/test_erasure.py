"""Erasing people from a stored history, against plain Python."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.functions.time import ntz
from tidemark.operators.stamp import build_extract
from tidemark.plans import person_queries
from tidemark.plans.capture import ChangeCapture, capture_exports
from tidemark.plans.erasure import departed_keys, erase_keys
from tidemark.plans.layout import archive_history
from tidemark.plans.person_exports import PersonExports
from tidemark.sources.store import new_run_folder, temporary_run_folder
from tidemark.spec import CaptureSpec

SPEC = CaptureSpec(columns=("id", "name"), source_name="crm", key=("id",), attributes=("name",))


@pytest.fixture(scope="module")
def exports(spark):
    """Ids by day: 1 always, 2 leaves after day 2, 3 stays away on days 3 and 4 only, 4 comes on day 4."""
    days = {1: [(1, "a"), (2, "b"), (3, "c")], 2: [(1, "a2"), (2, "b2"), (3, "c")], 3: [(1, "a3")], 4: [(1, "a3"), (4, "d")], 5: [(1, "a"), (2, "b2"), (3, "c")]}
    rows = [(i, name, f"2026-01-0{day} 00:00:00") for day, found in days.items() for i, name in found]
    return spark.createDataFrame(rows, "id bigint, name string, at string").select("id", "name", F.col("at").cast("timestamp_ntz").alias("snapshot_at"))


def _rows(frame):
    return sorted(frame.collect(), key=str)


def test_departed_keys_go_and_loads_continue(spark, exports):
    first = exports.filter("snapshot_at < '2026-01-05'")
    history = capture_exports(spark, new_run_folder(spark, "erasure"), first, SPEC)
    before = history.read().checkpoint()
    key = lambda n: {r.id for r in departed_keys(before, first, "id", n).collect()}
    assert (key(1), key(2), key(3), key(4), key(9)) == ({2, 3}, {2, 3}, set(), set(), set())

    archive_history(history, first.agg(F.max("snapshot_at")).first()[0])
    gone = departed_keys(before, first, "id", 2)
    root = new_run_folder(spark, "erasure")
    erased = erase_keys(history, root, gone, SPEC)
    whole = erased.read().union(erased.read(erased.archived_loads()))
    assert _rows(whole) == _rows(before.filter("id not in (2, 3)"))
    assert spark.read.parquet(f"{root}/data/*").filter("id in (2, 3)").count() == 0
    logged = spark.read.parquet(f"{root}/erasures").collect()
    assert [(r.keys_erased, r.rows_erased) for r in logged] == [(2, 3)]
    entries = erased.entries()
    assert erase_keys(history, root, gone, SPEC).entries() == entries
    again = erase_keys(erased, new_run_folder(spark, "erasure"), gone, SPEC)
    assert _rows(again.read()) == _rows(erased.read())

    # the next load captures those who return like new ones, under keys never used before
    t = exports.agg(F.max("snapshot_at")).first()[0]
    extract = build_extract(exports.filter(F.col("snapshot_at") == ntz(t)), SPEC, t)
    added = ChangeCapture(spark, root, SPEC).load(extract, t).collect()
    assert sorted((r.id, r.name) for r in added) == [(2, "b2"), (3, "c")]
    assert min(r[SPEC.sk_column] for r in added) > before.agg(F.max(SPEC.sk_column)).first()[0]


def test_people_of_the_latest_exports_keep_all_versions(spark, data_root):
    folder = f"{data_root}/sf0.01"
    people = spark.read.parquet(f"{folder}/person_snapshot.parquet")
    seen = {(r.person_id, r.snapshot_at) for r in people.select("person_id", "snapshot_at").collect()}
    latest = sorted({t for _, t in seen})[-2:]
    recent = {i for i, t in seen if t in latest}
    versions = lambda rows: {(r.person_id, r.load_date, r.source_attr_hash) for r in rows.collect()}
    got = versions(person_queries.person_history_erasure(spark, folder))
    whole = versions(PersonExports.from_folder(spark, folder).history())
    assert got == {v for v in whole if v[0] in recent} and len(got) < len(whole)


def test_a_temporary_folder_leaves_with_its_context(spark):
    with pytest.raises(ZeroDivisionError), temporary_run_folder(spark, "made") as path:
        spark.range(3).write.parquet(f"{path}/rows")
        assert os.path.exists(path.removeprefix("file:"))
        1 / 0
    assert not os.path.exists(path.removeprefix("file:"))
