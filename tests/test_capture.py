"""Loads, temporal readers and their edge cases on small hand-made exports."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidemark.operators.temporal import as_of, flag_current, type2_intervals
from tidemark.operators.stamp import build_extract
from tidemark.plans.capture import ChangeCapture, LateLoad, backfill, capture_exports
from tidemark.operators.changes import first_of_equal_texts
from tidemark.sources.store import HistoryTable, SpecMismatch, new_run_folder
from tidemark.spec import CaptureSpec

T1, T2, T3 = datetime(2024, 1, 1, 8), datetime(2024, 1, 2, 8), datetime(2024, 1, 3, 8)
SPEC = CaptureSpec(columns=("id", "a", "b"), key=("id",), attributes=("a", "b"), source_name="FO")
SCHEMA = "id bigint, a string, b string, snapshot_at timestamp_ntz"


def exports(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def history_of(spark, rows, spec=SPEC):
    return capture_exports(spark, new_run_folder(spark, "test"), exports(spark, rows), spec)


def versions(history):
    return sorted(((r.id, r.a, r.b, r.load_date) for r in history.read().collect()), key=repr)


def test_unchanged_row_is_stored_once(spark):
    h = history_of(spark, [(1, "x", "y", T1), (1, "x", "y", T2)])
    assert versions(h) == [(1, "x", "y", T1)]


def test_revert_is_not_recorded_and_newer_value_stays_current(spark):
    h = history_of(spark, [(1, "A", None, T1), (1, "B", None, T2), (1, "A", None, T3)])
    assert versions(h) == [(1, "A", None, T1), (1, "B", None, T2)]
    flags = {r.a: r.current_version for r in flag_current(h.read()).collect()}
    assert flags == {"A": "N", "B": "Y"}


def test_deleted_key_stays_current(spark):
    h = history_of(spark, [(1, "A", None, T1), (2, "B", None, T1), (2, "B", None, T2)])
    flags = {r.id: r.current_version for r in flag_current(h.read()).collect()}
    assert flags == {1: "Y", 2: "Y"}


def test_null_moving_between_slots_is_a_change(spark):
    h = history_of(spark, [(1, "a", None, T1), (1, None, "a", T2)])
    assert len(versions(h)) == 2


def test_separator_inside_values_hides_a_change(spark):
    h = history_of(spark, [(1, "a^b", "c", T1), (1, "a", "b^c", T2)])
    assert len(versions(h)) == 1


def test_source_name_is_not_part_of_identity(spark):
    root = new_run_folder(spark, "test")
    first = ChangeCapture(spark, root, SPEC)
    first.load(build_extract(exports(spark, [(1, "a", "b", T1)]), SPEC, T1), T1)
    other = CaptureSpec(columns=SPEC.columns, key=SPEC.key, attributes=SPEC.attributes, source_name="OTHER")
    second = ChangeCapture(spark, root, other)
    appended = second.load(build_extract(exports(spark, [(1, "a", "b", T2)]), other, T2), T2)
    assert appended.count() == 0


def test_empty_history_stores_every_row_and_keys_start_at_first_value(spark):
    h = history_of(spark, [(i, str(i), None, T1) for i in range(50)])
    sks = sorted(r.sk for r in h.read().collect())
    assert sks == list(range(1_000_000, 1_000_050))


def test_reloading_appends_nothing(spark):
    root = new_run_folder(spark, "test")
    capture = ChangeCapture(spark, root, SPEC)
    extract = build_extract(exports(spark, [(1, "a", "b", T1), (2, "c", None, T1)]), SPEC, T1)
    assert capture.load(extract, T1).count() == 2
    assert capture.load(extract, T1).count() == 0
    later = build_extract(exports(spark, [(1, "a", "b", T2), (2, "c", None, T2)]), SPEC, T2)
    assert capture.load(later, T2).count() == 0
    assert capture.history.read().count() == 2


def test_an_older_load_is_refused(spark):
    root = new_run_folder(spark, "test")
    capture = ChangeCapture(spark, root, SPEC)
    capture.load(build_extract(exports(spark, [(1, "a", "b", T2)]), SPEC, T2), T2)
    with pytest.raises(LateLoad):
        capture.load(build_extract(exports(spark, [(1, "z", "b", T1)]), SPEC, T1), T1)


def test_a_table_is_never_replaced_by_another_layout(spark):
    root = new_run_folder(spark, "test")
    capture = ChangeCapture(spark, root, SPEC)
    capture.load(build_extract(exports(spark, [(1, "a", "b", T1)]), SPEC, T1), T1)
    other = CaptureSpec(columns=SPEC.columns, key=SPEC.key, attributes=("b", "a"), source_name="FO")
    with pytest.raises(SpecMismatch):
        ChangeCapture(spark, root, other).create(build_extract(exports(spark, [(1, "a", "b", T1)]), other, T1))
    assert HistoryTable(spark, root).read().count() == 1


def test_ties_are_all_current_and_as_of_keeps_them(spark):
    rows = spark.createDataFrame(
        [(1, "k", T1), (2, "k", T2), (3, "k", T2), (4, "j", T1)], "sk bigint, key_hash string, load_date timestamp_ntz"
    )
    flags = {r.sk: r.current_version for r in flag_current(rows).collect()}
    assert flags == {1: "N", 2: "Y", 3: "Y", 4: "Y"}
    assert sorted(r.sk for r in as_of(rows, T2).collect()) == [2, 3, 4]
    assert sorted(r.sk for r in as_of(rows, T1).collect()) == [1, 4]
    assert as_of(rows, datetime(2023, 12, 31)).count() == 0
    dates = {r.sk: r.terminate_date for r in type2_intervals(rows).collect()}
    assert dates == {1: T2, 2: None, 3: None, 4: None}


def test_null_keys_keep_their_rows_in_the_flag(spark):
    rows = spark.createDataFrame([(1, None, T1), (2, None, T2)], "sk bigint, key_hash string, load_date timestamp_ntz")
    flags = {r.sk: r.current_version for r in flag_current(rows).collect()}
    assert flags == {1: "N", 2: "Y"}


def test_rows_of_one_load_are_stored_even_if_their_texts_are_equal(spark):
    spec = CaptureSpec(columns=("id", "a", "b"), key=("id",), attributes=("a", "b"), source_name="FO", unique_per_load=False)
    h = history_of(spark, [(1, None, "x", T1), (1, "", "x", T1), (1, "q", "x", T1)], spec)
    assert h.read().count() == 3
    assert sorted((r.a for r in first_of_equal_texts(h.read(), spec).collect()), key=str) == [None, "q"]


def test_backfill_equals_loading_one_by_one(spark):
    rows = [(i % 7, str(i % 3), None if i % 5 == 0 else "v", t) for i in range(60) for t in (T1, T2, T3) if (i + t.day) % 4]
    df = exports(spark, rows).dropDuplicates(["id", "snapshot_at"])
    loaded = capture_exports(spark, new_run_folder(spark, "test"), df, SPEC).read()
    single = backfill(build_extract(df, SPEC, F.col("snapshot_at")), SPEC)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, single.collect()))


def test_late_export_rebuild_matches_in_order_loading(spark):
    df = exports(spark, [(1, "A", None, T1), (1, "B", None, T2), (2, "C", None, T2), (1, "C", None, T3), (2, "C", None, T3)])
    root = new_run_folder(spark, "test")
    capture = ChangeCapture(spark, root, SPEC)

    def extract(t):
        return build_extract(df.filter(F.col("snapshot_at") == t), SPEC, t)

    capture.replay([T1, T3], extract)
    kept = {r.sk for r in capture.history.read().filter(F.col("load_date") == T1).collect()}
    capture.rebuild_from(T2, [T1, T2, T3], extract)
    got = sorted((r.id, r.a, r.load_date) for r in capture.history.read().collect())
    assert got == [(1, "A", T1), (1, "B", T2), (1, "C", T3), (2, "C", T2)]
    sks = [r.sk for r in capture.history.read().collect()]
    assert len(set(sks)) == len(sks)
    assert kept <= set(sks)
