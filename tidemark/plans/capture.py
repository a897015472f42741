"""Loading extracts into a history table.

A load compares an extract with the history, numbers the unseen versions and
appends them; see :class:`tidemark.sources.store.HistoryTable` for how a load
becomes visible.  :func:`backfill` computes, in one pass over many exports, the
exact history (surrogate keys included) that loading them one by one produces.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.time import ntz
from tidemark.operators.changes import detect_changes, detect_changes_from_latest
from tidemark.operators.keys import assign_surrogate_keys
from tidemark.operators.stamp import build_extract
from tidemark.sources.store import HistoryTable, LoadEntry
from tidemark.spec import CaptureSpec


class LateLoad(ValueError):
    """A load is older than the history's latest load; use a rebuild instead."""


def _history_rows(numbered: DataFrame, spec: CaptureSpec) -> DataFrame:
    return numbered.select(
        spec.sk_column,
        *spec.columns,
        "load_date",
        "source_name",
        spec.key_hash_column,
        F.col(spec.extract_attr_hash).alias(spec.attr_hash_column),
    )


def unseen_versions(extract: DataFrame, history: DataFrame, spec: CaptureSpec, compare: str = "all") -> DataFrame:
    """The rows a load appends, before numbering.

    They are compared with the history, not with each other: different rows of one key are all
    appended, even if they share one hash text.
    """
    if compare == "all":
        return detect_changes(extract, history, spec)
    if compare == "latest":
        return detect_changes_from_latest(extract, history, spec)
    raise ValueError(f"compare must be 'all' or 'latest', not {compare!r}")


def number_versions(delta: DataFrame, spec: CaptureSpec, start: int, load_column: str | None = None) -> DataFrame:
    order = [spec.key_hash_column, spec.extract_attr_hash]
    numbered = assign_surrogate_keys(delta, spec.sk_column, start, order, spec.hash_kind, load_column)
    return _history_rows(numbered, spec)


class ChangeCapture:
    """Loads extracts of one source into one history table."""

    def __init__(self, spark: SparkSession, root: str, spec: CaptureSpec, compare: str = "all"):
        self.spark = spark
        self.spec = spec
        self.compare = compare
        self.history = HistoryTable(spark, root)

    def create(self, extract: DataFrame) -> bool:
        """Create the empty history: ``sk`` followed by the extract's columns."""
        if self.history.exists():
            schema = self.history.schema
        else:
            schema = number_versions(extract, self.spec, self.spec.first_sk).schema
        return self.history.create(
            schema,
            list(self.spec.key),
            list(self.spec.attributes),
            self.spec.hash_kind,
            self.spec.not_null,
        )

    def next_start(self) -> int:
        top = self.history.max_sk()
        return self.spec.first_sk if top is None else top + 1

    def _stage(self, extract: DataFrame, base: list[LoadEntry], load_date: datetime, load_no: int, start: int) -> LoadEntry:
        base = base + self.history.archived_loads()
        # The delta feeds both the bucket counts and the numbered rows: compute it once.
        if base:
            with self.history.in_buckets(base) as stored:
                delta = unseen_versions(extract, stored, self.spec, self.compare).checkpoint()
        else:
            delta = extract.checkpoint()  # nothing is stored yet, so every version is unseen
        n = delta.count()
        known = (n, start, start + n - 1) if n else (0, None, None)
        return self.history.stage(number_versions(delta, self.spec, start), load_no, load_date, known, self.spec.source_name)

    def _own_loads(self) -> list[LoadEntry]:
        """Visible loads of this capture's source; several sources may share a history."""
        return [e for e in self.history.visible_loads() if e.source_name in (None, self.spec.source_name)]

    def is_loaded(self, load_date: datetime) -> bool:
        return any(e.load_date == load_date for e in self._own_loads())

    def check_time(self, load_date: datetime) -> None:
        """Refuse a load time before the latest load, unless it was loaded already."""
        times = [e.load_date for e in self.history.visible_loads()]
        if times and load_date < times[-1] and not self.is_loaded(load_date):
            raise LateLoad(f"load {load_date} is older than the latest load {times[-1]}")

    def load(self, extract: DataFrame, load_date: datetime) -> DataFrame:
        """Append the extract's unseen versions as one load; return them.

        Loading the same load time again appends nothing.  A load older than the
        latest one is refused: it would be compared with versions from its future.
        """
        self.create(extract)
        visible = self.history.visible_loads()
        if self.is_loaded(load_date):
            return self.spark.createDataFrame([], self.history.schema)
        self.check_time(load_date)
        entry = self._stage(extract, visible, load_date, self.history.next_load_no(), self.next_start())
        self.history.commit([entry])
        return self.history.read([entry])

    def replay(self, load_times: Sequence[datetime], extract_for: Callable[[datetime], DataFrame]) -> HistoryTable:
        """Load every time in ascending order, skipping loads already logged.

        A restart resumes after the last logged load.
        """
        for t in sorted(load_times):
            if not self.is_loaded(t):
                self.load(extract_for(t), t)
        return self.history

    def _unarchive(self) -> None:
        archived, next_no = self.history.archived_loads(), self.history.next_load_no()
        if archived:
            back = [replace(e, load_no=next_no + i) for i, e in enumerate(archived)]
            self.history.commit(back, retired=[e.load_no for e in archived])

    def withdraw(self, t: datetime, extract_for: Callable[[datetime], DataFrame]) -> list[LoadEntry]:
        """Take the load of export ``t`` back out and redo the later ones; return those.

        A version first seen in ``t`` moves to the next export that holds it.  An export that is not
        loaded changes nothing, and a withdrawn one can be loaded again by :meth:`rebuild_from`.
        """
        times = [e.load_date for e in self._own_loads()]
        return self.rebuild_from(t, [u for u in times if u != t], extract_for) if t in times else []

    def rebuild_from(self, t: datetime, load_times: Sequence[datetime], extract_for: Callable[[datetime], DataFrame]) -> list[LoadEntry]:
        """Take in a late export ``t``: redo every load from ``t`` onward.

        Loads before ``t`` keep their rows and keys.  The redone loads are staged
        under new load numbers, each compared with the kept loads plus the redone
        ones before it; then a single log entry retires the replaced loads and
        publishes the new ones, so readers switch from the old history to the
        repaired one in one step.  Archived versions return to the history first, as one of them
        can become current again.
        """
        self._unarchive()
        visible = self.history.visible_loads()
        retired = [e.load_no for e in self._own_loads() if e.load_date >= t]
        kept = [e for e in visible if e.load_no not in retired]
        times = sorted({u for u in load_times if u >= t})
        load_no = self.history.next_load_no()
        start = self.next_start()
        staged: list[LoadEntry] = []
        for u in times:
            entry = self._stage(extract_for(u), kept + staged, u, load_no, start)
            staged.append(entry)
            load_no += 1
            if entry.last_sk is not None:
                start = entry.last_sk + 1
        self.history.commit(staged, retired)
        return staged


def backfill(
    extracts: DataFrame, spec: CaptureSpec, compare: str = "all", materialize: bool = True, last_column: str | None = None
) -> DataFrame:
    """The history that loading ``extracts`` export by export would build.

    ``extracts`` holds many exports at once, told apart by ``load_date``.  With
    ``compare='all'`` each fingerprint pair is kept at its earliest load; with
    ``'latest'`` a row is kept when it differs from its key's previous row
    (``spec.unique_per_load`` must hold).  Surrogate keys are numbered exactly as
    the one-by-one loads number them.  With ``materialize`` the result is
    checkpointed, so readers that use it several times compute it once.

    ``last_column`` leaves out the business columns after it, once they are fingerprinted, so readers
    of the leading ones move less.  The rows stay the same: of equal fingerprint pairs in one load,
    the smallest row is kept, compared column by column.
    """
    if last_column is not None:
        spec = replace(spec, columns=spec.columns[: spec.columns.index(last_column) + 1])
        extracts = extracts.select(*spec.extract_columns)
    kh, ah = spec.key_hash_column, spec.extract_attr_hash
    if compare == "all":
        rest = [c for c in extracts.columns if c not in (kh, ah, "load_date")]
        firsts = extracts.groupBy(kh, ah).agg(F.min(F.struct("load_date", *rest)).alias("_row"))
        rows = firsts.select(
            *[F.col(f"_row.{c}").alias(c) if c not in (kh, ah) else F.col(c) for c in extracts.columns]
        )
    elif compare == "latest":
        if not spec.unique_per_load:
            raise ValueError("comparing with the latest version needs one row per key and load")
        w = Window.partitionBy(kh).orderBy("load_date")
        prev = F.lag(ah).over(w)
        rows = extracts.withColumn("_prev", prev).filter(F.col("_prev").isNull() | (F.col("_prev") != F.col(ah))).drop("_prev")
    else:
        raise ValueError(f"compare must be 'all' or 'latest', not {compare!r}")
    # The kept rows feed both the bucket counts and the numbered rows: compute them once.
    numbered = number_versions(rows.checkpoint(), spec, spec.first_sk, load_column="load_date")
    return numbered.checkpoint() if materialize else numbered


def capture_exports(
    spark: SparkSession,
    root: str,
    exports: DataFrame,
    spec: CaptureSpec,
    export: str = "snapshot_at",
    compare: str = "all",
) -> HistoryTable:
    """Load every export of a source table, in time order, into ``root``.

    ``exports`` holds the source columns of ``spec`` plus the export time.  It is
    the generic form of the job and person loads, for sources whose exports need
    no validation.
    """
    capture = ChangeCapture(spark, root, spec, compare)
    times = sorted(r[0] for r in exports.select(export).distinct().collect())
    capture.replay(times, lambda t: build_extract(exports.filter(F.col(export) == ntz(t)), spec, t))
    return capture.history
