"""Physical layout of a history: one folder for many loads, rows of one key together."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.fingerprint import attr_fingerprint
from tidemark.functions.time import ntz
from tidemark.operators.temporal import as_of, type2_intervals
from tidemark.sources.store import HistoryTable, LoadEntry, MetaLog
from tidemark.spec import CaptureSpec

COMPACTION_SCHEMA = T.StructType(
    [
        T.StructField("folder", T.StringType(), False),
        T.StructField("files_before", T.LongType(), False),
        T.StructField("files_after", T.LongType(), False),
        T.StructField("compacted_at", T.TimestampNTZType(), False),
    ]
)


def stored_as_of(history: HistoryTable, at: datetime) -> DataFrame:
    """The rows current at ``at``.  The load log names the files to read: those of later loads stay closed."""
    return as_of(history.read(history.visible_loads(at)), at, history.hash_columns[0])


def _rewrite(history: HistoryTable, loads: list[LoadEntry], rows: DataFrame) -> list[LoadEntry]:
    """Write the loads' rows, sorted within a key, to one new folder that readers do not see yet."""
    next_no = history.next_load_no()
    folder = f"data/merged-{next_no}"
    history.write_rows(rows, folder)
    return [
        replace(e, load_no=next_no + i, folder=folder) for i, e in enumerate(loads)
    ]


def cluster_history(history: HistoryTable) -> list[LoadEntry]:
    """Rewrite the visible loads as one folder in which a key's versions sit together.

    All versions of a key, whatever load they came with, land in one file, sorted by
    ``(key_hash, attr_hash)``.  The loads stay apart in the log: a later rebuild can still
    retire single ones, whose rows readers then skip by load time.  One log entry
    swaps every load over to the new folder, so readers see the old layout until the new
    one is complete.  Rows and surrogate keys are unchanged.
    """
    loads = history.visible_loads()
    if not any(e.rows_written for e in loads):
        return []
    moved = _rewrite(history, loads, history.read(loads))
    history.commit(moved, retired=[e.load_no for e in loads])
    return moved


def compact_history(history: HistoryTable) -> tuple[int, int]:
    """Merge the files of all loads into one for each bucket; return their number before and after.

    Readers switch to them only
    if they are fewer, and only once they are complete.  Both numbers are kept in the
    history's table ``compactions``.
    """
    loads = history.visible_loads()
    rows = history.read(loads)
    before = len(rows.inputFiles())
    if before < 2 or not any(e.rows_written for e in loads):
        return before, before
    moved = _rewrite(history, loads, rows)
    after = len(history.read(moved).inputFiles())
    if after >= before:
        return before, before
    history.commit(moved, retired=[e.load_no for e in loads])
    log = MetaLog(history.spark, f"{history.root}/compactions", COMPACTION_SCHEMA)
    log.append([(moved[0].folder, before, after, datetime.now().replace(microsecond=0))])
    return before, after


def loads_in(history: HistoryTable, folder: str, loads: list[LoadEntry], next_no: int) -> list[LoadEntry]:
    """Log entries, numbered from ``next_no``, for those of ``loads`` that have rows in ``folder``."""
    rows = history.spark.read.schema(history.schema).parquet(f"{history.root}/{folder}")
    counts = {(r["source_name"], r["load_date"]): r["count"] for r in rows.groupBy("source_name", "load_date").count().collect()}
    known = {e: sum(n for (source, t), n in counts.items() if t == e.load_date and e.source_name in (None, source)) for e in loads}
    return [replace(e, load_no=next_no + i, folder=folder, rows_written=n) for i, (e, n) in enumerate(known.items())]


def archive_history(history: HistoryTable, until: datetime) -> int:
    """Move the versions that were replaced by ``until`` to the archive; return how many moved.

    What stays gives the same states from ``until`` on.  Loads go on comparing with the archive, so a
    key that returns to an archived version is not captured again.  Both parts are written
    first and then swapped in by one log entry: a move that stops before it has changed nothing.
    Loads after ``until`` are neither read nor rewritten.
    """
    loads = history.visible_loads(until)
    key, _ = history.hash_columns
    dated = type2_intervals(history.read(loads), key).withColumn("replaced", F.coalesce(F.col("terminate_date") <= ntz(until), F.lit(False)))
    dated = dated.checkpoint()
    moved = dated.filter("replaced").count()
    if moved:
        next_no = history.next_load_no()
        folders = [f"data/{part}-{next_no}" for part in ("live", "archive")]
        for folder, condition in zip(folders, ("not replaced", "replaced")):
            history.write_rows(dated.filter(condition), folder)
        live = loads_in(history, folders[0], loads, next_no)
        archived = [e for e in loads_in(history, folders[1], loads, next_no + len(live)) if e.rows_written]
        history.commit(live, [e.load_no for e in loads], archived)
    return moved


def rehash_history(history: HistoryTable, root: str, spec: CaptureSpec) -> HistoryTable:
    """Copy a history to the folder ``root`` with fingerprints over the attributes of ``spec``.

    Versions of a key that no longer differ become one: the earliest, with all its values and
    its surrogate key.  The new table records the new attribute list, and its loads appear
    together once all rows are written; the old table is left as it is, so
    readers and loads move over when they name the new folder.
    """
    new = HistoryTable(history.spark, root)
    new.create(history.schema, list(spec.key), list(spec.attributes), spec.hash_kind, history.declared_not_null)
    loads = history.visible_loads()
    if new.visible_loads() or not loads:
        return new
    stored = history.read(loads)
    rows = stored.withColumn(spec.attr_hash_column, attr_fingerprint(stored, spec.attributes, spec.hash_kind))
    pair = [spec.key_hash_column, spec.attr_hash_column]
    rest = ["load_date", spec.sk_column, *[c for c in rows.columns if c not in (*pair, "load_date", spec.sk_column)]]
    first = rows.groupBy(*pair).agg(F.min(F.struct(*rest)).alias("row")).select(*pair, "row.*")
    folder = "data/rehashed"
    new.write_rows(first, folder)
    written = history.spark.read.schema(history.schema).parquet(f"{new.root}/{folder}").groupBy("load_date").count()
    counts = {r["load_date"]: r["count"] for r in written.collect()}
    # the old key ranges stay in the log, so that no key is given out again
    new.commit([replace(e, rows_written=counts.get(e.load_date, 0), folder=folder) for e in loads])
    return new
