"""Erasing keys from a stored history, as data protection demands."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import ntz
from tidemark.plans.job_exports import export_times
from tidemark.plans.layout import loads_in
from tidemark.sources.store import HistoryTable, LoadEntry, MetaLog
from tidemark.spec import CaptureSpec

ERASURE_SCHEMA = T.StructType(
    [
        T.StructField("keys_erased", T.LongType(), False),
        T.StructField("rows_erased", T.LongType(), False),
        T.StructField("erased_at", T.TimestampNTZType(), False),
    ]
)


def departed_keys(history: DataFrame, exports: DataFrame, key: str, n: int, export: str = "snapshot_at") -> DataFrame:
    """The keys of ``history`` that none of the latest ``n`` exports holds; none if there are no more than ``n``."""
    times = export_times(exports)
    keys = history.select(key).distinct()
    if n < 1 or len(times) <= n:
        return keys.limit(0)
    recent = exports.filter(F.col(export) >= ntz(times[-n])).select(key)
    return keys.join(recent, key, "left_anti")


def erase_keys(history: HistoryTable, root: str, gone: DataFrame, spec: CaptureSpec) -> HistoryTable:
    """Copy a history to the folder ``root`` without the keys in ``gone``, archived versions included.

    All other rows keep their values, surrogate keys and loads, and loads continue on the copy: an erased
    key that returns is captured like a new one, and no surrogate key is given out again.  The copy's
    table ``erasures`` counts what was left out and names nobody.  Rows become visible together, once all
    are written; a copy that stopped before can be made again.  The old table stays as it is: whoever
    owns its folder removes it after readers and loads have moved.
    """
    new = HistoryTable(history.spark, root)
    new.create(history.schema, list(spec.key), list(spec.attributes), spec.hash_kind, history.declared_not_null)
    live, archived = history.visible_loads(), history.archived_loads()
    if new.visible_loads() or not live:
        return new
    key = gone.columns
    gone = gone.distinct().checkpoint()

    def copied(loads: list[LoadEntry], folder: str, load_no: int) -> list[LoadEntry]:
        new.write_rows(history.read(loads).join(gone, key, "left_anti"), folder)
        once = {(e.source_name, e.load_date): e for e in loads}
        return loads_in(new, folder, list(once.values()), load_no)

    kept = copied(live, "data/kept", 1)
    kept[-1] = replace(kept[-1], last_sk=history.max_sk())  # the old log also knows keys of loads since withdrawn
    stored = copied(archived, "data/kept-archive", len(kept) + 1) if archived else []
    erased = history.read(live + archived).join(gone, key, "left_semi").agg(F.count_distinct(*key), F.count("*")).first()
    log = MetaLog(history.spark, f"{new.root}/erasures", ERASURE_SCHEMA)
    if not log.rows():
        log.append([(*erased, datetime.now().replace(microsecond=0))])
    new.commit(kept, archived=[e for e in stored if e.rows_written])
    return new
