"""Temporal reads of a history: current flag, point-in-time state, type-2 dates.

A history holds one row per captured version and no end dates; these readers
derive them.  The latest version of a key is found with an aggregation (the
largest load time per key) joined back, not with a window over all of a key's
rows, so a key with a very deep history is combined map-side and split by AQE's
skew-join handling instead of landing whole in one task.  Windows run only over
distinct ``(key, load_date)`` pairs, whose number per key is bounded by the
number of loads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import ntz


def lookup_keys(history: DataFrame, key: str, values: Iterable, key_hash: str | None = None) -> DataFrame:
    """Rows of a history (or a view of it) for the given key values.

    Repeated and unknown values are harmless.  For an MD5-keyed history, the
    filter also lists the values' key hashes, so a history clustered by
    ``key_hash`` skips every row group whose hash range holds none of them.
    """
    wanted = sorted({v for v in values if v is not None})
    cond = F.col(key).isin(wanted)
    if key_hash is not None:
        digests = [hashlib.md5(str(v).encode("utf-8")).hexdigest().upper() for v in wanted]
        cond = cond & F.col(key_hash).isin(digests)
    return history.filter(cond)


def _join_on(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    cond = left[key].eqNullSafe(right[f"_r_{key}"])
    return left.join(right, cond, how).drop(f"_r_{key}")


def latest_load(history: DataFrame, key: str = "key_hash", load: str = "load_date") -> DataFrame:
    """One row per key with its greatest load time (``_latest``)."""
    return history.groupBy(F.col(key).alias(f"_r_{key}")).agg(F.max(load).alias("_latest"))


def flag_current(
    history: DataFrame,
    key: str = "key_hash",
    load: str = "load_date",
    flag: str = "current_version",
) -> DataFrame:
    """Every row, plus ``'Y'`` on rows at their key's latest load time, else ``'N'``.

    Rows tied at the latest load time are all ``'Y'``.
    """
    joined = _join_on(history, latest_load(history, key, load), key, "inner")
    mark = F.when(F.col(load) == F.col("_latest"), F.lit("Y")).otherwise(F.lit("N"))
    return joined.select(*history.columns, mark.alias(flag))


def as_of(
    history: DataFrame,
    at: datetime | str | Column,
    key: str = "key_hash",
    load: str = "load_date",
) -> DataFrame:
    """Rows current at ``at``: the cut-off is applied first, ties are all kept.

    The time filter sits below the aggregation, so it is pushed into the scan.
    """
    kept = history.filter(F.col(load) <= ntz(at))
    latest = latest_load(kept, key, load)
    cond = kept[key].eqNullSafe(latest[f"_r_{key}"]) & (kept[load] == latest["_latest"])
    return kept.join(latest, cond, "left_semi")


def next_load(history: DataFrame, key: str = "key_hash", load: str = "load_date") -> DataFrame:
    """Distinct ``(key, load)`` pairs with the key's next later load time."""
    dates = history.select(F.col(key).alias(f"_r_{key}"), F.col(load).alias("_load")).distinct()
    w = Window.partitionBy(f"_r_{key}").orderBy("_load")
    return dates.withColumn("_next", F.lead("_load").over(w))


def type2_intervals(
    history: DataFrame,
    key: str = "key_hash",
    load: str = "load_date",
) -> DataFrame:
    """Every row plus ``effective_date`` (its load) and ``terminate_date``.

    ``terminate_date`` is the smallest later load time of the same key, NULL for
    the newest; rows of one key loaded together share their dates.  Intervals
    are half open, ``[effective_date, terminate_date)``.
    """
    nxt = next_load(history, key, load)
    cond = history[key].eqNullSafe(nxt[f"_r_{key}"]) & (history[load] == nxt["_load"])
    return history.join(nxt, cond, "inner").select(
        *history.columns,
        F.col(load).alias("effective_date"),
        F.col("_next").alias("terminate_date"),
    )


def close_on_removal(
    intervals: DataFrame,
    removals: DataFrame,
    row_id: str,
    key: str,
    removed_at: str = "removed_at",
) -> DataFrame:
    """End an interval at the key's first removal after it began, if earlier.

    ``removals`` holds ``(key, removed_at)``; per key it has at most one row per
    export, so the range condition inside the key join stays small.
    """
    r = removals.select(F.col(key).alias("_rk"), F.col(removed_at).alias("_removed"))
    firsts = (
        intervals.select(row_id, key, "effective_date")
        .join(r, (F.col(key) == F.col("_rk")) & (F.col("_removed") > F.col("effective_date")))
        .groupBy(F.col(row_id).alias("_rid"))
        .agg(F.min("_removed").alias("_first_removal"))
    )
    joined = intervals.join(firsts, intervals[row_id] == firsts["_rid"], "left")
    return joined.select(
        *[c for c in intervals.columns if c != "terminate_date"],
        F.least(F.col("terminate_date"), F.col("_first_removal")).alias("terminate_date"),
    )


def export_sequence(times: DataFrame, column: str) -> DataFrame:
    """Distinct export times numbered 1, 2, ... in time order (``seq``).

    The window has no partition key, but it runs over the distinct export times
    only - one row per delivered export.
    """
    distinct = times.select(column).distinct()
    return distinct.withColumn("seq", F.row_number().over(Window.orderBy(column)))


def states_at(intervals: DataFrame, exports: DataFrame, column: str = "state_at") -> DataFrame:
    """One row per interval and export time inside it: the state at every export.

    ``exports`` holds ``(column, seq)`` from :func:`export_sequence`, and interval
    bounds must be export times, as they are for histories built from exports.
    Each interval is expanded to the export positions it covers with an
    equi-join and ``explode``, so no pair outside an interval is ever formed.
    """
    starts = exports.select(F.col(column).alias("_s_t"), F.col("seq").alias("_s_seq"))
    ends = exports.select(F.col(column).alias("_e_t"), F.col("seq").alias("_e_seq"))
    last_seq = exports.agg(F.max("seq")).first()[0] or 0
    with_seq = intervals.join(starts, intervals["effective_date"] == starts["_s_t"]).join(
        ends, intervals["terminate_date"] == ends["_e_t"], "left"
    )
    upper = F.coalesce(F.col("_e_seq") - 1, F.lit(last_seq))
    expanded = with_seq.withColumn("seq", F.explode(F.sequence(F.col("_s_seq"), upper)))
    return expanded.join(exports, "seq").drop("_s_t", "_s_seq", "_e_t", "_e_seq", "seq")
