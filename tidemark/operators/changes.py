"""Change detection between an extract and a history, and between exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.temporal import export_sequence, latest_load
from tidemark.spec import CaptureSpec


def history_pairs(history: DataFrame, spec: CaptureSpec) -> DataFrame:
    """The two fingerprint columns of a history, named as in the extract.

    Only these two columns are read from the history's files.
    """
    return history.select(
        F.col(spec.key_hash_column),
        F.col(spec.attr_hash_column).alias(spec.extract_attr_hash),
    )


def detect_changes(extract: DataFrame, history: DataFrame, spec: CaptureSpec) -> DataFrame:
    """Extract rows whose fingerprint pair appears nowhere in the history.

    New keys and new versions of known keys are not told apart, and a return to
    any older version is not a change.
    """
    pairs = [spec.key_hash_column, spec.extract_attr_hash]
    return extract.join(history_pairs(history, spec), pairs, "left_anti").select(*extract.columns)


def detect_changes_from_latest(extract: DataFrame, history: DataFrame, spec: CaptureSpec) -> DataFrame:
    """Extract rows that differ from their key's latest stored version.

    Unlike :func:`detect_changes` this also records a return to an older value.
    """
    kh = spec.key_hash_column
    latest = latest_load(history, kh)
    current = history.join(
        latest, (history[kh] == latest[f"_r_{kh}"]) & (history["load_date"] == latest["_latest"]), "left_semi"
    )
    pairs = [kh, spec.extract_attr_hash]
    return extract.join(history_pairs(current, spec), pairs, "left_anti").select(*extract.columns)


def first_of_equal_texts(history: DataFrame, spec: CaptureSpec) -> DataFrame:
    """One row per fingerprint pair: of the earliest load, and of its rows the smallest.

    A load stores different rows of one key even if they share a hash text (NULL versus empty
    text, ``^`` inside values).
    """
    pair = [spec.key_hash_column, spec.attr_hash_column]
    order = ["load_date", *[c for c in history.columns if c not in (*pair, "load_date", spec.sk_column)], spec.sk_column]
    return history.groupBy(*pair).agg(F.min(F.struct(*order)).alias("row")).select(*pair, "row.*").select(*history.columns)


def change_kinds(delta: DataFrame, earlier_keys: DataFrame, key: str) -> DataFrame:
    """Add ``change_kind``: ``'new'`` for keys never seen before, else ``'changed'``."""
    known = earlier_keys.select(F.col(key).alias("_known")).distinct()
    joined = delta.join(known, delta[key] == known["_known"], "left")
    kind = F.when(F.col("_known").isNull(), F.lit("new")).otherwise(F.lit("changed"))
    return joined.select(*delta.columns, kind.alias("change_kind"))


def removals(presence: DataFrame, key: str, export: str) -> DataFrame:
    """Keys present in one export and absent from the next one.

    ``presence`` holds any rows with ``key`` and ``export``; it is reduced to
    distinct pairs first, so the window over a key holds one row per export at most.
    Output: ``key``, ``last_seen_at``, ``removed_at``.
    A key removed, back and removed again gives two rows.
    """
    following = presence.select(F.col(export).alias("_export")).distinct()
    following = following.withColumn("removed_at", F.lead("_export").over(Window.orderBy("_export"))).dropna()
    seen = presence.select(key, export).distinct()
    seen = seen.withColumn("_next_seen", F.lead(export).over(Window.partitionBy(key).orderBy(export)))
    gone = seen.join(following, (seen[export] == following["_export"]) & ~F.col("_next_seen").eqNullSafe(F.col("removed_at")))
    return gone.select(key, F.col(export).alias("last_seen_at"), "removed_at")


def consecutive_differences(
    rows: DataFrame, key: str, export: str, columns: Sequence[str]
) -> DataFrame:
    """Per key present in two consecutive exports, which columns differ.

    Returns ``export`` (the later one), ``key`` and one boolean per column, with
    values compared exactly: NULL versus a value differs, NULL versus NULL not.
    """
    seq = export_sequence(rows, export)
    cur = rows.join(seq, export)
    prev = cur.select(
        F.col(key).alias("_pk"),
        (F.col("seq") + 1).alias("_pseq"),
        *[F.col(c).alias(f"_p_{c}") for c in columns],
    )
    pairs = cur.join(prev, (cur[key] == prev["_pk"]) & (cur["seq"] == prev["_pseq"]))
    return pairs.select(
        export, key, *[(~F.col(c).eqNullSafe(F.col(f"_p_{c}"))).alias(c) for c in columns]
    )
