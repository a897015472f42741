"""Reports and invariant checks over a history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.spec import CaptureSpec


def rows_per_load(history: DataFrame, column: str = "rows_captured") -> DataFrame:
    """Captured rows per load time; a load that captured nothing has no row."""
    return history.groupBy("load_date").agg(F.count(F.lit(1)).alias(column))


def version_depth(history: DataFrame, key: str) -> DataFrame:
    """How many keys have exactly n stored versions, per n."""
    per_key = history.groupBy(key).agg(F.count(F.lit(1)).alias("versions"))
    return per_key.groupBy("versions").agg(F.count(F.lit(1)).alias("keys"))


def deepest_keys(history: DataFrame, key: str, n: int = 100) -> DataFrame:
    """The ``n`` keys with the most versions, ties to the smaller key (a top-k report)."""
    per_key = history.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("load_date").alias("first_load"),
        F.max("load_date").alias("last_load"),
    )
    return per_key.orderBy(F.col("versions").desc(), F.col(key).asc()).limit(n)


def integrity_violations(history: DataFrame, spec: CaptureSpec, expected_key_hash) -> DataFrame:
    """Counts of broken history invariants, one row per rule, always all rules.

    ``expected_key_hash`` is the key fingerprint expression recomputed from the
    business key, to catch rows whose stored key hash disagrees with it.
    """
    sk, kh, ah = spec.sk_column, spec.key_hash_column, spec.attr_hash_column
    required = [sk, "load_date", "source_name", kh, ah]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    form = r"^[0-9A-F]{32}$"
    bad_form = ~F.coalesce(F.col(kh).rlike(form) & F.col(ah).rlike(form), F.lit(False))
    per_row = history.agg(
        F.count_if(any_null).alias("null_required"),
        F.count_if(bad_form).alias("bad_hash_form"),
        F.count_if(~F.col(kh).eqNullSafe(expected_key_hash)).alias("key_hash_mismatch"),
    ).selectExpr(
        "stack(3, 'null_required', null_required, 'bad_hash_form', bad_hash_form, "
        "'key_hash_mismatch', key_hash_mismatch) as (rule, violations)"
    )
    dup_sk = (
        history.filter(F.col(sk).isNotNull())
        .groupBy(sk)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("violations"))
        .select(F.lit("duplicate_sk").alias("rule"), "violations")
    )
    dup_version = (
        history.groupBy(kh, ah)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count_if(F.col("_n") > 1).alias("violations"))
        .select(F.lit("duplicate_version").alias("rule"), "violations")
    )
    return dup_sk.unionByName(per_row).unionByName(dup_version).select(
        "rule", F.col("violations").cast("bigint").alias("violations")
    )


def stored_history_violations(history: DataFrame, spec: CaptureSpec, key: str) -> DataFrame:
    """What is wrong with a stored history whose key fingerprints cannot be recomputed.

    One row per rule, always all rules.  Repeats of a whole row count for surrogate keys and
    missing values only.
    """
    sk, kh, ah = spec.sk_column, spec.key_hash_column, spec.attr_hash_column
    missing = F.greatest(*[F.col(c).isNull() for c in (sk, "load_date", "source_name", kh, ah)])
    nulls = history.agg(F.count_if(missing).alias("violations")).select(F.lit("null_required").alias("rule"), "violations")

    def several(rule: str, rows: DataFrame, group: list[str]) -> DataFrame:
        """Groups with more than one of the rows."""
        per_group = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
        return per_group.agg(F.count_if(F.col("_n") > 1).alias("violations")).select(F.lit(rule).alias("rule"), "violations")

    distinct = lambda *columns: history.select(*columns).dropna().distinct()
    return (
        nulls.unionByName(several("duplicate_sk", history.select(sk).dropna(), [sk]))
        .unionByName(several("duplicate_version", distinct(kh, ah, "load_date"), [kh, ah]))
        .unionByName(several("split_key", distinct(key, kh), [key]))
        .unionByName(several("shared_key", distinct(key, kh), [kh]))
        .select("rule", F.col("violations").cast("bigint").alias("violations"))
    )


def hidden_changes(rows: DataFrame, history: DataFrame, key: str, attr_hash: str, columns: Sequence[str], at: str) -> DataFrame:
    """Source rows whose fingerprint is stored with other values.

    A row whose ``(key, attr_hash)`` is in the history but whose attribute values
    differ from the stored row's (compared exactly) is a change the fingerprint
    cannot see.
    """
    stored = history.select(
        F.col(key).alias("_k"),
        F.col(attr_hash).alias("_h"),
        F.col("load_date").alias("stored_load_date"),
        *[F.col(c).alias(f"_s_{c}") for c in columns],
    )
    joined = rows.join(stored, (rows[key] == stored["_k"]) & (rows[attr_hash] == stored["_h"]))
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    return joined.filter(differs).select(key, at, attr_hash, "stored_load_date")


def shared_fingerprints(rows: DataFrame, group: Sequence[str], fingerprint: str, value: str, kind: str) -> DataFrame:
    """Fingerprints shared by two or more distinct inputs, within ``group``.

    Counting is two-stage (distinct inputs first, then per fingerprint), so one
    very common fingerprint is combined map-side.
    """
    distinct = rows.select(*group, fingerprint, value).distinct()
    per_hash = distinct.groupBy(*group, fingerprint).agg(F.count(F.lit(1)).alias("_inputs"))
    shared = per_hash.filter(F.col("_inputs") > 1)
    return shared.groupBy(fingerprint).agg(F.sum("_inputs").alias("inputs")).select(
        F.lit(kind).alias("kind"),
        F.col(fingerprint).cast("string").alias("hash"),
        F.col("inputs").cast("bigint").alias("inputs"),
    )


def key_count_series(history: DataFrame, times: DataFrame, key: str, time_column: str = "at") -> DataFrame:
    """At every export time: current keys, stored versions and versions loaded then.

    ``times`` holds one row per export time (``time_column``).  Everything is
    reduced to one row per load time before the running sums, so the window runs
    over export times only.
    """
    first_loads = history.groupBy(key).agg(F.min("load_date").alias("_t"))
    new_keys = first_loads.groupBy("_t").agg(F.count(F.lit(1)).alias("_new_keys"))
    loaded = history.groupBy(F.col("load_date").alias("_t")).agg(F.count(F.lit(1)).alias("_loaded"))
    per_time = (
        times.select(F.col(time_column).alias("_t"))
        .join(new_keys, "_t", "full")
        .join(loaded, "_t", "full")
        .na.fill(0, ["_new_keys", "_loaded"])
    )
    running = Window.orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = per_time.select(
        F.col("_t").alias(time_column),
        F.sum("_new_keys").over(running).cast("bigint").alias("current_keys"),
        F.sum("_loaded").over(running).cast("bigint").alias("versions_stored"),
        F.col("_loaded").cast("bigint").alias("versions_loaded"),
    )
    return series.join(times.select(time_column), time_column, "left_semi")
