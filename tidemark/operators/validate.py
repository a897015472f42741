"""Source validation: constraint counts, quarantine verdicts and valid rows.

The source declares a key that is unique within one export, NOT NULL columns and
maximum text widths.  Parquet enforces none of them, so every load validates
its export first.  Exact repeated rows count once; a key with two or more
distinct rows in one export is quarantined whole, because there is no way to
tell which one is right.

All counting is done with aggregations (map-side partial aggregation), not
windows, so one hot key or one heavily repeated row never lands in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ExportRules:
    """Declared constraints of a source delivered as full exports."""

    key: str
    export: str = "snapshot_at"
    required: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)


JOB_RULES = ExportRules(key="job_id", required=("attr_2",), max_length={"attr_2": 100})


def _payload(df: DataFrame, rules: ExportRules) -> list[str]:
    return [c for c in df.columns if c not in (rules.key, rules.export)]


def _verdict(rules: ExportRules, conflicting: Column) -> Column:
    verdict = F.when(conflicting, F.lit("conflicting_key"))
    for c in rules.required:
        verdict = verdict.when(F.col(c).isNull(), F.lit(f"null_{c}"))
    for c, n in rules.max_length.items():
        verdict = verdict.when(F.char_length(c) > n, F.lit(f"{c}_too_long"))
    return verdict.otherwise(F.lit("valid"))


def quarantine(snapshot: DataFrame, rules: ExportRules) -> DataFrame:
    """One row per distinct source row: its columns, ``repeats`` and ``verdict``.

    A key conflicts when it has more rows than the copies of one row.  Summing ``repeats`` lets both
    sides of the join read the same grouped rows, so the export is scanned and shuffled once.
    """
    cols = snapshot.columns
    distinct = snapshot.groupBy(*cols).agg(F.count(F.lit(1)).alias("repeats"))
    per_key = distinct.groupBy(rules.export, rules.key).agg(F.sum("repeats").alias("_key_rows"))
    named = per_key.select(F.col(rules.export).alias("_export"), F.col(rules.key).alias("_key"), "_key_rows")
    joined = distinct.join(named, F.col(rules.export).eqNullSafe(F.col("_export")) & F.col(rules.key).eqNullSafe(F.col("_key")))
    return joined.select(*cols, "repeats", _verdict(rules, F.col("_key_rows") > F.col("repeats")).alias("verdict"))


def valid_rows(snapshot: DataFrame, rules: ExportRules) -> DataFrame:
    """The rows every load uses: one per key and export, passing all checks.

    A key is valid in an export when all its rows are equal, which is tested by
    comparing the smallest and largest row per key: one aggregation with a
    map-side combine, no join back.
    """
    payload = _payload(snapshot, rules)
    row = F.struct(*payload)
    grouped = snapshot.groupBy(rules.export, rules.key).agg(
        F.min(row).alias("_lo"), F.max(row).alias("_hi")
    )
    single = grouped.filter(F.col("_lo").eqNullSafe(F.col("_hi")))
    rows = single.select(*[F.col(f"_lo.{c}").alias(c) if c in payload else F.col(c) for c in snapshot.columns])
    ok = F.lit(True)
    for c in rules.required:
        ok = ok & F.col(c).isNotNull()
    for c, n in rules.max_length.items():
        ok = ok & (F.char_length(c) <= n)
    return rows.filter(ok)


def constraint_counts(snapshot: DataFrame, rules: ExportRules, not_null: Sequence[str]) -> DataFrame:
    """Violations per export and rule; every rule appears for every export.

    ``duplicate_key`` counts key values with more than one row (repeats included),
    ``null_<c>`` rows where ``c`` is NULL and ``<c>_too_long`` rows over the width.
    """
    e, k = rules.export, rules.key
    row_rules = {f"null_{c}": F.col(c).isNull() for c in not_null}
    row_rules.update({f"{c}_too_long": F.char_length(c) > n for c, n in rules.max_length.items()})
    per_row = snapshot.groupBy(e).agg(
        *[F.count_if(cond).alias(name) for name, cond in row_rules.items()]
    )
    dup = (
        snapshot.filter(F.col(k).isNotNull())
        .groupBy(e, k)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(e)
        .agg(F.count_if(F.col("_n") > 1).alias("duplicate_key"))
    )
    wide = per_row.join(dup, e, "left")
    names = ["duplicate_key", *row_rules]
    stack = ", ".join(f"'{n}', coalesce({n}, 0L)" for n in names)
    return wide.selectExpr(e, f"stack({len(names)}, {stack}) as (rule, violations)")


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """How badly a declared key fails: one row per rule.

    ``duplicate_key`` - key values held by more than one row; ``rows_in_duplicates``
    - rows whose key value is held by more than one row; ``null_key`` - rows with
    any key column NULL.  Rows with a NULL key column are not key values.
    """
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    per_value = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    dup = (F.col("_n") > 1) & ~F.col("_null")
    wide = per_value.agg(
        F.count_if(dup).alias("duplicate_key"),
        F.coalesce(F.sum(F.when(dup, F.col("_n"))), F.lit(0)).alias("rows_in_duplicates"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_key"),
    )
    return wide.selectExpr(
        "stack(3, 'duplicate_key', cast(duplicate_key as bigint), "
        "'rows_in_duplicates', cast(rows_in_duplicates as bigint), "
        "'null_key', cast(null_key as bigint)) as (rule, violations)"
    )
