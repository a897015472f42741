"""Jobs over the job source: each takes a session and the folder of source tables.

Every function reads ``job_snapshot.parquet`` from ``folder`` with its declared
schema and returns a lazy DataFrame.  Jobs that write (loads, archives, images)
write under a fresh folder of the session's ``spark.checkpoint.dir`` and return
what they wrote, read back.

Reports that need the job history build it with :meth:`JobExports.history`, the
single-pass equivalent of loading every export in turn; the loads themselves
run in :func:`job_history_replay` and its relatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import attr_fingerprint, key_fingerprint
from tidemark.functions.time import ntz
from tidemark.operators import audit
from tidemark.operators.changes import change_kinds, consecutive_differences, removals
from tidemark.operators.keys import assign_surrogate_keys
from tidemark.operators.stamp import build_extract, stamp_load
from tidemark.operators.temporal import (
    as_of,
    lookup_keys,
    close_on_removal,
    export_sequence,
    flag_current,
    states_at,
    type2_intervals,
)
from tidemark.operators.validate import constraint_counts, quarantine
from tidemark.plans.capture import ChangeCapture
from tidemark.plans.job_exports import JobExports, JobLoader
from tidemark.plans.layout import archive_history, cluster_history, compact_history, rehash_history, stored_as_of
from tidemark.plans.load_summaries import LoadSummaries
from tidemark.plans.stored_intervals import StoredIntervals
from tidemark.sources.exports import land_exports
from tidemark.sources.image import ImageTable
from tidemark.sources.store import HistoryTable, new_run_folder
from tidemark.sources.tables import read_job_snapshot
from tidemark.spec import JOB_SPEC

ATTRIBUTES = list(JOB_SPEC.attributes)


def _exports(spark: SparkSession, folder: str) -> JobExports:
    return JobExports.from_folder(spark, folder)


def _loader(spark: SparkSession, folder: str, out: str | None) -> JobLoader:
    """A loader over exports that are split into folders first, so that each load reads its own."""
    out = out or new_run_folder(spark, "job-history")
    return JobLoader(spark, out, _exports(spark, folder).landed(f"{out}/exports"))


def _pick(times: list[datetime], t: datetime | str | None, default_index: int) -> datetime:
    if t is None:
        return times[min(default_index, len(times) - 1)]
    return datetime.fromisoformat(t) if isinstance(t, str) else t


# -- reading and fingerprints ----------------------------------------------------------


def read_job_exports(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Every stored export row with the declared schema (a mismatch stops the job)."""
    return read_job_snapshot(spark, folder, columns)


def job_extract_stamp(spark: SparkSession, folder: str, t: datetime | str | None = None) -> DataFrame:
    """One export as an extract: source columns plus load time and source name."""
    ex = _exports(spark, folder)
    t = _pick(ex.times, t, 0)
    rows = ex.snapshot.filter(F.col("snapshot_at") == ntz(t)).select(*JOB_SPEC.columns)
    return stamp_load(rows, JOB_SPEC.source_name, t)


def job_key_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct job id with its MD5 key fingerprint."""
    ids = read_job_snapshot(spark, folder, ["job_id"]).distinct()
    return ids.select("job_id", key_fingerprint(ids, JOB_SPEC.key).alias("key_hash"))


def job_attr_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Every export row's attribute fingerprint (repeats kept)."""
    rows = read_job_snapshot(spark, folder)
    return rows.select("job_id", "snapshot_at", attr_fingerprint(rows, ATTRIBUTES).alias("attr_hash"))


# -- validation ---------------------------------------------------------------------------


def job_snapshot_constraint_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each declared source constraint per export."""
    ex = _exports(spark, folder)
    return constraint_counts(ex.snapshot, ex.rules, not_null=["job_id", "attr_2"]).select(
        "snapshot_at", "rule", F.col("violations").cast("bigint")
    )


def job_snapshot_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Verdict for every distinct export row; quarantined rows are written aside."""
    ex = _exports(spark, folder)
    out = out or new_run_folder(spark, "job-quarantine")
    verdicts = quarantine(ex.snapshot, ex.rules)
    verdicts.filter(F.col("verdict") != "valid").write.mode("overwrite").partitionBy("verdict").parquet(
        f"{out}/quarantined"
    )
    return verdicts.select(*ex.snapshot.columns, F.col("repeats").cast("bigint"), "verdict")


# -- loads ----------------------------------------------------------------------------------


def create_job_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Create the empty job history (kept if it exists) and read it back."""
    ex = _exports(spark, folder)
    capture = ChangeCapture(spark, out or new_run_folder(spark, "job-history"), JOB_SPEC)
    capture.create(build_extract(ex.valid(), JOB_SPEC, F.col("snapshot_at")))
    return capture.history.read()


def job_history_initial_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate, stamp, fingerprint and number the earliest export into an empty history."""
    ex = _exports(spark, folder)
    loader = JobLoader(spark, out or new_run_folder(spark, "job-history"), ex)
    return loader.load(ex.times[0])


def job_history_incremental_load(
    spark: SparkSession, folder: str, t: datetime | str | None = None, out: str | None = None
) -> DataFrame:
    """The rows one later export appends to the history of the exports before it."""
    loader = _loader(spark, folder, out)
    ex = loader.exports
    t = _pick(ex.times, t, len(ex.times) - 1)
    loader.replay([u for u in ex.times if u < t])
    return loader.load(t)


def job_history_replay(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load every export in time order and return the resulting history."""
    return _loader(spark, folder, out).replay().read()


def job_history_late_export_rebuild(
    spark: SparkSession, folder: str, t: datetime | str | None = None, out: str | None = None
) -> DataFrame:
    """Load the exports as they arrive with ``t`` last, then repair the history.

    Every export except ``t`` is loaded in time order; when ``t`` arrives, the
    loads from ``t`` onward are redone and published in one switch.
    """
    loader = _loader(spark, folder, out)
    ex = loader.exports
    t = _pick(ex.times, t, 2)
    loader.replay([u for u in ex.times if u != t])
    return loader.take_in_late(t).read()


def job_export_withdrawal(
    spark: SparkSession, folder: str, t: datetime | str | None = None, out: str | None = None
) -> DataFrame:
    """The job history after the faulty export ``t`` (default: the third) was taken back out.

    All exports are loaded first.  The loads after ``t`` are redone without it and published in one switch.
    """
    loader = _loader(spark, folder, out)
    loader.replay()
    if t is not None or len(loader.exports.times) > 2:
        loader.withdraw(_pick(loader.exports.times, t, 2))
    return loader.history.read()


def job_first_two_loads_flagged(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the two earliest exports and flag the current version of every key."""
    ex = _exports(spark, folder)
    loader = JobLoader(spark, out or new_run_folder(spark, "job-history"), ex)
    history = loader.replay(ex.times[:2]).read()
    return flag_current(history)


def revert_aware_job_capture(spark: SparkSession, folder: str) -> DataFrame:
    """A job history that also records returns to older values.

    Each export is compared with its keys' latest stored versions only.
    """
    return _exports(spark, folder).history(compare="latest")


# -- temporal reads ------------------------------------------------------------------------


def _history(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """The history that loads wrote to the folder ``stored``, or one built from all exports."""
    return HistoryTable(spark, stored).read() if stored else _exports(spark, folder).history()


def job_current_versions(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Every stored job version with its current-version flag."""
    return flag_current(_history(spark, folder, stored))


def job_state_as_of(
    spark: SparkSession, folder: str, at: datetime | str | None = None, stored: str | None = None
) -> DataFrame:
    """Job versions current at ``at`` (default: the middle export time).

    Of a stored history, the files of later loads are not opened.
    """
    ex = _exports(spark, folder)
    at = _pick(ex.times, at, len(ex.times) // 2)
    if stored:
        return stored_as_of(HistoryTable(spark, stored), at)
    return as_of(ex.history([t for t in ex.times if t <= at]), at)


def job_type2_intervals(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Every job version with its validity interval ``[effective_date, terminate_date)``.

    Beside a stored history the intervals are kept, and only keys of new loads are worked out.
    """
    dated = StoredIntervals(HistoryTable(spark, stored)).read() if stored else type2_intervals(_history(spark, folder))
    return dated.select(
        "sk", "job_id", "key_hash", "attr_hash", "effective_date", "terminate_date"
    )


def job_version_lookup(
    spark: SparkSession, folder: str, ids: Sequence[int] | None = None, stored: str | None = None
) -> DataFrame:
    """All stored versions of the given jobs with their current flag.

    Without ``ids`` the five jobs with the most versions are looked up, together
    with an id that was never loaded.  The keys are picked before the flag is worked out,
    so a clustered history is read only where they are.
    """
    history = _history(spark, folder, stored)
    if ids is None:
        top = audit.deepest_keys(history, "job_id", 5)
        ids = [r["job_id"] for r in top.collect()] + [-1]
        ids = ids + ids[:2]
    return flag_current(lookup_keys(history, "job_id", ids, key_hash="key_hash"))


def job_state_diff(
    spark: SparkSession, folder: str, a: datetime | str | None = None, b: datetime | str | None = None
) -> DataFrame:
    """Jobs whose current version differs between instants ``a`` and ``b``."""
    ex = _exports(spark, folder)
    a = _pick(ex.times, a, 1)
    b = _pick(ex.times, b, len(ex.times) - 1)
    history = ex.history(last_column="job_id")
    sa = as_of(history, a, key="job_id").select("job_id", F.col("attr_hash").alias("attr_hash_a"), F.col("load_date").alias("load_date_a"))
    sb = as_of(history, b, key="job_id").select("job_id", F.col("attr_hash").alias("attr_hash_b"), F.col("load_date").alias("load_date_b"))
    both = sa.join(sb, "job_id", "full")
    return both.filter(~F.col("attr_hash_a").eqNullSafe(F.col("attr_hash_b"))).select(
        "job_id", "attr_hash_a", "load_date_a", "attr_hash_b", "load_date_b"
    )


def job_daily_states(spark: SparkSession, folder: str) -> DataFrame:
    """The full job state at every export time, one row per job and export."""
    ex = _exports(spark, folder)
    intervals = type2_intervals(ex.history())
    exports = export_sequence(ex.snapshot, "snapshot_at").withColumnRenamed("snapshot_at", "state_at")
    return states_at(intervals, exports).select("state_at", "job_id", "sk", "attr_hash", "load_date")


def current_key_count_series(spark: SparkSession, folder: str) -> DataFrame:
    """Per export time: current keys, versions stored so far and versions loaded then."""
    ex = _exports(spark, folder)
    times = ex.snapshot.select(F.col("snapshot_at").alias("at")).distinct()
    return audit.key_count_series(ex.history(), times, "key_hash")


# -- change reports ------------------------------------------------------------------------


def job_change_detection(spark: SparkSession, folder: str, t: datetime | str | None = None) -> DataFrame:
    """Rows of export ``t`` whose version was never seen before, new or changed."""
    ex = _exports(spark, folder)
    t = _pick(ex.times, t, 1)
    extract = ex.extract(t)
    earlier = ex.extracts([u for u in ex.times if u < t])
    pairs = earlier.select("job_id", "attr_hash").distinct()
    unseen = extract.join(pairs, ["job_id", "attr_hash"], "left_anti")
    return change_kinds(unseen, earlier, "job_id").select("job_id", "key_hash", "attr_hash", "change_kind")


def job_surrogate_keys(spark: SparkSession, folder: str, t: datetime | str | None = None) -> DataFrame:
    """Surrogate keys of the rows the load of ``t`` appends, after the history's highest."""
    ex = _exports(spark, folder)
    t = _pick(ex.times, t, 1)
    before = [u for u in ex.times if u < t]
    history = ex.history(before) if before else None
    extract = ex.extract(t)
    if history is None:
        delta, start = extract, JOB_SPEC.first_sk
    else:
        delta = extract.join(history.select("key_hash", "attr_hash"), ["key_hash", "attr_hash"], "left_anti")
        start_row = history.agg(F.max("sk")).first()[0]
        start = JOB_SPEC.first_sk if start_row is None else start_row + 1
    numbered = assign_surrogate_keys(delta, "sk", start, ["key_hash", "attr_hash"], "md5")
    return numbered.select("job_id", "attr_hash", "sk")


def job_delete_tombstones(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs present in one export and absent from the next."""
    snapshot = read_job_snapshot(spark, folder, ["job_id", "snapshot_at"])
    gone = removals(snapshot, "job_id", "snapshot_at")
    return gone.select("job_id", key_fingerprint(gone, ["job_id"]).alias("key_hash"), "last_seen_at", "removed_at")


def job_intervals_with_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Validity intervals that also close when a job disappears from the source."""
    ex = _exports(spark, folder)
    intervals = type2_intervals(ex.history(), key="job_id").select(
        "sk", "job_id", "attr_hash", "effective_date", "terminate_date"
    )
    gone = removals(ex.snapshot.select("job_id", "snapshot_at"), "job_id", "snapshot_at")
    return close_on_removal(intervals, gone, "sk", "job_id")


def job_changes_per_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per export: rows delivered and quarantined, keys new, changed, unchanged, removed.

    The exports are validated once; the verdicts give both the quarantine counts
    and the valid rows.
    """
    ex = _exports(spark, folder)
    delivered = ex.snapshot.groupBy("snapshot_at").agg(F.count(F.lit(1)).alias("rows_delivered"))
    verdicts = ex.verdicts().checkpoint()
    quarantined = (
        verdicts.filter(F.col("verdict") != "valid")
        .groupBy("snapshot_at")
        .agg(F.sum("repeats").alias("rows_quarantined"))
    )
    valid = verdicts.filter(F.col("verdict") == "valid").drop("repeats", "verdict")
    extracts = build_extract(valid, JOB_SPEC, F.col("snapshot_at"))
    pair_first = extracts.groupBy("job_id", "attr_hash").agg(F.min("load_date").alias("_pair_first"))
    key_first = extracts.groupBy("job_id").agg(F.min("load_date").alias("_key_first"))
    kinds = (
        extracts.select("job_id", "attr_hash", "load_date")
        .join(pair_first, ["job_id", "attr_hash"])
        .join(key_first, "job_id")
        .groupBy(F.col("load_date").alias("snapshot_at"))
        .agg(
            F.count_if(F.col("_key_first") == F.col("load_date")).alias("new_keys"),
            F.count_if((F.col("_key_first") < F.col("load_date")) & (F.col("_pair_first") == F.col("load_date"))).alias("changed_keys"),
            F.count_if(F.col("_pair_first") < F.col("load_date")).alias("unchanged_keys"),
        )
    )
    removed = (
        removals(ex.snapshot.select("job_id", "snapshot_at"), "job_id", "snapshot_at")
        .groupBy(F.col("removed_at").alias("snapshot_at"))
        .agg(F.count(F.lit(1)).alias("removed_keys"))
    )
    out = delivered.join(quarantined, "snapshot_at", "left").join(kinds, "snapshot_at", "left").join(removed, "snapshot_at", "left")
    counts = ["rows_delivered", "rows_quarantined", "new_keys", "changed_keys", "unchanged_keys", "removed_keys"]
    return out.select("snapshot_at", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def job_column_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per export and attribute column, jobs whose value changed since the export before."""
    ex = _exports(spark, folder)
    valid = ex.valid()
    diffs = consecutive_differences(valid, "job_id", "snapshot_at", ATTRIBUTES)
    per_export = diffs.groupBy("snapshot_at").agg(*[F.count_if(F.col(c)).alias(c) for c in ATTRIBUTES])
    later = export_sequence(valid, "snapshot_at").filter(F.col("seq") > 1).select("snapshot_at")
    wide = later.join(per_export, "snapshot_at", "left")
    stack = ", ".join(f"'{c}', coalesce({c}, 0L)" for c in ATTRIBUTES)
    return wide.selectExpr("snapshot_at", f"stack({len(ATTRIBUTES)}, {stack}) as (column_name, keys_changed)")


def job_change_columns(spark: SparkSession, folder: str) -> DataFrame:
    """For every later version of a job, the columns that differ from the version before.

    The window runs per job over its history rows, at most one per load.
    """
    history = _history(spark, folder)
    w = Window.partitionBy("job_id").orderBy("load_date")
    prev = history.select(
        "job_id", "load_date", *ATTRIBUTES, *[F.lag(c).over(w).alias(f"_p_{c}") for c in ATTRIBUTES],
        F.lag("load_date").over(w).alias("_p_load")
    )
    names = [F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in ATTRIBUTES]
    return prev.filter(F.col("_p_load").isNotNull()).select(
        "job_id", "load_date", F.filter(F.array(*names), lambda x: x.isNotNull()).alias("changed_columns")
    )


def job_version_depth(spark: SparkSession, folder: str) -> DataFrame:
    """How many jobs have one, two or more stored versions."""
    return audit.version_depth(_history(spark, folder), "job_id").select(
        F.col("versions").cast("bigint"), F.col("keys").cast("bigint")
    )


def most_changed_jobs(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The ``n`` jobs with the most stored versions."""
    return audit.deepest_keys(_history(spark, folder), "job_id", n).select(
        "job_id", F.col("versions").cast("bigint"), "first_load", "last_load"
    )


def job_rows_per_load(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Rows captured per load time."""
    return audit.rows_per_load(_history(spark, folder, stored)).select("load_date", F.col("rows_captured").cast("bigint"))


def missed_reverts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs whose source returned to an older version the history did not record."""
    ex = _exports(spark, folder)
    ex.keep_extracts()
    history = ex.history()
    latest_valid = ex.extracts().groupBy("job_id").agg(
        F.max_by(F.struct("attr_hash", "load_date"), "load_date").alias("_src")
    )
    current = flag_current(history).filter(F.col("current_version") == "Y").select(
        "job_id", F.col("attr_hash").alias("current_attr_hash")
    )
    stored = history.select(F.col("job_id").alias("_j"), F.col("attr_hash").alias("_h"), F.col("load_date").alias("stored_load_date"))
    differ = (
        latest_valid.join(current, "job_id")
        .select("job_id", "current_attr_hash", F.col("_src.attr_hash").alias("source_attr_hash"), F.col("_src.load_date").alias("source_seen_at"))
        .filter(F.col("current_attr_hash") != F.col("source_attr_hash"))
    )
    return differ.join(stored, (differ["job_id"] == stored["_j"]) & (differ["source_attr_hash"] == stored["_h"])).select(
        "job_id", "current_attr_hash", "source_attr_hash", "source_seen_at", "stored_load_date"
    )


def hash_text_ambiguity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows whose fingerprint is stored with different values."""
    ex = _exports(spark, folder)
    rows = ex.keep_extracts().withColumnRenamed("load_date", "snapshot_at")
    return audit.hidden_changes(rows, ex.history(), "job_id", "attr_hash", ATTRIBUTES, "snapshot_at")


def history_integrity_check(spark: SparkSession, folder: str, stored: str | None = None) -> DataFrame:
    """Counts of broken invariants of a job history as its loads stored it (all zero when healthy).

    Without the folder ``stored`` the exports are loaded first and the result is checked.
    """
    history = HistoryTable(spark, stored).read() if stored else job_history_replay(spark, folder)
    return audit.integrity_violations(history, JOB_SPEC, key_fingerprint(history, ["job_id"]))


def approx_distinct_keys_per_export(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct jobs and job versions per export."""
    rows = read_job_snapshot(spark, folder)
    version = F.concat_ws("|", F.col("job_id").cast("string"), attr_fingerprint(rows, ATTRIBUTES))
    return rows.groupBy("snapshot_at").agg(
        F.approx_count_distinct("job_id", rsd).cast("double").alias("est_keys"),
        F.approx_count_distinct(version, rsd).cast("double").alias("est_versions"),
    )


def approx_version_lifetime_quantiles(
    spark: SparkSession, folder: str, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of closed version lifetimes, in seconds."""
    intervals = type2_intervals(_history(spark, folder)).filter(F.col("terminate_date").isNotNull())
    life = F.expr("timestampdiff(MICROSECOND, effective_date, terminate_date)") / 1e6
    q = intervals.agg(F.percentile_approx(life, list(quantiles), accuracy).alias("_q"))
    return q.filter(F.col("_q").isNotNull()).select(
        F.posexplode("_q").alias("_i", "lifetime_seconds")
    ).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("_i") + 1).alias("quantile"),
        F.col("lifetime_seconds").cast("double"),
    )


def approx_changed_jobs_by_load_range(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Estimates of how many different jobs were captured in each span of loads.

    Every load leaves a small summary of its keys; the spans are answered from those.
    """
    loader = _loader(spark, folder, out)
    summaries = LoadSummaries(loader.history, "job_id")
    for t in loader.exports.times:
        loader.load(t)
        summaries.update()
    return summaries.distinct_keys_by_span().withColumnRenamed("est_keys", "est_jobs")


# -- storage layouts --------------------------------------------------------------------------


def archive_job_exports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land every export as delivered, one partition per export date and export.

    The write overwrites only the partitions it contains, so landing an export
    again replaces it and leaves the other exports alone, also those of its day.
    """
    rows = read_job_snapshot(spark, folder).withColumn("export_date", F.to_date("snapshot_at"))
    return land_exports(rows, out or new_run_folder(spark, "job-archive")).select(*rows.columns)


def cluster_job_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rewrite the job history grouped by ``key_hash`` and sorted within a key.

    All versions of a key land in one file, ordered by ``attr_hash``, so per-key
    reads prune row groups by the Parquet min/max statistics.  The new layout is
    written beside the old one and published with one log switch only when it is
    complete.
    """
    history = _loader(spark, folder, out).replay()
    cluster_history(history)
    return history.read()


def job_history_compaction(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the small files that the job loads left into fewer, without changing a row."""
    history = _loader(spark, folder, out).replay()
    compact_history(history)
    return history.read()


def job_history_archive(
    spark: SparkSession, folder: str, until: datetime | str | None = None, out: str | None = None
) -> DataFrame:
    """The job history after versions replaced by ``until`` (default: the fourth export) went to the archive.

    ``tier`` says where a row is: 'archive' or 'live'.
    """
    loader = _loader(spark, folder, out)
    history = loader.replay()
    if until is not None or len(loader.exports.times) > 3:
        archive_history(history, _pick(loader.exports.times, until, 3))
    live = history.read().withColumn("tier", F.lit("live"))
    return live.unionByName(history.read(history.archived_loads()).withColumn("tier", F.lit("archive")))


def job_history_rehash(spark: SparkSession, folder: str, untracked: str = "attr_5", out: str | None = None) -> DataFrame:
    """The stored job history after the column ``untracked`` is no longer compared.

    Without this a load with the shorter column list would capture every job again.
    """
    out = out or new_run_folder(spark, "job-history")
    history = _loader(spark, folder, out).replay()
    spec = replace(JOB_SPEC, attributes=tuple(c for c in ATTRIBUTES if c != untracked))
    return rehash_history(history, f"{out}/without-{untracked}/history", spec).read()


# -- source image -------------------------------------------------------------------------------


def job_source_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge every valid export into a current image of the job source, in time order."""
    ex = _exports(spark, folder)
    image = ImageTable(spark, out or new_run_folder(spark, "job-image"), key=["job_id"], seen_column="last_seen_at")
    valid = ex.valid()
    for t in ex.times:
        rows = valid.filter(F.col("snapshot_at") == ntz(t)).select(*JOB_SPEC.columns, F.col("snapshot_at").alias("last_seen_at"))
        image.merge(rows)
    return image.read()
