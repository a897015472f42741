"""Jobs that span both histories, and key checks of other tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.audit import shared_fingerprints
from tidemark.operators.stamp import build_extract, with_hash_texts
from tidemark.operators.temporal import as_of
from tidemark.operators.validate import key_violations
from tidemark.plans.job_exports import JobExports
from tidemark.plans.person_exports import PersonExports
from tidemark.sources.tables import read_table
from tidemark.spec import JOB_SPEC, PERSON_SPEC


def consistent_snapshot(histories: dict[str, tuple[DataFrame, str]], at: datetime | str) -> dict[str, DataFrame]:
    """Several histories as they stood at one instant, so joins cannot mix states.

    ``histories`` maps a name to ``(history, key column)``; every history is
    cut at the same ``at``.
    """
    return {name: as_of(h, at, key=key) for name, (h, key) in histories.items()}


def histories_as_of(spark: SparkSession, folder: str, at: datetime | str | None = None) -> DataFrame:
    """The job and person histories at one shared instant (default: the middle job export)."""
    jobs = JobExports.from_folder(spark, folder)
    people = PersonExports.from_folder(spark, folder)
    if at is None:
        at = jobs.times[len(jobs.times) // 2]
    job_history = jobs.until(at).history(last_column="job_id")
    person_history = people.until(at).history(last_column="person_id")
    states = consistent_snapshot({"job": (job_history, "job_id"), "person": (person_history, PERSON_SPEC.key_hash_column)}, at)
    job_rows = states["job"].select(
        F.lit("job").alias("history"), F.col("job_id").alias("business_id"), F.col("sk"), "load_date"
    )
    person_rows = states["person"].select(
        F.lit("person").alias("history"),
        F.col("person_id").alias("business_id"),
        F.col("person_change_capture_sk").alias("sk"),
        "load_date",
    )
    return job_rows.unionByName(person_rows)


def hash_collision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints shared by different inputs, in both histories (empty when healthy)."""
    jobs = JobExports.from_folder(spark, folder)
    job_rows = with_hash_texts(build_extract(jobs.snapshot, JOB_SPEC, F.col("snapshot_at")), JOB_SPEC)
    people = PersonExports.from_folder(spark, folder)
    person_rows = with_hash_texts(people.extracts(), PERSON_SPEC)
    return (
        shared_fingerprints(job_rows, [], "key_hash", "job_id", "job_key")
        .unionByName(shared_fingerprints(job_rows, ["job_id"], "attr_hash", "attribute_text", "job_attr"))
        .unionByName(shared_fingerprints(person_rows, [], "source_key_hash", "person_id", "person_key"))
        .unionByName(shared_fingerprints(person_rows, ["person_id"], "attribute_hash", "attribute_text", "person_attr"))
    )


def lineitem_key_check(
    spark: SparkSession, folder: str, key: Sequence[str] = ("l_orderkey", "l_linenumber")
) -> DataFrame:
    """How badly the declared line item key fails, before a load relies on it."""
    return key_violations(read_table(spark, folder, "lineitem"), list(key))
