"""The job source: daily full exports of a mutable job table.

Every load validates its export (:data:`tidemark.operators.validate.JOB_RULES`),
sets quarantined rows aside and captures the valid rows into the job history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ntz
from tidemark.operators.stamp import build_extract
from tidemark.operators.validate import JOB_RULES, ExportRules, quarantine, valid_rows
from tidemark.plans.capture import ChangeCapture, backfill
from tidemark.sources.exports import land_exports, rows_of_export
from tidemark.sources.store import HistoryTable
from tidemark.sources.tables import read_job_snapshot
from tidemark.spec import JOB_SPEC, CaptureSpec


def export_times(snapshot: DataFrame, column: str = "snapshot_at") -> list[datetime]:
    """Distinct export times in ascending order (one value per delivered export)."""
    return sorted(r[0] for r in snapshot.select(column).distinct().collect())


class JobExports:
    """All exports of the job table, with the validation every load applies."""

    def __init__(self, snapshot: DataFrame, spec: CaptureSpec = JOB_SPEC, rules: ExportRules = JOB_RULES):
        self.snapshot = snapshot
        self.spec = spec
        self.rules = rules
        self._times: list[datetime] | None = None
        self._extracts: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> JobExports:
        return cls(read_job_snapshot(spark, folder))

    def landed(self, path: str) -> JobExports:
        """The same exports split into a folder each, for jobs that load one after the other."""
        return JobExports(land_exports(self.snapshot, path, self.rules.export), self.spec, self.rules)

    def until(self, at: datetime | str) -> JobExports:
        """The exports up to ``at``, which is all that a state as of ``at`` depends on."""
        return JobExports(self.snapshot.filter(F.col(self.rules.export) <= ntz(at)), self.spec, self.rules)

    @property
    def times(self) -> list[datetime]:
        if self._times is None:
            self._times = export_times(self.snapshot, self.rules.export)
        return self._times

    def valid(self) -> DataFrame:
        return valid_rows(self.snapshot, self.rules)

    def rows_of(self, t: datetime) -> DataFrame:
        """The rows of export ``t``; only they are read if the exports are landed."""
        return rows_of_export(self.snapshot, t, self.rules.export)

    def verdicts(self, t: datetime | None = None) -> DataFrame:
        rows = self.snapshot if t is None else self.rows_of(t)
        return quarantine(rows, self.rules)

    def extract(self, t: datetime) -> DataFrame:
        """The extract of export ``t``: its valid rows, stamped and fingerprinted."""
        return build_extract(valid_rows(self.rows_of(t), self.rules), self.spec, t)

    def extracts(self, times: list[datetime] | None = None) -> DataFrame:
        """Extracts of many exports at once, each stamped with its own time."""
        if times is None:
            if self._extracts is not None:
                return self._extracts
            return build_extract(self.valid(), self.spec, F.col(self.rules.export))
        valid = self.valid().filter(F.col(self.rules.export).isin([ntz(t) for t in times]))
        return build_extract(valid, self.spec, F.col(self.rules.export))

    def keep_extracts(self) -> DataFrame:
        """Checkpoint the extracts of all exports for jobs that read them more than once."""
        if self._extracts is None:
            self._extracts = self.extracts().checkpoint()
        return self._extracts

    def history(self, times: list[datetime] | None = None, compare: str = "all", last_column: str | None = None) -> DataFrame:
        """The history loading these exports in time order builds, in one pass, up to ``last_column`` if given."""
        return backfill(self.extracts(times), self.spec, compare, last_column=last_column)


class JobLoader:
    """Runs job loads into a history folder, quarantining invalid rows per load."""

    def __init__(self, spark: SparkSession, root: str, exports: JobExports, compare: str = "all"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.exports = exports
        self.capture = ChangeCapture(spark, f"{self.root}/history", exports.spec, compare)

    @property
    def history(self) -> HistoryTable:
        return self.capture.history

    def validated_extract(self, t: datetime) -> DataFrame:
        """Validate export ``t`` once: write its quarantined rows, return its extract.

        The verdicts are checkpointed, so the export is scanned and grouped once
        for both the quarantine and the load.
        """
        verdicts = self.exports.verdicts(t).checkpoint()
        bad = verdicts.filter(F.col("verdict") != "valid")
        bad.write.mode("overwrite").parquet(f"{self.root}/quarantine/export={t:%Y%m%dT%H%M%S%f}")
        valid = verdicts.filter(F.col("verdict") == "valid").drop("repeats", "verdict")
        return build_extract(valid, self.exports.spec, t)

    def load(self, t: datetime) -> DataFrame:
        """Load export ``t`` and return the appended rows; a loaded one is not read again."""
        if self.capture.is_loaded(t):
            return self.spark.createDataFrame([], self.history.schema)
        self.capture.check_time(t)
        return self.capture.load(self.validated_extract(t), t)

    def replay(self, times: list[datetime] | None = None) -> HistoryTable:
        times = self.exports.times if times is None else times
        return self.capture.replay(times, self.validated_extract)

    def take_in_late(self, t: datetime) -> HistoryTable:
        loaded = [e.load_date for e in self.history.visible_loads()]
        self.capture.rebuild_from(t, sorted(set(loaded) | {t}), self.validated_extract)
        return self.history

    def withdraw(self, t: datetime) -> HistoryTable:
        """Take a faulty export back out, also from under later loads."""
        self.capture.withdraw(t, self.validated_extract)
        return self.history
