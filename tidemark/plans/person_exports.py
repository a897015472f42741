"""The person source: daily person exports plus seven current-image tables.

A daily refresh builds the person dimension for one export, publishes it in the
idle one of two tables, switches readers to it and then captures the unseen
versions into the person change history.  Both steps are written to a refresh
log (group 30: step 1 extract, step 2 capture).
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import ntz
from tidemark.operators.dimension import PersonSources, enrich_people, exclusion_set, person_dimension
from tidemark.operators.stamp import build_extract
from tidemark.plans.capture import ChangeCapture, backfill
from tidemark.plans.job_exports import export_times
from tidemark.sources.exports import land_exports, rows_of_export
from tidemark.sources.store import HistoryTable, MetaLog, ToggleTable
from tidemark.spec import PERSON_SPEC, CaptureSpec

REFRESH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("refresh_run_id", T.LongType(), False),
        T.StructField("job_runtime", T.TimestampNTZType(), False),
        T.StructField("refresh_group", T.IntegerType(), False),
        T.StructField("step", T.IntegerType(), True),
        T.StructField("object_name", T.StringType(), False),
        T.StructField("source_name", T.StringType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows_processed", T.LongType(), True),
        T.StructField("finished_at", T.TimestampNTZType(), True),
        T.StructField("error_message", T.StringType(), True),
    ]
)

PERSON_REFRESH_GROUP = 30
EXTRACT_OBJECT = "person_dimension_extract"
CAPTURE_OBJECT = "person_change_capture"


class PersonExports:
    """All person exports, with the dimension each refresh builds from them.

    With ``dated_listings`` an export sees only the do-not-rehire listings made by its own time;
    those without a time always count.
    """

    def __init__(self, sources: PersonSources, spec: CaptureSpec = PERSON_SPEC, dated_listings: bool = False):
        self.sources = sources
        self.spec = spec
        self.dated_listings = dated_listings
        self._times: list[datetime] | None = None
        self._exclusions: DataFrame | None = None
        self._extracts: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> PersonExports:
        return cls(PersonSources.from_folder(spark, folder))

    def landed(self, path: str) -> PersonExports:
        """The same exports split into a folder each, for jobs that refresh one after the other."""
        return PersonExports(replace(self.sources, person=land_exports(self.sources.person, path)), self.spec, self.dated_listings)

    def of_people(self, person: DataFrame) -> PersonExports:
        """The exports in ``person`` with the other sources as they are here; kept exclusions are shared."""
        other = PersonExports(replace(self.sources, person=person), self.spec, self.dated_listings)
        other._exclusions = self._exclusions
        return other

    def until(self, at: datetime | str) -> PersonExports:
        """The exports up to ``at``, which is all that a state as of ``at`` depends on."""
        return self.of_people(self.sources.person.filter(F.col("snapshot_at") <= ntz(at)))

    @property
    def times(self) -> list[datetime]:
        if self._times is None:
            self._times = export_times(self.sources.person)
        return self._times

    def exclusions(self) -> DataFrame:
        if self._exclusions is None:
            self._exclusions = exclusion_set(self.sources)
        return self._exclusions

    def keep_exclusions(self) -> None:
        """Checkpoint the exclusions for jobs that refresh several exports: the joins behind them run once."""
        if self._exclusions is None and not self.dated_listings:
            self._exclusions = exclusion_set(self.sources).checkpoint()

    def people(self, t: datetime | None = None) -> DataFrame:
        """The rows of export ``t`` (or all); only they are read if the exports are landed."""
        p = self.sources.person
        return p if t is None else rows_of_export(p, t)

    def enriched(self, t: datetime | None = None) -> DataFrame:
        if not self.dated_listings:
            return enrich_people(self.people(t), self.sources, self.exclusions())
        if t is None:
            raise ValueError("dated listings are looked up for one export at a time")
        listed = self.sources.ineligible.filter(F.col("listed_at").isNull() | (F.col("listed_at") <= ntz(t)))
        return enrich_people(self.people(t), self.sources, exclusion_set(replace(self.sources, ineligible=listed)))

    def business(self, t: datetime | None = None) -> DataFrame:
        return person_dimension(self.enriched(t))

    def extract(self, t: datetime) -> DataFrame:
        return build_extract(self.business(t), self.spec, t)

    def extracts(self, times: list[datetime] | None = None) -> DataFrame:
        """Dimension rows of many exports, stamped with their own times."""
        if times is None:
            if self._extracts is not None:
                return self._extracts
            return build_extract(self.business(), self.spec, F.col("snapshot_at"))
        rows = self.business().filter(F.col("snapshot_at").isin([ntz(t) for t in times]))
        return build_extract(rows, self.spec, F.col("snapshot_at"))

    def keep_extracts(self) -> DataFrame:
        """Checkpoint the dimension rows of all exports for jobs that read them more than once."""
        if self._extracts is None:
            self._extracts = self.extracts().checkpoint()
        return self._extracts

    def history(self, times: list[datetime] | None = None, last_column: str | None = None) -> DataFrame:
        """The history the daily refreshes build, computed in one pass, up to ``last_column`` if given."""
        return backfill(self.extracts(times), self.spec, last_column=last_column)


class PersonRefresh:
    """Daily refresh of the person dimension and its change history.

    Several sources can share a root: they have one history and one refresh log, and an extract
    each, stored in the folder ``extract``.  Their keys must then tell the sources apart.
    """

    def __init__(self, spark: SparkSession, root: str, exports: PersonExports, extract: str = "extract"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.exports = exports
        self.capture = ChangeCapture(spark, f"{self.root}/history", exports.spec)
        self.published = ToggleTable(spark, f"{self.root}/{extract}")
        self.log = MetaLog(spark, f"{self.root}/refresh_log", REFRESH_LOG_SCHEMA)
        self._next_run: int | None = None

    def reopen(self) -> None:
        """Forget what is known of the history and the log, after another source was refreshed."""
        self.history.refresh()
        self._next_run = None

    @property
    def history(self) -> HistoryTable:
        return self.capture.history

    def _run_id(self) -> int:
        if self._next_run is None:
            self._next_run = max((r["refresh_run_id"] for r in self.log.rows()), default=0) + 1
        run = self._next_run
        self._next_run += 1
        return run

    def _log(self, step: int, obj: str, started: datetime, status: str, rows: int | None, error: str | None = None) -> None:
        self.log.append(
            [(self._run_id(), started, PERSON_REFRESH_GROUP, step, obj, self.exports.spec.source_name,
              status, rows, datetime.now(), error)]
        )

    def refresh(self, t: datetime) -> DataFrame:
        """Extract export ``t`` into the idle copy, switch to it, then capture.

        The capture reads the published copy, so the joins run once, and it
        runs only when the extract succeeded.  An export older than the latest
        captured one is refused before readers are switched.  Returns the appended rows.
        """
        started = datetime.now()
        try:
            self.capture.check_time(t)
            self.published.publish(self.exports.extract(t))
            rows = self.published.read().count()
        except Exception as exc:
            self._log(1, EXTRACT_OBJECT, started, "FAILED", None, str(exc))
            raise
        self._log(1, EXTRACT_OBJECT, started, "SUCCESS", rows)
        started = datetime.now()
        try:
            appended = self.capture.load(self.published.read(), t)
            written = appended.count()
        except Exception as exc:
            self._log(2, CAPTURE_OBJECT, started, "FAILED", None, str(exc))
            raise
        self._log(2, CAPTURE_OBJECT, started, "SUCCESS", written)
        return appended

    def replay(self, times: list[datetime] | None = None) -> HistoryTable:
        """Refresh every export in time order, skipping exports already captured."""
        replay_sources([self], times)
        return self.history


def replay_sources(sources: list[PersonRefresh], times: list[datetime] | None = None) -> None:
    """Refresh the exports of all sources in time order, skipping exports already captured."""
    due = [(t, i) for i, source in enumerate(sources) for t in (source.exports.times if times is None else times)]
    for t, i in sorted(due):
        source = sources[i]
        if len(sources) > 1:
            source.reopen()
        if not source.capture.is_loaded(t):
            source.exports.keep_exclusions()
            source.refresh(t)
