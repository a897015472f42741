"""Continuous change capture from exports that arrive as a stream.

Rows of one export may arrive after rows of the next export.  Every micro-batch
is first landed as delivered (``landing/batch_id=N``, overwritten when Spark
replays a batch after a restart, so landing is idempotent).  An export is
complete once rows of an export ``lateness`` places later have arrived, or when
:meth:`ExportStreamCapture.finish` declares the input ended; complete exports
are loaded in time order.  If rows arrive for an export that was already
loaded, the loads from that export onward are rebuilt, so the final history is
the one an in-order batch replay gives, whatever the arrival order.  The rebuild
runs before the next load or when the input ends: late rows that are spread over
several batches then cost one rebuild, not one each.

Progress lives in four places, all under the storage root: Spark's checkpoint
(which batches ran), the landing table (what arrived), the record of late rows
(what awaits a rebuild) and the history's load log (what was loaded).  A restart
continues from them.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources.store import HistoryTable, MetaLog

LANDED_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType(), False), T.StructField("export_time", T.TimestampNTZType(), False)]
)
#: Exports that got late rows in a batch.  Without an export time: the history holds the late rows up to that batch.
LATE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType(), False), T.StructField("export_time", T.TimestampNTZType(), True)]
)


class ExportLoads:
    """What the stream needs from a batch loader of one source."""

    def __init__(
        self,
        history: HistoryTable,
        load: Callable[[datetime], object],
        rebuild_from: Callable[[datetime, list[datetime]], object],
    ):
        self.history = history
        self.load = load
        self.rebuild_from = rebuild_from

    def loaded(self) -> list[datetime]:
        return [e.load_date for e in self.history.visible_loads()]


class ExportStreamCapture:
    """Turns a stream of export rows into loads of a history."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        make_loads: Callable[[DataFrame], ExportLoads],
        export: str = "snapshot_at",
        lateness: int = 1,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.make_loads = make_loads
        self.export = export
        self.lateness = lateness
        self.landed_exports = MetaLog(spark, f"{self.root}/landed_exports", LANDED_SCHEMA)
        self.late_exports = MetaLog(spark, f"{self.root}/late_exports", LATE_SCHEMA)

    @property
    def landing_path(self) -> str:
        return f"{self.root}/landing"

    def landed(self) -> DataFrame:
        try:
            rows = self.spark.read.schema(self.schema).parquet(self.landing_path)
            return rows.select(*self.schema.fieldNames())  # without the batch: a row that arrives again is the same row
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)

    def _landed_times(self) -> list[datetime]:
        """Export times seen so far, from the small per-batch record, not the rows."""
        return sorted({r["export_time"] for r in self.landed_exports.rows()})

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch, then load what became complete."""
        path = f"{self.landing_path}/batch_id={batch_id}"
        batch.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        landed = self.spark.read.schema(self.schema).parquet(path)
        touched = sorted(r[0] for r in landed.select(self.export).distinct().collect())
        known = {(r["batch_id"], r["export_time"]) for r in self.landed_exports.rows()}
        self.landed_exports.append([(batch_id, t) for t in touched if (batch_id, t) not in known])
        self._advance([(batch_id, t) for t in touched], final=False)

    def finish(self) -> None:
        """The input has ended: every landed export is complete."""
        self._advance([], final=True)

    def _rebuild_late(self, loads: ExportLoads, times: list[datetime], last_loaded: datetime) -> None:
        """Take in the late rows that the history does not hold yet."""
        rows = self.late_exports.rows()
        held = max((r["batch_id"] for r in rows if r["export_time"] is None), default=-1)
        late = [r for r in rows if r["batch_id"] > held]
        if late:
            loads.rebuild_from(min(r["export_time"] for r in late), [t for t in times if t <= last_loaded])
            self.late_exports.append([(max(r["batch_id"] for r in late), None)])

    def _advance(self, touched: list[tuple[int, datetime]], final: bool) -> None:
        times = self._landed_times()
        if not times:
            return
        loads = self.make_loads(self.landed())
        done = set(loads.loaded())
        complete = times if final else times[: max(len(times) - 1 - self.lateness, 0)]
        if done:
            last_loaded = max(done)
            self.late_exports.append([(batch_id, t) for batch_id, t in touched if t <= last_loaded])
            if final or not done.issuperset(complete):
                self._rebuild_late(loads, times, last_loaded)
                done = set(loads.loaded())
        for t in complete:
            if t not in done:
                loads.load(t)

    def run(self, source: DataFrame, checkpoint: str | None = None, trigger_available_now: bool = True):
        """Start the streaming query over ``source`` (a streaming DataFrame)."""
        writer = source.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", checkpoint or f"{self.root}/checkpoint"
        )
        if trigger_available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def export_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Read the ``<name>*.parquet`` tables of ``folder`` as a stream, oldest file first.

    Each of them can be a single file or a folder of part files with any names.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{name}*.parquet")
    )
