"""Versioned Parquet storage without a transaction log library.

Three building blocks, all plain Parquet written by Spark, so they work on any
Hadoop-compatible file system:

* :class:`MetaLog` - an append-only table of small metadata rows.  Each append is
  one single-file Spark write, so it becomes visible at once or not at all.
* :class:`HistoryTable` - an append-only history.  Each load writes its rows into
  its own folder ``data/load_no=N`` and then appends a row to the load log.  A
  load is visible only through its log row, so a crash between the two leaves
  nothing visible and the next attempt overwrites the stale folder.  Rebuilding
  loads appends one log entry that retires old loads and adds their
  replacements together, so readers switch in one step.
* :class:`ToggleTable` - two physical copies behind a stable name.  A publish
  writes the idle copy and then moves the pointer, so readers always see one
  whole copy.

The storage root comes from the session's ``spark.checkpoint.dir``: the shared
folder a cluster names for reliable intermediate data.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import ntz


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for table storage")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one job run."""
    return f"{storage_root(spark)}/tidemark/{name}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself in this run."""
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


@contextmanager
def temporary_run_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh run folder that is removed, with all that was written to it, when the context ends."""
    path = new_run_folder(spark, name)
    try:
        yield path
    finally:
        remove_folder(spark, path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


class MetaLog:
    """Append-only metadata rows under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def append(self, rows: list[tuple]) -> None:
        if not rows:
            return
        (
            self.spark.createDataFrame(rows, self.schema)
            .coalesce(1)
            .write.mode("append")
            .parquet(self.path)
        )

    def read(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.schema)

    def rows(self) -> list:
        """All rows; the log holds one row per load or switch, so it stays small."""
        return self.read().collect()


LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("entry_no", T.LongType(), False),
        T.StructField("action", T.StringType(), False),
        T.StructField("load_no", T.LongType(), False),
        T.StructField("load_date", T.TimestampNTZType(), True),
        T.StructField("rows_written", T.LongType(), True),
        T.StructField("first_sk", T.LongType(), True),
        T.StructField("last_sk", T.LongType(), True),
        T.StructField("folder", T.StringType(), True),
        T.StructField("logged_at", T.TimestampNTZType(), True),
        T.StructField("source_name", T.StringType(), True),
    ]
)

META_SCHEMA = T.StructType(
    [
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("key", T.StringType(), False),
        T.StructField("attributes", T.StringType(), False),
        T.StructField("hash_kind", T.StringType(), False),
        T.StructField("not_null", T.StringType(), False),
        T.StructField("buckets", T.IntegerType(), False),
    ]
)


@dataclass(frozen=True)
class LoadEntry:
    load_no: int
    load_date: datetime
    rows_written: int
    first_sk: int | None
    last_sk: int | None
    folder: str
    source_name: str | None = None


class SpecMismatch(ValueError):
    """The table was created for another key, attribute list or hash kind."""


class HistoryTable:
    """Append-only change history stored as one folder per load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = MetaLog(spark, f"{self.root}/log", LOAD_LOG_SCHEMA)
        self.meta = MetaLog(spark, f"{self.root}/meta", META_SCHEMA)
        self._schema: T.StructType | None = None
        self._meta_row = None
        self._entries: list | None = None

    # -- creation -----------------------------------------------------------------
    def exists(self) -> bool:
        return self._meta() is not None

    def _meta(self):
        if self._meta_row is None and _exists(self.spark, f"{self.root}/meta"):
            self._meta_row = self.meta.rows()[0]
        return self._meta_row

    def create(
        self,
        schema: T.StructType,
        key: list[str],
        attributes: list[str],
        hash_kind: str,
        not_null: list[str],
    ) -> bool:
        """Create the empty table; an existing one is kept and checked, never replaced.

        It gets as many buckets as the session has shuffle partitions.
        Returns True when the table was created by this call.
        """
        record = (",".join(key), ",".join(attributes), hash_kind)
        row = self._meta()
        if row is not None:
            if (row["key"], row["attributes"], row["hash_kind"]) != record:
                raise SpecMismatch(
                    f"{self.root} holds key={row['key']} attributes={row['attributes']} "
                    f"hash={row['hash_kind']}; refusing {record}"
                )
            return False
        fields = [
            T.StructField(f.name, f.dataType, f.name not in not_null) for f in schema.fields
        ]
        stored = T.StructType(fields)
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.meta.append([(stored.json(), *record, ",".join(not_null), buckets)])
        self._meta_row = None
        return True

    @property
    def schema(self) -> T.StructType:
        if self._schema is None:
            row = self._meta()
            self._schema = T.StructType.fromJson(json.loads(row["schema_json"]))
        return self._schema

    @property
    def declared_not_null(self) -> list[str]:
        return [c for c in self._meta()["not_null"].split(",") if c]

    # -- log ----------------------------------------------------------------------
    def entries(self) -> list:
        """Log entries in order.  Cached per instance: one writer per table."""
        if self._entries is None:
            self._entries = sorted(self.log.rows(), key=lambda r: r["entry_no"])
        return self._entries

    def refresh(self) -> None:
        """Forget cached metadata, e.g. after another process wrote the table."""
        self._entries = None
        self._meta_row = None

    def _standing(self, action: str) -> list[LoadEntry]:
        rows = self.entries()
        retired = {r["load_no"] for r in rows if r["action"] == "retired"}
        loads = [
            LoadEntry(r["load_no"], r["load_date"], r["rows_written"], r["first_sk"], r["last_sk"], r["folder"], r["source_name"])
            for r in rows
            if r["action"] == action and r["load_no"] not in retired
        ]
        return sorted(loads, key=lambda e: (e.load_date, e.load_no))

    def visible_loads(self, until: datetime | None = None) -> list[LoadEntry]:
        """Loads whose rows readers see, in load order, up to the load time ``until``."""
        return [e for e in self._standing("loaded") if until is None or e.load_date <= until]

    def archived_loads(self) -> list[LoadEntry]:
        """Parts of loads that were moved to the archive: loads compare with them, readers skip them."""
        return self._standing("archived")

    def next_load_no(self) -> int:
        return max((r["load_no"] for r in self.entries()), default=0) + 1

    def max_sk(self) -> int | None:
        """Highest key ever issued, retired loads included, so none is reused."""
        return max((r["last_sk"] for r in self.entries() if r["last_sk"] is not None), default=None)

    def load_folder(self, load_no: int) -> str:
        """Folder of a load, relative to the table root."""
        return f"data/load_no={load_no}"

    # -- reading ------------------------------------------------------------------
    def _folders(self, loads: list[LoadEntry]) -> dict[str, Column | None]:
        """The folders of the loads, each with the condition that picks their rows.

        A clustered folder holds several loads; only if not all of them are asked for,
        its rows are picked by source and load time.
        """
        wanted: dict[str, set[tuple]] = {}
        for e in loads:
            wanted.setdefault(e.folder, set()).add((e.source_name, e.load_date))
        stored: dict[str, set[tuple]] = {}
        for r in self.entries():
            if r["action"] == "loaded":
                stored.setdefault(r["folder"], set()).add((r["source_name"], r["load_date"]))

        def picked(loaded: set[tuple]) -> Column:
            by_source: dict[str | None, list[Column]] = {}
            for source, t in sorted(loaded, key=str):
                by_source.setdefault(source, []).append(ntz(t))
            named = lambda source: F.lit(True) if source is None else F.col("source_name") == source
            return reduce(Column.__or__, [named(source) & F.col("load_date").isin(times) for source, times in by_source.items()])

        return {f: None if stored.get(f, parts) <= parts else picked(parts) for f, parts in sorted(wanted.items())}

    def read(self, loads: list[LoadEntry] | None = None) -> DataFrame:
        """The visible history (or the given loads) with the declared schema."""
        loads = self.visible_loads() if loads is None else loads
        if not loads:
            return self.spark.createDataFrame([], self.schema)
        folders = self._folders(loads)
        read = lambda *names: self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{f}" for f in names])
        whole = [f for f, condition in folders.items() if condition is None]
        parts = [read(*whole)] if whole else []
        parts += [read(f).filter(condition) for f, condition in folders.items() if condition is not None]
        return reduce(DataFrame.unionAll, parts)

    @contextmanager
    def in_buckets(self, loads: list[LoadEntry]) -> Iterator[DataFrame]:
        """The rows of the given loads, for joins and groupings by key fingerprint that do not move them.

        Spark knows buckets only from its catalog, so the folders are named there while the context
        lasts; work on the rows must be done by then.  Joins on more columns than the key
        fingerprint also keep the buckets where they are.
        """
        setting = "spark.sql.requireAllClusterKeysForCoPartition"
        name, before = f"history_{uuid.uuid4().hex}", self.spark.conf.get(setting)
        key, attr = self.hash_columns
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        folders = self._folders(loads)
        path = lambda folder: f"{self.root}/{folder}".replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}, _folder STRING) USING parquet OPTIONS (path '{path('data')}') PARTITIONED BY (_folder) "
            f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`, `{attr}`) INTO {self._meta()['buckets']} BUCKETS"
        )
        try:
            self.spark.conf.set(setting, "false")
            self.spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"PARTITION (_folder='{f}') LOCATION '{path(f)}'" for f in folders))
            rows = self.spark.table(name)
            for folder, condition in folders.items():
                if condition is not None:
                    rows = rows.filter((F.col("_folder") != folder) | condition)
            yield rows.drop("_folder")
        finally:
            self.spark.conf.set(setting, before)
            self.spark.sql(f"DROP TABLE {name}")  # the files stay: the table only names them

    # -- writing ------------------------------------------------------------------
    @property
    def hash_columns(self) -> tuple[str, str]:
        """The key and the attribute fingerprint, a history's last two columns."""
        return tuple(self.schema.names[-2:])

    def write_rows(self, rows: DataFrame, folder: str) -> None:
        """Write rows to a folder of the table, bucketed by key fingerprint and sorted in each bucket."""
        key, attr = self.hash_columns
        name, buckets = f"load_{uuid.uuid4().hex}", self._meta()["buckets"]
        bucketed = rows.select(*self.schema.names).repartition(key).write.bucketBy(buckets, key).sortBy(key, attr)
        bucketed.format("parquet").mode("overwrite").option("path", f"{self.root}/{folder}").saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")  # the files stay: the table only names them

    def stage(
        self,
        rows: DataFrame,
        load_no: int,
        load_date: datetime,
        known: tuple[int, int | None, int | None] | None = None,
        source_name: str | None = None,
    ) -> LoadEntry:
        """Write one load's rows to its folder; not visible until committed.

        Overwrites whatever an interrupted attempt left there.  Returns the row
        count and the lowest and highest surrogate key written, read back from
        the files (only the key column is scanned), as the entry to commit;
        ``known`` gives them when the caller already has them.
        """
        folder = self.load_folder(load_no)
        self.write_rows(rows, folder)
        if known is not None:
            return LoadEntry(load_no, load_date, *known, folder, source_name)
        stats = (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.root}/{folder}")
            .agg(F.count(F.lit(1)).alias("n"), F.min(self.schema.fields[0].name), F.max(self.schema.fields[0].name))
            .first()
        )
        return LoadEntry(load_no, load_date, int(stats[0]), stats[1], stats[2], folder, source_name)

    def commit(self, loaded: list[LoadEntry], retired: list[int] = (), archived: list[LoadEntry] = ()) -> None:
        """Publish staged loads, archive others and retire replaced ones in one log append."""
        start = max((r["entry_no"] for r in self.entries()), default=0) + 1
        now = datetime.now().replace(microsecond=0)
        rows = []
        for i, load_no in enumerate(retired):
            rows.append((start + i, "retired", load_no, None, None, None, None, None, now, None))
        start += len(rows)
        standing = [("loaded", e) for e in loaded] + [("archived", e) for e in archived]
        for i, (action, e) in enumerate(standing):
            rows.append((start + i, action, e.load_no, e.load_date, e.rows_written, e.first_sk, e.last_sk, e.folder, now, e.source_name))
        self.log.append(rows)
        self._entries = None


POINTER_SCHEMA = T.StructType(
    [
        T.StructField("switch_no", T.LongType(), False),
        T.StructField("copy", T.StringType(), False),
        T.StructField("switched_at", T.TimestampNTZType(), True),
    ]
)


class ToggleTable:
    """Two copies of one table behind a stable name (``copy_1`` / ``copy_2``)."""

    COPIES = ("copy_1", "copy_2")

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.pointer = MetaLog(spark, f"{self.root}/pointer", POINTER_SCHEMA)
        self.schema = schema

    def _last(self):
        rows = self.pointer.rows()
        return max(rows, key=lambda r: r["switch_no"]) if rows else None

    def current_copy(self) -> str | None:
        last = self._last()
        return None if last is None else last["copy"]

    def idle_copy(self) -> str:
        current = self.current_copy()
        return self.COPIES[0] if current != self.COPIES[0] else self.COPIES[1]

    def publish(self, df: DataFrame) -> str:
        """Write ``df`` into the idle copy, then point the name at it."""
        last = self._last()
        target = self.idle_copy()
        df.write.mode("overwrite").parquet(f"{self.root}/{target}")
        switch_no = 1 if last is None else last["switch_no"] + 1
        self.pointer.append([(switch_no, target, datetime.now().replace(microsecond=0))])
        return target

    def read(self) -> DataFrame:
        current = self.current_copy()
        if current is None:
            if self.schema is None:
                raise FileNotFoundError(f"{self.root} has never been published")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(f"{self.root}/{current}")
