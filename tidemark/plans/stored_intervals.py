"""Validity intervals kept beside a history, so that a load only works on the keys it touched."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce
from hashlib import md5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import ntz
from tidemark.operators.temporal import next_load
from tidemark.sources.store import HistoryTable, MetaLog

CLOSING_LOG_SCHEMA = T.StructType(
    [
        T.StructField("terminate_date", T.TimestampNTZType(), False),
        T.StructField("loads", T.StringType(), False),
        T.StructField("folder", T.StringType(), False),
    ]
)


class StoredIntervals:
    """Which versions each load of ``history`` ended, stored once and never rewritten.

    A load ends the latest earlier versions of the keys it brings.  What is stored for a load time holds
    as long as the history has the same loads up to that time; after a rebuild or a new layout the times
    concerned are worked out again.
    """

    def __init__(self, history: HistoryTable):
        self.history = history
        self.root = f"{history.root}/closings"
        self.log = MetaLog(history.spark, f"{self.root}/log", CLOSING_LOG_SCHEMA)

    def _loads_until(self) -> dict[datetime, str]:
        """For each load time, a digest that names all loads up to it."""
        digests, so_far = {}, md5()
        for e in self.history.visible_loads():
            so_far.update(f"{e.load_no},".encode())
            digests[e.load_date] = so_far.hexdigest()
        return digests

    def _known(self) -> dict[datetime, str]:
        """The folder that holds for each load time already worked out."""
        now = self._loads_until()
        return {r["terminate_date"]: r["folder"] for r in self.log.rows() if now.get(r["terminate_date"]) == r["loads"]}

    def update(self) -> list[datetime]:
        """Work out the load times that are not stored yet: call it after each load.  Returns those times."""
        known, digests = self._known(), self._loads_until()
        missing = [t for t in digests if t not in known]
        if missing:
            key, folder = self.history.hash_columns[0], uuid.uuid4().hex
            loads = self.history.visible_loads(max(missing))
            touched = self.history.read([e for e in loads if e.load_date in missing]).select(key).distinct()
            with self.history.in_buckets(loads) as stored:
                ended = next_load(stored.select(key, "load_date").join(touched, key, "left_semi"), key, "load_date")
                ended = ended.filter(F.col("_next").isin([ntz(t) for t in missing]))
                ended.toDF(key, "load_date", "terminate_date").write.parquet(f"{self.root}/{folder}")
            self.log.append([(t, digests[t], folder) for t in missing])
        return missing

    def read(self) -> DataFrame:
        """The history with ``effective_date`` and ``terminate_date``, as ``type2_intervals`` gives them."""
        self.update()
        rows, key = self.history.read(), self.history.hash_columns[0]
        times: dict[str, list[datetime]] = {}
        for t, folder in self._known().items():
            times.setdefault(folder, []).append(t)
        closings = [
            self.history.spark.read.parquet(f"{self.root}/{folder}").filter(F.col("terminate_date").isin([ntz(t) for t in found]))
            for folder, found in times.items()
        ]
        dated = rows.withColumn("effective_date", F.col("load_date"))
        if not closings:
            return dated.withColumn("terminate_date", F.lit(None).cast("timestamp_ntz"))
        joined = dated.join(reduce(DataFrame.unionAll, closings), [key, "load_date"], "left")
        return joined.select(*rows.columns, "effective_date", "terminate_date")
