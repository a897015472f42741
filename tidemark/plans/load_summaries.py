"""A small summary of each load's keys, from which any span of loads is answered without its rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import ntz
from tidemark.sources.store import HistoryTable, LoadEntry, MetaLog

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("load_no", T.LongType(), False),
        T.StructField("load_date", T.TimestampNTZType(), False),
        T.StructField("keys", T.BinaryType(), True),
    ]
)


class LoadSummaries:
    """HyperLogLog sketches of the values of ``key`` that each load of ``history`` captured.

    Sketches can be merged, so a key that several loads captured counts once.  With ``precision``
    14 a sketch takes at most 16 KB and an estimate is within 2.5% nearly always.
    """

    def __init__(self, history: HistoryTable, key: str, precision: int = 14):
        self.history, self.key, self.precision = history, key, precision
        self.table = MetaLog(history.spark, f"{history.root}/summaries-{key}", SUMMARY_SCHEMA)

    def _loads(self) -> list[LoadEntry]:
        """Every load that captured something, archived parts included."""
        return [e for e in self.history.visible_loads() + self.history.archived_loads() if e.rows_written]

    def update(self) -> None:
        """Summarise the loads that have no summary yet: call it after each load.  Only their rows are read."""
        known = {r["load_no"] for r in self.table.read().select("load_no").collect()}
        missing = [e for e in self._loads() if e.load_no not in known]
        if missing:
            sketch = F.hll_sketch_agg(self.key, self.precision).alias("keys")
            parts = [self.history.read([e]).agg(sketch).select(F.lit(e.load_no).cast("long").alias("load_no"), ntz(e.load_date).alias("load_date"), "keys") for e in missing]
            reduce(DataFrame.unionAll, parts).coalesce(1).write.mode("append").parquet(self.table.path)

    def distinct_keys_by_span(self) -> DataFrame:
        """``from_load``, ``to_load`` and ``est_keys``, the keys captured between both, for every pair of load times."""
        loads = self._loads()
        times = sorted({e.load_date for e in loads})
        if not times:
            return self.history.spark.createDataFrame([], "from_load timestamp_ntz, to_load timestamp_ntz, est_keys double")
        stored = self.table.read().filter(F.col("load_no").isin([e.load_no for e in loads]))
        per_time = stored.groupBy(F.col("load_date").alias("to_load")).agg(F.hll_union_agg("keys").alias("keys"))
        starts = F.filter(F.array(*[ntz(t) for t in times]), lambda t: t <= F.col("to_load"))
        spans = per_time.select(F.explode(starts).alias("from_load"), "to_load", "keys")
        so_far = F.hll_union_agg("keys").over(Window.partitionBy("from_load").orderBy("to_load"))
        merged = spans.select("from_load", "to_load", so_far.alias("keys"))
        return merged.select("from_load", "to_load", F.hll_sketch_estimate("keys").cast("double").alias("est_keys"))
