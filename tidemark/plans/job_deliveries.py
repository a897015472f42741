"""Loading deliveries that name only the changed and the deleted jobs.

A delivery stands for a full export: the state before it, with the rows of every job that it
names replaced.  Jobs that it doesn't name have been loaded already, so only the delivered rows
are validated, compared and appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import key_fingerprint
from tidemark.functions.time import ntz
from tidemark.operators.changes import removals
from tidemark.plans.job_exports import JobExports, JobLoader, export_times
from tidemark.sources.exports import land_exports
from tidemark.sources.store import new_run_folder, temporary_run_folder
from tidemark.sources.tables import read_table


def delivered_removals(last_export: DataFrame, deliveries: DataFrame, key: str, at: str, deleted: str) -> DataFrame:
    """Keys (``key``, ``removed_at``) that a delivery removes.

    A key is removed when a delivery names it without any live row and it existed
    before: in ``last_export`` or by the latest earlier delivery that names it.  A key has one row
    for each delivery that names it, so the window stays small.
    """
    live = F.max(~F.coalesce(F.col(deleted), F.lit(False)))
    named = deliveries.groupBy(key, at).agg(live.alias("live"))
    before = named.withColumn("earlier", F.lag("live").over(Window.partitionBy(key).orderBy(at)))
    known = last_export.select(F.col(key).alias("known"), F.lit(True).alias("exported")).distinct()
    states = before.join(known, F.col(key).eqNullSafe(F.col("known")), "left")
    existed = F.coalesce("earlier", "exported", F.lit(False))
    return states.filter(existed & ~F.col("live")).select(key, F.col(at).alias("removed_at"))


def job_delta_export_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load all full exports, then every later delivery; return the history and the tombstones.

    ``record`` tells versions from tombstones.  Each delivery gets its own load, its quarantined
    rows and its folder of tombstones; a delivery loaded before is skipped.  Exports and deliveries
    are split into folders first, which are removed at the end, so that each load reads only its own.
    """
    out = out or new_run_folder(spark, "job-history")
    path = f"{out}/tombstones"
    with temporary_run_folder(spark, "job-arrivals") as landing:
        exports = JobExports.from_folder(spark, folder).landed(f"{landing}/exports")
        JobLoader(spark, out, exports).replay()
        last = exports.times[-1]
        later = read_table(spark, folder, "job_delta").filter(F.col("snapshot_at") > ntz(last))
        deliveries = land_exports(later, f"{landing}/deliveries")
        live = deliveries.filter(~F.coalesce("deleted", F.lit(False))).select(*exports.snapshot.columns)
        history = JobLoader(spark, out, JobExports(live)).replay(export_times(deliveries))

        present = exports.snapshot.select("job_id", "snapshot_at")
        gone = removals(present, "job_id", "snapshot_at").select("job_id", "removed_at").unionByName(
            delivered_removals(exports.rows_of(last), deliveries, "job_id", "snapshot_at", "deleted")
        )
        stones = gone.select("job_id", key_fingerprint(gone, ["job_id"]).alias("key_hash"), F.col("removed_at").alias("load_date"))
        by_load = stones.withColumn("removed", F.regexp_replace(F.col("load_date").cast("string"), "[^0-9]", "-"))
        by_load.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("removed").parquet(path)
    stored = spark.read.schema(stones.schema).parquet(path).select(F.lit("tombstone").alias("record"), *stones.columns)
    versions = history.read()
    return versions.select(F.lit("version").alias("record"), *versions.columns).unionByName(stored, allowMissingColumns=True)
