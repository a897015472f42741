"""Reports over the refresh log of the loading jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import ntz
from tidemark.sources.tables import read_table

OBJECT = ["refresh_group", "object_name", "source_name"]


def latest_status(log: DataFrame) -> DataFrame:
    """Latest run per refreshed object and its number of failed runs.

    The latest run has the greatest ``job_runtime``, ties going to the larger
    ``refresh_run_id``; repeated log rows count once.  One aggregation with a
    map-side combine: no window over an object's whole log.
    """
    run = F.struct("job_runtime", "refresh_run_id", "status", "rows_processed")
    return log.groupBy(*OBJECT).agg(
        F.max_by(run, F.struct("job_runtime", "refresh_run_id")).alias("_last"),
        F.count_distinct(F.when(F.col("status") == "FAILED", F.col("refresh_run_id"))).alias("failed_runs"),
    ).select(
        *OBJECT,
        F.col("_last.refresh_run_id").alias("refresh_run_id"),
        F.col("_last.job_runtime").alias("job_runtime"),
        F.col("_last.status").alias("status"),
        F.col("_last.rows_processed").alias("rows_processed"),
        F.col("failed_runs").cast("bigint"),
    )


def refresh_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run of every refreshed object with its failure count."""
    return latest_status(read_table(spark, folder, "refresh_history"))


def load_report(log: DataFrame, group: int, day: datetime | str) -> DataFrame:
    """One group's runs strictly after midnight of ``day``, in run order."""
    midnight = F.to_date(ntz(day)).cast("timestamp_ntz")
    rows = log.filter((F.col("refresh_group") == group) & (F.col("job_runtime") > midnight))
    return rows.orderBy("job_runtime", "step", "object_name", "refresh_run_id")


def refresh_load_report(spark: SparkSession, folder: str, group: int = 30, day: datetime | str | None = None) -> DataFrame:
    """Runs of ``group`` since the start of ``day`` (default: the day of the latest run)."""
    log = read_table(spark, folder, "refresh_history")
    if day is None:
        day = log.agg(F.max("job_runtime")).first()[0]
    return load_report(log, group, day)


def _of_object(runs: DataFrame, figures: DataFrame) -> DataFrame:
    """Join an object's figures to its runs, also where part of its name is NULL."""
    named = figures.withColumnsRenamed({c: f"_{c}" for c in OBJECT})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in OBJECT]
    return runs.join(named, same).drop(*[f"_{c}" for c in OBJECT])


def change_volume_forecast(spark: SparkSession, folder: str, spread: float = 3.0) -> DataFrame:
    """Each successful run against its object's usual volume and run time.

    The usual values are the median rows processed and median run seconds of the
    object's successful runs; the spread is the median absolute deviation.  A
    run is flagged when it lies more than ``spread`` deviations (at least one
    row or one second) from the median.
    """
    log = read_table(spark, folder, "refresh_history").dropDuplicates(["refresh_run_id"])
    ok = log.filter((F.col("status") == "SUCCESS") & F.col("finished_at").isNotNull())
    seconds = F.expr("timestampdiff(MICROSECOND, job_runtime, finished_at)") / 1e6
    runs = ok.select(*OBJECT, "refresh_run_id", "job_runtime", "rows_processed", seconds.alias("run_seconds"))
    medians = runs.groupBy(*OBJECT).agg(
        F.percentile_approx("rows_processed", 0.5).alias("expected_rows"),
        F.percentile_approx("run_seconds", 0.5).alias("expected_seconds"),
        F.count(F.lit(1)).alias("runs_seen"),
    )
    dev = _of_object(runs, medians)
    spreads = dev.groupBy(*OBJECT).agg(
        F.percentile_approx(F.abs(F.col("rows_processed") - F.col("expected_rows")), 0.5).alias("rows_mad"),
        F.percentile_approx(F.abs(F.col("run_seconds") - F.col("expected_seconds")), 0.5).alias("seconds_mad"),
    )
    out = _of_object(dev, spreads)
    rows_limit = F.greatest(F.col("rows_mad") * spread, F.lit(1.0))
    secs_limit = F.greatest(F.col("seconds_mad") * spread, F.lit(1.0))
    return out.select(
        *OBJECT,
        "refresh_run_id",
        "job_runtime",
        "rows_processed",
        F.col("run_seconds").cast("double"),
        F.col("expected_rows").cast("double"),
        F.col("expected_seconds").cast("double"),
        F.col("runs_seen").cast("bigint"),
        (F.abs(F.col("rows_processed") - F.col("expected_rows")) > rows_limit).alias("volume_outlier"),
        (F.abs(F.col("run_seconds") - F.col("expected_seconds")) > secs_limit).alias("runtime_outlier"),
    )
