"""Hot groups: a third of all rows are copies of one row, and one key has thousands of rows.

The exports are made up for the test.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tidemark.operators.temporal import flag_current
from tidemark.operators.validate import JOB_RULES, quarantine, valid_rows
from tidemark.plans.job_exports import JobExports
from tidemark.sources.tables import JOB_SNAPSHOT_SCHEMA

T1, T2 = datetime(2024, 1, 1, 8), datetime(2024, 1, 2, 8)


def exports(spark):
    normal = spark.range(0, 20000).select(
        (F.col("id") % 10000 + 10).alias("job_id"),
        F.lit(1).cast("bigint").alias("fk_1"),
        F.lit(None).cast("bigint").alias("fk_2"),
        F.lit(Decimal("1.50")).cast("decimal(18,2)").alias("attr_1"),
        F.concat(F.lit("n"), (F.col("id") % 10000).cast("string"), F.when(F.col("id") >= 10000, F.lit("-b")).otherwise(F.lit(""))).alias("attr_2"),
        F.lit(None).cast("timestamp_ntz").alias("attr_3"),
        F.lit(None).cast("binary").alias("attr_4"),
        F.lit("x").alias("attr_5"),
        F.when(F.col("id") < 10000, F.lit(T1)).otherwise(F.lit(T2)).cast("timestamp_ntz").alias("snapshot_at"),
    )
    copies = spark.range(0, 12000).select(
        F.lit(1).cast("bigint").alias("job_id"), F.lit(7).cast("bigint").alias("fk_1"), F.lit(None).cast("bigint").alias("fk_2"),
        F.lit(None).cast("decimal(18,2)").alias("attr_1"), F.lit("hot").alias("attr_2"),
        F.lit(None).cast("timestamp_ntz").alias("attr_3"), F.lit(None).cast("binary").alias("attr_4"),
        F.lit(None).cast("string").alias("attr_5"), F.lit(T1).cast("timestamp_ntz").alias("snapshot_at"),
    )
    conflicting = spark.range(0, 3000).select(
        F.lit(2).cast("bigint").alias("job_id"), F.col("id").alias("fk_1"), F.lit(None).cast("bigint").alias("fk_2"),
        F.lit(None).cast("decimal(18,2)").alias("attr_1"), F.lit("conflict").alias("attr_2"),
        F.lit(None).cast("timestamp_ntz").alias("attr_3"), F.lit(None).cast("binary").alias("attr_4"),
        F.lit(None).cast("string").alias("attr_5"), F.lit(T2).cast("timestamp_ntz").alias("snapshot_at"),
    )
    return spark.createDataFrame(normal.unionByName(copies).unionByName(conflicting).rdd, JOB_SNAPSHOT_SCHEMA)


def test_hot_copies_and_hot_conflicts_give_exact_results(spark):
    df = exports(spark).repartition(16)
    verdicts = quarantine(df, JOB_RULES)
    hot = verdicts.filter(F.col("job_id") == 1).collect()
    assert [(r.repeats, r.verdict) for r in hot] == [(12000, "valid")]
    assert verdicts.filter(F.col("job_id") == 2).select("verdict").distinct().collect()[0].verdict == "conflicting_key"
    assert verdicts.agg(F.sum("repeats")).first()[0] == df.count()
    valid = valid_rows(df, JOB_RULES)
    assert valid.count() == 20001
    assert valid.filter(F.col("job_id") == 2).count() == 0
    history = JobExports(df).history()
    assert history.count() == 20001
    flags = {r.current_version: r["count"] for r in flag_current(history).groupBy("current_version").count().collect()}
    assert flags == {"Y": 10001, "N": 10000}
