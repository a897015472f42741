"""The sample scenario: a mixed-type source, two loads, a repeat and the temporal views.

The source rows are made up for the test: 5,000 jobs whose values follow simple
rules, then 100 inserts and four single-column updates.
"""

from datetime import datetime

from pyspark.sql import functions as F

from tidemark.operators.edit import update_rows
from tidemark.operators.stamp import build_extract
from tidemark.operators.temporal import as_of, flag_current, lookup_keys, type2_intervals
from tidemark.plans.capture import ChangeCapture
from tidemark.sources.store import new_run_folder
from tidemark.spec import JOB_SPEC

T1, T2 = datetime(2024, 1, 1, 8), datetime(2024, 1, 2, 8)


def source(spark, first, count):
    i = F.col("id")
    return spark.range(first, first + count).select(
        (10000 + i).alias("job_id"),
        (20000 + i * 7 % 30000).alias("fk_1"),
        F.when(i % 3 == 0, F.lit(None)).otherwise(20000 + i * 11 % 20000).cast("bigint").alias("fk_2"),
        (F.lit(1000) + i * F.lit(3.25)).cast("decimal(18,2)").alias("attr_1"),
        F.concat(F.lit("N"), i.cast("string")).alias("attr_2"),
        (F.lit("2023-12-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), i.cast("int"))).alias("attr_3"),
        F.unhex(F.md5(i.cast("string"))).alias("attr_4"),
        F.concat(F.lit("T"), i.cast("string")).alias("attr_5"),
    )


def test_sample_scenario(spark):
    s1 = source(spark, 1, 5000)
    assert s1.filter(F.col("fk_2").isNull()).count() == 1666
    capture = ChangeCapture(spark, new_run_folder(spark, "test"), JOB_SPEC)
    assert capture.load(build_extract(s1, JOB_SPEC, T1), T1).count() == 5000

    inserts = source(spark, 20001, 100)
    s2 = s1.unionByName(inserts)
    edits = spark.createDataFrame([(11000, None)], "job_id bigint, fk_2 bigint")
    s2 = update_rows(s2, edits, ["job_id"], ["fk_2"])
    s2 = update_rows(s2, spark.createDataFrame([(12000, 100)], "job_id bigint, attr_1 int").select(
        "job_id", F.col("attr_1").cast("decimal(18,2)")), ["job_id"], ["attr_1"])
    s2 = update_rows(s2, spark.createDataFrame([(13000, T2)], "job_id bigint, attr_3 timestamp_ntz"), ["job_id"], ["attr_3"])
    s2 = update_rows(s2, spark.createDataFrame([(14000, "final version")], "job_id bigint, attr_5 string"), ["job_id"], ["attr_5"])
    assert s2.columns == s1.columns
    assert s2.filter(F.col("job_id") == 11000).first().fk_2 is None

    assert capture.load(build_extract(s2, JOB_SPEC, T2), T2).count() == 104
    later = datetime(2024, 1, 3, 8)
    assert capture.load(build_extract(s2, JOB_SPEC, later), later).count() == 0

    history = capture.history.read()
    flags = {r.current_version: r["count"] for r in flag_current(history).groupBy("current_version").count().collect()}
    assert flags == {"Y": 5100, "N": 4}
    assert as_of(history, datetime(2023, 12, 31)).count() == 0
    assert as_of(history, T1).count() == 5000
    assert as_of(history, T2).count() == 5100
    versions = sorted(
        (r.effective_date, r.terminate_date)
        for r in lookup_keys(type2_intervals(history), "job_id", [14000, 14000, 99999999], key_hash="key_hash").collect()
    )
    assert versions == [(T1, T2), (T2, None)]
    assert history.select("sk").distinct().count() == 5104
    assert history.agg(F.min("sk"), F.max("sk")).first() == (1_000_000, 1_005_103)
