import pytest
from pyspark.sql import types as T

from tidemark.plans.job_exports import JobExports
from tidemark.sources.image import ImageTable
from tidemark.sources.store import ToggleTable, new_run_folder
from tidemark.sources.tables import JOB_SNAPSHOT_SCHEMA, SchemaMismatch, read_declared, read_job_snapshot


def test_toggle_publishes_into_the_idle_copy(spark):
    toggle = ToggleTable(spark, new_run_folder(spark, "test"), T.StructType([T.StructField("v", T.LongType())]))
    assert toggle.read().count() == 0
    first = toggle.publish(spark.range(3).withColumnRenamed("id", "v"))
    second = toggle.publish(spark.range(5).withColumnRenamed("id", "v"))
    assert first != second
    assert toggle.read().count() == 5
    assert spark.read.parquet(f"{toggle.root}/{first}").count() == 3


def test_image_merge_inserts_replaces_and_keeps(spark):
    image = ImageTable(spark, new_run_folder(spark, "test"), key=["k"], seen_column="seen")
    image.merge(spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k bigint, v string, seen int"))
    batch = spark.createDataFrame([(2, None, 2), (3, "c", 2)], "k bigint, v string, seen int")
    image.merge(batch)
    image.merge(batch)
    assert sorted(map(tuple, image.read().collect())) == [(1, "a", 1), (2, None, 2), (3, "c", 2)]


def test_declared_schema_is_enforced(spark, data_root):
    path = f"{data_root}/sf0.001/job_snapshot.parquet"
    df = read_job_snapshot(spark, f"{data_root}/sf0.001", ["attr_5", "job_id"])
    assert df.columns == ["job_id", "attr_5"]
    wrong = T.StructType([*JOB_SNAPSHOT_SCHEMA.fields[:3], T.StructField("attr_1", T.DoubleType())])
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, wrong)
    missing = T.StructType([*JOB_SNAPSHOT_SCHEMA.fields, T.StructField("attr_6", T.StringType())])
    with pytest.raises(SchemaMismatch):
        read_declared(spark, path, missing)


def test_failed_publish_leaves_readers_on_the_previous_copy(spark):
    from pyspark.sql import functions as F

    toggle = ToggleTable(spark, new_run_folder(spark, "test"))
    toggle.publish(spark.range(4).withColumnRenamed("id", "v"))
    broken = spark.range(6).select(F.col("id").alias("v"), F.assert_true(F.col("id") < 3).alias("check"))
    with pytest.raises(Exception):
        toggle.publish(broken)
    assert sorted(r.v for r in toggle.read().collect()) == [0, 1, 2, 3]
    toggle.publish(spark.range(2).withColumnRenamed("id", "v"))
    assert toggle.read().count() == 2


def test_relanding_an_export_replaces_only_its_day(spark, data_root):
    from pyspark.sql import functions as F

    from tidemark.sources.exports import land_exports

    rows = read_job_snapshot(spark, f"{data_root}/sf0.001").withColumn("export_date", F.to_date("snapshot_at"))
    out = new_run_folder(spark, "test-archive")
    land_exports(rows, out)
    day = rows.agg(F.min("export_date")).first()[0]
    land_exports(rows.filter(F.col("export_date") == day), out)
    land_exports(rows.filter(F.col("export_date") == day), out)
    archive = spark.read.parquet(out)
    assert archive.count() == rows.count()
    per_day = {r.export_date: r["count"] for r in archive.groupBy("export_date").count().collect()}
    assert per_day == {r.export_date: r["count"] for r in rows.groupBy("export_date").count().collect()}
    exports = JobExports(spark.read.parquet(out))
    pruned = exports.rows_of(exports.times[0])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(export_date" in pruned
