"""Reading source tables with a declared schema.

The change-capture format depends on exact column types (the hash text of a
decimal differs from that of a double), so a source whose file schema does not
match its declaration stops the job before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

JOB_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("job_id", T.LongType()),
        T.StructField("fk_1", T.LongType()),
        T.StructField("fk_2", T.LongType()),
        T.StructField("attr_1", T.DecimalType(18, 2)),
        T.StructField("attr_2", T.StringType()),
        T.StructField("attr_3", T.TimestampNTZType()),
        T.StructField("attr_4", T.BinaryType()),
        T.StructField("attr_5", T.StringType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
    ]
)

PERSON_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("business_organization_fk", T.LongType()),
        T.StructField("contact_info_fk", T.LongType()),
        T.StructField("udf_collection_fk", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("middle_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("snapshot_at", T.TimestampNTZType()),
    ]
)


class SchemaMismatch(ValueError):
    """A source column is missing or has another type than declared."""


def check_schema(actual: T.StructType, declared: T.StructType, where: str = "source") -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {found[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_declared(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read Parquet at ``path``, check it against ``schema`` and project.

    Only the footer is read for the check.  ``columns`` selects a subset, kept
    in declared order, so the scan reads only those columns.
    """
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, where=path)
    names = [f.name for f in schema.fields]
    if columns is not None:
        unknown = set(columns) - set(names)
        if unknown:
            raise SchemaMismatch(f"{path}: unknown columns {sorted(unknown)}")
        names = [n for n in names if n in set(columns)]
    return df.select(*names)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(folder, name))


def read_job_snapshot(spark: SparkSession, folder: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_declared(spark, table_path(folder, "job_snapshot"), JOB_SNAPSHOT_SCHEMA, columns)


def read_person_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "person_snapshot"), PERSON_SNAPSHOT_SCHEMA)
