"""Exports of a source table, stored in a folder each so that a load reads only its own."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import ntz

EXPORT_FOLDERS = T.StructType([T.StructField("export_date", T.DateType()), T.StructField("exported_at", T.StringType())])


def _folders(at: Column) -> dict[str, Column]:
    return {"export_date": F.to_date(at), "exported_at": F.regexp_replace(at.cast("string"), "[^0-9]", "-")}


def land_exports(rows: DataFrame, path: str, export: str = "snapshot_at") -> DataFrame:
    """Write rows partitioned by export day and time, replacing only those exports; return what ``path`` holds.

    Small exports get one file, large ones are split.
    """
    folders = _folders(F.col(export))
    (
        rows.withColumns(folders)
        .hint("rebalance", *folders)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*folders)
        .parquet(path)
    )
    source = [f for f in rows.schema.fields if f.name not in folders]
    return rows.sparkSession.read.schema(T.StructType(source + EXPORT_FOLDERS.fields)).parquet(path)


def rows_of_export(rows: DataFrame, t: datetime, export: str = "snapshot_at") -> DataFrame:
    """The rows of export ``t``.  Of landed exports only its own folder is opened."""
    picked = rows.filter(F.col(export) == ntz(t))
    for column, value in _folders(ntz(t)).items():
        if column in rows.columns:
            picked = picked.filter(F.col(column) == value).drop(column)
    return picked
