"""Parallel reads from an operational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_remote(
    spark: SparkSession,
    url: str,
    table: str,
    split_on: str,
    lower_bound: int,
    upper_bound: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` as ``partitions`` range queries on the numeric ``split_on``.

    Every range is one task, so the database is read in parallel.  The bounds
    only decide the split points; rows outside them land in the first and last
    ranges, so nothing is lost.  Filters and column selections on the result
    are pushed into the generated SQL.
    """
    return spark.read.jdbc(
        url,
        table,
        column=split_on,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=partitions,
        properties=properties or {},
    )
