"""Surrogate keys that do not depend on partitioning.

Rows are numbered in ``(key_hash, attr_hash)`` order within each load, starting
at a given value, and each load's numbers follow the previous load's.  The rows
are never moved to one partition: they are bucketed by a hash prefix (the first
four hex digits of an MD5, or the top 16 bits of a 64-bit hash), each bucket
counts its rows, a small table of cumulative bucket counts gives every bucket its
first number, and ``row_number`` runs inside the bucket.  Because the prefix
preserves the hash order, the result equals a global ``row_number`` over the
hashes, and the same input always gets the same keys.

The windows without a partition key run over that offset table, never over
data rows.  The offset table holds one row per (load, bucket), so its size is bounded by
loads x 65,536 and not by the data; one load is numbered by up to 65,536
parallel tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_BITS = 16


def hash_prefix(c: Column, kind: str) -> Column:
    """Bucket of a fingerprint whose order agrees with the fingerprint's order."""
    if kind == "md5":
        return F.substring(c, 1, PREFIX_BITS // 4)
    return F.shiftright(c, 64 - PREFIX_BITS)


def assign_surrogate_keys(
    df: DataFrame,
    sk_column: str,
    start: int,
    order: Sequence[str],
    hash_kind: str,
    load_column: str | None = None,
) -> DataFrame:
    """Add ``sk_column`` numbered from ``start`` in ``order`` within each load.

    ``order[0]`` must be a fingerprint column.  With ``load_column`` the loads are
    numbered one after another in ascending load order; without it the whole
    frame is one load.
    """
    if load_column is None:
        d = df.withColumn("_bucket", hash_prefix(F.col(order[0]), hash_kind))
        counts = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
        running = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        offsets = counts.select("_bucket", (F.lit(start) + F.sum("_n").over(running) - F.col("_n")).alias("_base"))
        in_bucket = Window.partitionBy("_bucket").orderBy(*order)
        numbered = d.join(offsets, "_bucket").withColumn(sk_column, F.col("_base") + F.row_number().over(in_bucket) - 1)
        return numbered.drop("_bucket", "_base")

    d = df.withColumns({"_load": F.col(load_column), "_bucket": hash_prefix(F.col(order[0]), hash_kind)})
    counts = d.groupBy("_load", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("_load").agg(F.sum("_n").alias("_total"))
    every_load = Window.orderBy("_load").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = totals.select(
        "_load", (F.lit(start) + F.sum("_total").over(every_load) - F.col("_total")).alias("_load_base")
    )
    in_load = Window.partitionBy("_load").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = counts.join(totals, "_load").select(
        "_load",
        "_bucket",
        (F.col("_load_base") + F.sum("_n").over(in_load) - F.col("_n")).alias("_base"),
    )
    in_bucket = Window.partitionBy("_load", "_bucket").orderBy(*order)
    numbered = d.join(offsets, ["_load", "_bucket"]).withColumn(
        sk_column, F.col("_base") + F.row_number().over(in_bucket) - 1
    )
    return numbered.drop("_load", "_bucket", "_base")
