"""Running totals over tables that were sorted into partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def totals_before(rows: DataFrame, part: str, amount: Column) -> DataFrame:
    """``part`` and ``before``: what ``amount`` adds up to over all rows of lower parts.

    ``part`` is the number of a written partition, so the result has one small row for each file.
    """
    totals = rows.groupBy(part).agg(F.sum(amount).alias("total"))
    earlier = W.orderBy(part).rowsBetween(W.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
