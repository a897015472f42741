"""Column expressions and join helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.store import new_run_folder, remove_folder

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def fingerprint(*values: Column) -> Column:
    """A 128-bit key: two 64-bit hashes with different seeds, so that 10^12 texts do not collide."""
    return F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b"))


def splittable(aggregated: DataFrame) -> DataFrame:
    """Free an aggregate from its key partitioning.

    A join on the key then shuffles both sides, and adaptive execution can split
    the partitions of hot keys, which it cannot do under an aggregate.
    """
    return aggregated.hint("rebalance")


class Stored:
    """Tables that one run writes to the shared folder and reads again.

    That cuts the plan completely, also what Spark derives from it, which
    a loop would otherwise pile up on the driver, and gives later joins the real sizes.
    Tables that no later step reads are removed with :meth:`clear` or :meth:`replace`.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.tables, self.removed = spark, new_run_folder(spark, name), 0, 0

    def __call__(self, table: DataFrame) -> DataFrame:
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def _remove(self, upto: int) -> None:
        for number in range(self.removed + 1, upto + 1):
            remove_folder(self.spark, f"{self.folder}/{number}")
        self.removed = upto

    def clear(self) -> None:
        """Remove all tables stored so far."""
        self._remove(self.tables)

    def replace(self, table: DataFrame) -> DataFrame:
        """Store ``table`` and remove all tables stored before it."""
        kept = self(table)
        self._remove(self.tables - 1)
        return kept
