"""A current image of a mutable source, merged export by export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.store import ToggleTable


class ImageTable:
    """Latest row per key; each merge inserts new keys and replaces known ones.

    Without a table format that supports ``MERGE``, a merge rewrites the image
    into the idle copy of a :class:`ToggleTable` and then switches to it, so a
    failed merge leaves the previous image in place.  Keys absent from the
    merged rows are kept, so nothing is ever deleted.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], seen_column: str):
        self.spark = spark
        self.key = key
        self.seen_column = seen_column
        self.copies = ToggleTable(spark, root)

    def merge(self, rows: DataFrame) -> None:
        if self.copies.current_copy() is None:
            merged = rows
        else:
            current = self.copies.read()
            kept = current.join(rows.select(*self.key), self.key, "left_anti")
            merged = kept.unionByName(rows)
        self.copies.publish(merged)

    def read(self) -> DataFrame:
        return self.copies.read()
