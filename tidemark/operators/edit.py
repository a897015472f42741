"""Editing a source image: setting columns on the rows of given keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def update_rows(df: DataFrame, updates: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Set ``columns`` on the rows of ``df`` whose key appears in ``updates``.

    ``updates`` holds the key and the new values; a NULL in it sets the column to
    NULL (a plain ``coalesce`` would keep the old value).  Rows without an update
    pass through unchanged, and the column order of ``df`` is kept.  ``updates``
    must hold at most one row per key.
    """
    new = updates.select(
        *[F.col(k).alias(f"_u_{k}") for k in key],
        *[F.col(c).alias(f"_u_{c}") for c in columns],
        F.lit(True).alias("_u_hit"),
    )
    cond = F.lit(True)
    for k in key:
        cond = cond & (df[k] == new[f"_u_{k}"])
    joined = df.join(new, cond, "left")
    hit = F.coalesce(F.col("_u_hit"), F.lit(False))
    return joined.select(
        *[
            F.when(hit, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )
