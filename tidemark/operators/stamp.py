"""Turning source rows into an extract: load stamp plus fingerprints."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.fingerprint import attr_fingerprint, hash_text, key_fingerprint
from tidemark.functions.time import ntz
from tidemark.spec import CaptureSpec


def stamp_load(df: DataFrame, source_name: str, load_date: datetime | str | Column) -> DataFrame:
    """Add the same load time and source name to every row."""
    return df.withColumns({"load_date": ntz(load_date), "source_name": F.lit(source_name)})


def with_hash_texts(df: DataFrame, spec: CaptureSpec) -> DataFrame:
    """Add ``key_text`` and ``attribute_text``: the exact strings that are hashed."""
    return df.withColumns(
        {"key_text": hash_text(df, spec.key), "attribute_text": hash_text(df, spec.attributes)}
    )


def build_extract(df: DataFrame, spec: CaptureSpec, load_date: datetime | str | Column) -> DataFrame:
    """Business columns, load stamp and both fingerprints, in extract order.

    ``load_date`` may be a column (for example ``snapshot_at``) so that several
    exports can be stamped in one pass.
    """
    stamped = df.select(
        *spec.columns,
        ntz(load_date).alias("load_date"),
        F.lit(spec.source_name).alias("source_name"),
    )
    return stamped.select(
        *spec.columns,
        "load_date",
        "source_name",
        key_fingerprint(stamped, spec.key, spec.hash_kind).alias(spec.key_hash_column),
        attr_fingerprint(stamped, spec.attributes, spec.hash_kind).alias(spec.extract_attr_hash),
    )
