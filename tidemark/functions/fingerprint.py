"""Row fingerprints.

A fingerprint is a hash of a fixed text form of some columns.  The text form is
what makes two rows "the same version", so it is defined once here:

* integers in plain decimal;
* decimals without trailing fractional zeros, without a bare point and without a
  zero before the point (``100.00`` -> ``100``, ``0.50`` -> ``.5``,
  ``-0.50`` -> ``-.5``);
* timestamps as ``yyyy-Mon-dd-HH:mm:ss`` with an English month abbreviation;
  fractions of a second are not part of the text;
* binary values as upper-case hex;
* strings exactly as stored;
* a NULL gives an empty slot, and the slots are joined by ``^`` without escaping.

The separator is not escaped and NULL reads as empty text, so ``('a^b', 'c')``
and ``('a', 'b^c')`` share a text, as do NULL and ``''``.  That is the intended
rule of the history format; the audits in ``tidemark.operators.audit`` report
when it hides a change.

All expressions are Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEPARATOR = "^"
TIMESTAMP_TEXT_FORMAT = "yyyy-MMM-dd-HH:mm:ss"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def number_text(c: Column) -> Column:
    """Decimal text with trailing fractional zeros and a leading ``0.`` removed."""
    s = c.cast("string")
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    s = F.regexp_replace(s, r"\.$", "")
    return F.regexp_replace(s, r"^(-?)0\.", "$1.")


def timestamp_text(c: Column) -> Column:
    """Timestamp text to the second, e.g. ``2024-Mar-05-17:04:09``."""
    return F.date_format(c, TIMESTAMP_TEXT_FORMAT)


def zoneless_timestamp_text(c: Column) -> Column:
    """The same text of a timestamp without zone, whatever the session's time zone.

    Formatting would pass through that zone and move times that it skips in spring.
    """
    text = c.cast("timestamp_ntz").cast("string")
    month = F.date_format(F.make_date(F.lit(2000), F.month(c.cast("date")), F.lit(1)), "MMM")
    return F.concat(F.substring_index(text, "-", 1), F.lit("-"), month, F.lit("-"), F.regexp_extract(text, r"-(\d\d) ", 1), F.lit("-"), F.regexp_extract(text, r" (\d\d:\d\d:\d\d)", 1))


def value_text(c: Column, data_type: T.DataType) -> Column:
    """Text of one value for hashing; NULL stays NULL."""
    if isinstance(data_type, _INTEGRAL):
        return c.cast("string")
    if isinstance(data_type, T.DecimalType):
        return number_text(c)
    if isinstance(data_type, (T.TimestampNTZType, T.DateType)):
        return zoneless_timestamp_text(c)
    if isinstance(data_type, T.TimestampType):
        return timestamp_text(c)
    if isinstance(data_type, T.BinaryType):
        return F.hex(c)
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.BooleanType):
        return c.cast("string")
    raise TypeError(
        f"cannot fingerprint a {data_type.simpleString()} column: cast floating "
        "point values to a declared decimal first; nested types are not supported"
    )


def hash_text(df: DataFrame, columns: Sequence[str]) -> Column:
    """The ``^``-joined text of ``columns`` in the given order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [F.coalesce(value_text(F.col(c), types[c]), F.lit("")) for c in columns]
    return F.concat_ws(SEPARATOR, *parts)


def fingerprint(text: Column, kind: str = "md5") -> Column:
    """Hash a text column: upper-case hex MD5, or a signed 64-bit xxhash64."""
    if kind == "md5":
        return F.upper(F.md5(text))
    if kind == "xxhash64":
        return F.xxhash64(text)
    raise ValueError(f"unknown hash kind {kind!r}")


def key_fingerprint(df: DataFrame, key: Sequence[str], kind: str = "md5") -> Column:
    """Fingerprint of the business key's text."""
    return fingerprint(hash_text(df, key), kind)


def attr_fingerprint(df: DataFrame, attributes: Sequence[str], kind: str = "md5") -> Column:
    """Fingerprint of the attribute columns' text, in the given order."""
    return fingerprint(hash_text(df, attributes), kind)
