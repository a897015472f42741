"""Helpers for comparing a Spark result with a reference result."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal


def normalize(value):
    """A comparable, hashable form of one value from Spark or DuckDB."""
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    return value


def rows_of(records) -> list[tuple]:
    return [tuple(normalize(v) for v in r) for r in records]


def diff_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False, limit: int = 5) -> str:
    """Empty when equal (as multisets, or as sequences when ``ordered``)."""
    if ordered:
        if actual == expected:
            return ""
        for i, (a, e) in enumerate(zip(actual, expected)):
            if a != e:
                return f"row {i}: {a} != {e}"
        return f"lengths {len(actual)} != {len(expected)}"
    a, e = Counter(actual), Counter(expected)
    if a == e:
        return ""
    extra = list((a - e).elements())[:limit]
    missing = list((e - a).elements())[:limit]
    return f"{len(actual)} vs {len(expected)} rows; unexpected {extra}; missing {missing}"
