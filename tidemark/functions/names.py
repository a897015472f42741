"""Name cleaning for the person dimension.

Source names sometimes carry HTML numeric character references such as
``O&#39;Neil``.  A value that contains ``&#`` loses every ``;`` together with the
run of ``&``, ``#`` and digits directly before it; nothing is decoded, so
``Ren&#233;e`` becomes ``Rene`` and ``A&#x27;B`` becomes ``A&#xB``.  A value
without ``&#`` is left alone, so ``Lee; Jr`` keeps its semicolon.  Stored names
are cut to 100 characters and an empty result is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REFERENCE_MARK = "&#"
REFERENCE_PATTERN = r"[&#0-9]*;"
NAME_WIDTH = 100


def has_reference(c: Column) -> Column:
    return F.coalesce(c.contains(REFERENCE_MARK), F.lit(False))


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, REFERENCE_PATTERN, "")


def _fit(c: Column) -> Column:
    cut = F.substring(c, 1, NAME_WIDTH)
    return F.when(cut == "", F.lit(None).cast("string")).otherwise(cut)


def clean_name(c: Column) -> Column:
    """Cleaned name as the dimension stores it (see the module docstring)."""
    return _fit(F.when(has_reference(c), _strip(c)).otherwise(c))


def display_name(last: Column, first: Column, middle: Column) -> Column:
    """``Last, First M.``; if either name holds ``&#`` both are cleaned.

    NULL parts read as empty text, so the result is never NULL.  The initial is
    added only when the middle name is neither NULL nor empty.
    """
    either = has_reference(last) | has_reference(first)
    last_part = F.when(either, _strip(last)).otherwise(last)
    first_part = F.when(either, _strip(first)).otherwise(first)
    last_part = F.coalesce(F.substring(last_part, 1, NAME_WIDTH), F.lit(""))
    first_part = F.coalesce(F.substring(first_part, 1, NAME_WIDTH), F.lit(""))
    initial = F.when(
        middle.isNotNull() & (middle != ""),
        F.concat(F.lit(" "), F.upper(F.substring(middle, 1, 1)), F.lit(".")),
    ).otherwise(F.lit(""))
    return F.concat(last_part, F.lit(", "), first_part, initial)
