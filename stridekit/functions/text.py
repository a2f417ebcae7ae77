"""Field splitting and trimming with the semantics of the original Java text jobs.

Java's ``String.split`` drops trailing empty fields and ``String.trim`` removes every
character up to U+0020 (tabs and control characters included). Spark's ``split`` keeps
trailing empty fields and ``trim`` only removes spaces, so both are re-expressed here
with built-in expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by Java's String.trim(): U+0000 to U+0020.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))


def java_trim(col: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020, like Java's String.trim."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(JAVA_TRIM_CHARS))


def strip_trailing_separators(col: Column | str, sep: str) -> Column:
    """Drop a run of separators at the end of the text (trailing empty fields)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(c, F.lit(sep))


def java_split(col: Column | str, sep: str) -> Column:
    """Split on a literal separator and drop trailing empty fields, like Java's split.

    An input made only of separators (or empty) gives the one-element array ``['']``;
    callers treat it as a line with no non-empty field.
    """
    return F.split(strip_trailing_separators(col, sep), re.escape(sep))


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, NULL when the array is shorter."""
    return F.get(fields, index)


def is_integer_text(col: Column) -> Column:
    """True when the text is an optionally signed base-10 integer of ASCII digits."""
    return col.rlike(r"\A[+-]?[0-9]+\z")


def to_long(col: Column) -> Column:
    """Parse an optionally signed base-10 integer into bigint; NULL if malformed or too big."""
    return F.when(is_integer_text(col), col.try_cast("bigint"))


def last_field(col: Column, sep: str = ";") -> Column:
    """The last non-empty field of a separated text (``''`` when there is none)."""
    return F.substring_index(strip_trailing_separators(col, sep), sep, -1)
