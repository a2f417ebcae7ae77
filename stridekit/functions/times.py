"""Finishing-time tokens: recognising them, normalising them, converting to seconds.

Raw result files write times in many notations (``1:02:03``, ``1h02m03s``, ``1h02mn03s``,
``1'02'03``, ``42:10.55`` ...). A field is a time token when it fully matches one of the
shapes below; the token is then rewritten to ``HH:MM:SS`` by replacing every non-digit
by ``:``. The shapes are deliberately loose (any non-space character may separate the
digit groups), so dates such as ``12/05/1985`` and licence numbers pass as times; the
analyses downstream keep that behaviour.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridekit.functions.text import java_trim, to_long

# Hours-minutes-seconds shapes: h:mm:ss with an optional trailing mark, h:mm::ss with a
# trailing mark (two-letter minute unit), and h::mm:ss (two-letter hour unit).
TIME_PATTERN = r"""(?x)\A (?:
    [0-9]{1,2} [^\ \t\n\x0B\f\r] [0-9]{2} [^\ \t\n\x0B\f\r] [0-9]{2} [^\ \t\n\x0B\f\r]?
  | [0-9]{1,2} [^\ \t\n\x0B\f\r] [0-9]{2} [^\ \t\n\x0B\f\r]{2} [0-9]{2} [^\ \t\n\x0B\f\r]
  | [0-9]{1,2} [^\ \t\n\x0B\f\r]{2} [0-9]{2} [^\ \t\n\x0B\f\r] [0-9]{2}
)\z"""

# Minutes-and-seconds shapes (mm:ss, mm'ss", mm::ss'), accepted only on request.
SHORT_TIME_PATTERN = r"""(?x)\A (?:
    [0-9]{2} [^\ \t\n\x0B\f\r] [0-9]{2} [^\ \t\n\x0B\f\r]?
  | [0-9]{2} [^\ \t\n\x0B\f\r]{2} [0-9]{2} [^\ \t\n\x0B\f\r]
)\z"""

# The same shapes as a field of a ``;``-separated line, before trimming: no part may cross a
# ``;``, and the last character is above U+0020, which is what trimming leaves.
FIELD_TIMES = r"""
    [0-9]{1,2} [^\ \t\n\x0B\f\r;] [0-9]{2} [^\ \t\n\x0B\f\r;] [0-9]{2} [^\x00-\x20;]?
  | [0-9]{1,2} [^\ \t\n\x0B\f\r;] [0-9]{2} [^\ \t\n\x0B\f\r;]{2} [0-9]{2} [^\x00-\x20;]
  | [0-9]{1,2} [^\ \t\n\x0B\f\r;]{2} [0-9]{2} [^\ \t\n\x0B\f\r;] [0-9]{2}"""
FIELD_SHORT_TIMES = r"""
  | [0-9]{2} [^\ \t\n\x0B\f\r;] [0-9]{2} [^\x00-\x20;]?
  | [0-9]{2} [^\ \t\n\x0B\f\r;]{2} [0-9]{2} [^\x00-\x20;]"""


def _time_field(before: str, short_times: bool) -> str:
    """A whole field that is a time token, with the characters up to U+0020 around it."""
    shapes = FIELD_TIMES + (FIELD_SHORT_TIMES if short_times else "")
    return rf"(?x){before} [\x00-\x20]* ({shapes}) [\x00-\x20]* (?=;|\z)"


def last_time_field(fields_text: Column, short_times: bool = False) -> Column:
    """The trimmed last field of a ``;``-joined text that is a time token; NULL if none."""
    found = F.regexp_extract_all(fields_text, F.lit(_time_field(r"(?:\A|;)", short_times)), 1)
    return F.try_element_at(found, F.lit(-1))


def without_time_fields(fields_text: Column, short_times: bool = False) -> Column:
    """The ``;``-joined text with every time-token field emptied."""
    return F.regexp_replace(fields_text, _time_field(r"(?<=\A|;)", short_times), "")


def is_time_token(col: Column, short_times: bool = False) -> Column:
    """True when the (already trimmed) text is a time token."""
    test = col.rlike(TIME_PATTERN)
    if short_times:
        test = test | col.rlike(SHORT_TIME_PATTERN)
    return test


def normalize_time(col: Column) -> Column:
    """Rewrite a time token to ``HH:MM:SS``.

    Every non-digit becomes ``:``; one trailing ``:`` is dropped (unless the text is a
    single character); each ``::`` becomes ``:`` in one left-to-right pass. Then one part
    ``X`` gives ``00:X:00``, two parts gain a leading ``00:``, and three parts with a
    one-digit first part gain a leading ``0``. Anything else is returned as it stands.
    """
    colons = F.regexp_replace(col, "[^0-9]", ":")
    n = F.length(colons)
    no_tail = F.when((n > 1) & colons.endswith(":"), colons.substr(F.lit(1), n - 1)).otherwise(colons)
    squeezed = F.replace(no_tail, F.lit("::"), F.lit(":"))
    # Number of ':'-separated parts, ignoring trailing empty parts.
    parts = F.size(F.split(F.regexp_replace(squeezed, r":+\z", ""), ":"))
    first = F.substring_index(squeezed, ":", 1)
    return (
        F.when(parts == 1, F.concat(F.lit("00:"), first, F.lit(":00")))
        .when(parts == 2, F.concat(F.lit("00:"), squeezed))
        .when((parts == 3) & (F.length(first) == 1), F.concat(F.lit("0"), squeezed))
        .otherwise(squeezed)
    )


def time_to_seconds(col: Column) -> Column:
    """Seconds of a ``H:M:S`` text: ``h*3600 + m*60 + s``.

    The text is trimmed first. It needs at least three ``:``-separated parts whose first
    three are optionally signed integers; otherwise, or on overflow, the result is NULL.
    """
    return seconds_of_parts(F.split(java_trim(col), ":"))


def seconds_of_parts(parts: Column) -> Column:
    """``h*3600 + m*60 + s`` from the first three parts of a split time; NULL if malformed."""
    h, m, s = (to_long(F.get(parts, i)) for i in range(3))
    return F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), F.try_multiply(m, F.lit(60))), s)


def time_param_seconds(text: str | None) -> int:
    """Seconds of a time given as a parameter, converted as result times are.

    Raises ``ValueError`` when the text does not convert (fewer than three ``:`` parts or
    a part that is not an integer).
    """
    if text is None:
        raise ValueError("missing time parameter")
    trimmed = text.strip("".join(chr(c) for c in range(0x21)))
    parts = trimmed.split(":")
    if len(parts) < 3 or not all(re.fullmatch(r"[+-]?[0-9]+", p) for p in parts[:3]):
        raise ValueError(f"time {text!r} is not H:MM:SS")
    h, m, s = (int(p) for p in parts[:3])
    return h * 3600 + m * 60 + s
