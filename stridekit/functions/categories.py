"""Runner category words and the three ways results are matched against them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridekit.functions.text import java_trim

# The nine runner category words of the race results, in their usual order.
CATEGORY_WORDS = (
    "VETERAN",
    "SENIOR",
    "JUNIOR",
    "MINIME",
    "CADET",
    "ESPOIR",
    "CADETTE",
    "BENJAMIN",
    "HANDISPORT",
)

_ALTERNATION = "|".join(CATEGORY_WORDS)
# A category word as a whole space-separated word (start/end of text or a single space
# on each side; tabs do not separate words).
_WORD_PATTERN = r"(?:\A| )(" + _ALTERNATION + r")(?= |\z)"


def contains_category(col: Column) -> Column:
    """True when the text contains a category word anywhere (substring match)."""
    return col.rlike(_ALTERNATION)


# For "contains a category word" a word that contains another listed word adds nothing
# (CADETTE contains CADET), and a one-character lookahead on the words' first letters lets
# the search skip most positions without trying every alternative.
_CONTAINED = [w for w in CATEGORY_WORDS if not any(o != w and o in w for o in CATEGORY_WORDS)]
_FIRST_LETTERS = "".join(sorted({w[0] for w in _CONTAINED}))
_CATEGORY_FIELD = r"[^;]*?(?=[" + _FIRST_LETTERS + r"])(?:" + "|".join(_CONTAINED) + r")[^;]*+"


def last_category_field(upper_fields_text: Column) -> Column:
    """The last field of an upper-cased ``;``-joined text containing a category word."""
    found = F.regexp_extract_all(upper_fields_text, F.lit(r"(?:\A|;)(" + _CATEGORY_FIELD + ")"), 1)
    return F.try_element_at(found, F.lit(-1))


def without_category_fields(upper_fields_text: Column) -> Column:
    """The upper-cased ``;``-joined text with every field containing a category word emptied."""
    return F.regexp_replace(upper_fields_text, r"(\A|;)" + _CATEGORY_FIELD, "$1")


def category_word(col: Column) -> Column:
    """First space-separated word equal to a category word, case-sensitive; else NULL."""
    word = F.regexp_extract(col, _WORD_PATTERN, 1)
    return F.when(word != "", word)


def category_token(col: Column) -> Column:
    """First space-separated word of the upper-cased text equal to a category word."""
    return category_word(F.upper(col))


def category_tail(col: Column) -> Column:
    """Everything after the first space-separated word of the upper-cased text, trimmed.

    ``'M SENIOR'`` gives ``'SENIOR'`` and ``'SENIOR'`` gives ``''``.
    """
    up = F.upper(col)
    cut = F.instr(up, " ")
    return F.when(col.isNull(), F.lit(None)).when(
        cut > 0, java_trim(up.substr(cut + 1, F.lit(1 << 30)))
    ).otherwise(F.lit(""))
