"""Plain forms of names, in which case, accents and punctuation don't matter.

Spark has no Unicode decomposition, so these are vectorised Python functions. Call them on
distinct names only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def letters_only(name: str) -> str:
    """The name in capitals without accents; whatever is not a letter becomes a space."""
    if not name.isascii():
        name = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c)[0] != "M")
    return "".join(c if c.isalpha() else " " for c in name.upper())


def plain_words(name: Column | str) -> Column:
    """The words of a name in byte order: ``'NÉAIS Le-Drafen 7'`` gives ``'DRAFEN LE NEAIS'``."""

    def sort(names: pd.Series) -> pd.Series:
        return names.map(lambda n: " ".join(sorted(letters_only(n).split())), na_action="ignore")

    return F.pandas_udf(sort, "string")(name)


def plain_letters(name: Column | str) -> Column:
    """The letters of a name: ``'St-Véran 1'`` gives ``'STVERAN'``."""

    def join(names: pd.Series) -> pd.Series:
        return names.map(lambda n: letters_only(n).replace(" ", ""), na_action="ignore")

    return F.pandas_udf(join, "string")(name)
