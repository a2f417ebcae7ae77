"""Race key (city, year, distance) from a result file name such as ``16paris10.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The file stem: two digits of year, 2 to 30 non-space characters, optionally two more
# digits. Year is the first two characters and distance the last two, even when the
# distance characters are not digits.
FILE_STEM_PATTERN = r"\A[0-9]{2}[^ \t\n\x0B\f\r]{2,30}(?:[0-9]{2})?\z"


def file_stem(file_name: Column) -> Column:
    """File name without one final lower-case ``.csv`` (plain string functions, no regex)."""
    n = F.length(file_name)
    return F.when(file_name.endswith(".csv"), file_name.substr(F.lit(1), n - 4)).otherwise(file_name)


def race_key(file_name: Column) -> Column:
    """Struct ``(valid, city, year, distance)`` parsed from a file name.

    ``valid`` is false and the parts are NULL when the stem does not have the race shape.
    The shape is tested once and decides between two whole structs.
    """
    stem = file_stem(file_name)
    n = F.length(stem)
    found = F.struct(
        F.lit(True).alias("valid"),
        stem.substr(F.lit(3), n - 4).alias("city"),
        stem.substr(F.lit(1), F.lit(2)).alias("year"),
        stem.substr(n - 1, F.lit(2)).alias("distance"),
    )
    nothing = F.lit(None).cast("string")
    missing = F.struct(F.lit(False).alias("valid"), nothing.alias("city"), nothing.alias("year"), nothing.alias("distance"))
    return F.when(stem.rlike(FILE_STEM_PATTERN), found).otherwise(missing)
