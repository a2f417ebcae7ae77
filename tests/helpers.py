"""Building small tables inside tests."""

from __future__ import annotations

from stridekit.sources.cities import parse_city_lines
from stridekit.sources.results import parse_result_lines


def raw_lines(spark, rows):
    """``file_name, line`` rows."""
    return spark.createDataFrame(rows, "file_name string, line string")


def result_rows(spark, lines):
    """Typed results from cleaned result lines."""
    return parse_result_lines(spark.createDataFrame([(x,) for x in lines], "line string"))


def result_line(city, year, distance, seconds, category, rank, name, club=""):
    h, rem = divmod(seconds, 3600)
    m, s = divmod(rem, 60)
    return f"{city};{year};{distance};\t{h:02d}:{m:02d}:{s:02d};{category};{rank};{name};{club};"


def city_rows(spark, lines):
    return parse_city_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
