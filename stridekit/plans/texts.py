"""Text forms of results: cleaned result lines and point lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.operators.numbering import number_by_group
from stridekit.plans.cleaning import clean_results
from stridekit.sources.points import read_points
from stridekit.sources.raw_files import read_race_files


def cleaned_result_line(df: DataFrame) -> Column:
    """``city;year;distance;<TAB>time;category_raw;rank_raw;name;club;``"""
    return F.concat(
        F.concat_ws(";", "city", "year", "distance"), F.lit(";\t"),
        F.concat_ws(";", "time", "category_raw", "rank_raw", "name", "club"), F.lit(";"),
    )


def cleaned_lines(clean: DataFrame) -> DataFrame:
    """Numbered text lines of cleaned rows, in byte order of ``city;year;distance;``."""
    race = F.concat(F.concat_ws(";", "city", "year", "distance"), F.lit(";"))
    lines = clean.select(race.alias("race"), cleaned_result_line(clean).alias("line"))
    return number_by_group(lines, "race", "line").select("line_no", "line")


def cleaned_results_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned results in the text layout the analysis jobs read back."""
    return cleaned_lines(clean_results(read_race_files(spark, tables_dir)))


def point_lines(points_df: DataFrame) -> DataFrame:
    """``id<TAB>Point2D.Double[x, y]`` per point (the layout of the original point files)."""
    return points_df.select(
        "id",
        F.format_string("%d\tPoint2D.Double[%s, %s]", "id", F.col("x").cast("string"), F.col("y").cast("string")).alias("line"),
    )


def points_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored points as text lines of id and coordinates."""
    return point_lines(read_points(spark, tables_dir))
