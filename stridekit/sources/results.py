"""Cleaned result lines (``city;yy;dd;<TAB>HH:MM:SS;CATEGORY;rank;NAME;CLUB;``) as typed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.categories import category_tail, category_token
from stridekit.functions.text import java_trim, strip_trailing_separators
from stridekit.functions.times import seconds_of_parts, time_to_seconds
from stridekit.operators.projection import select_where
from stridekit.sources.tables import read_table

RESULT_FIELDS = ("city", "year", "distance", "time", "category_raw", "rank_raw", "name", "club")


def distance_km(distance: Column) -> Column:
    """Distance text as an integer when it is 1 to 9 ASCII digits, else NULL."""
    return F.when(distance.rlike(r"\A[0-9]{1,9}\z"), distance.try_cast("int"))


def parse_result_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Read cleaned result lines by position into typed rows.

    Fields after the last non-empty field are NULL, an empty field before a non-empty
    one is ``''``; lines without any non-empty field are dropped. ``time`` loses the tab
    the text layout puts in front of it. Derived columns: ``time_s`` (seconds),
    ``distance_km`` (numeric distance) and ``category`` (the category word).

    The line is split once, the time once, and the typed row is emitted by a generator,
    so filters on the derived columns never repeat the parsing.
    """
    stripped = strip_trailing_separators(F.col(line_col), ";")
    split = lines.select((stripped != "").alias("_ok"), F.split(stripped, ";").alias("_f"))
    fields = split.select(
        "_ok",
        *[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(RESULT_FIELDS)],
    ).select("*", java_trim(F.col("time")).alias("_time"))
    timed = fields.select("*", F.split(F.col("_time"), ":").alias("_parts"))
    return select_where(
        timed,
        F.col("_ok"),
        F.col("city"),
        F.col("year"),
        F.col("distance"),
        F.col("_time").alias("time"),
        F.col("category_raw"),
        F.col("rank_raw"),
        F.col("name"),
        F.col("club"),
        seconds_of_parts(F.col("_parts")).alias("time_s"),
        distance_km(F.col("distance")).alias("distance_km"),
        category_token(F.col("category_raw")).alias("category"),
    )


def read_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``result_lines`` table as typed rows."""
    return parse_result_lines(read_table(spark, tables_dir, "result_lines"))


def read_result_text(spark: SparkSession, path: str) -> DataFrame:
    """Cleaned result lines written as text files (any folder of text) as typed rows."""
    return parse_result_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def with_measures(df: DataFrame) -> DataFrame:
    """Add ``time_s`` and ``distance_km`` to a table with ``time`` and ``distance`` text
    (for example the output of the cleaning job)."""
    return df.withColumns(
        {"time_s": time_to_seconds(F.col("time")), "distance_km": distance_km(F.col("distance"))}
    )


def with_category(df: DataFrame, rule: str = "token") -> DataFrame:
    """Add ``category`` from ``category_raw``.

    ``token``: the first space-separated word of the upper-cased text that is a category
    word (NULL if none). ``tail``: the upper-cased text after its first word, trimmed.
    """
    if rule == "token":
        return df.withColumn("category", category_token(F.col("category_raw")))
    if rule == "tail":
        return df.withColumn("category", category_tail(F.col("category_raw")))
    raise ValueError(f"rule must be 'token' or 'tail', got {rule!r}")
