"""Cleaning raw race result files into one table of result rows.

A raw file is named ``<yy><city><dd>.csv`` and holds ragged ``;`` lines: the rank, then
the runner's name as one field (``LAST First``) or two, then the time, the category and
the club in any order, sometimes with extra fields. The role of each field after the name
is decided from its content:

* it contains one of the category words -> the category (upper-cased);
* else it is a time token (see ``stridekit.functions.times``) -> the time, normalised;
* else -> the club (upper-cased).

Empty fields are skipped, a blank field erases the club, and later fields win. A line is
kept when its file name yields a race key and it has a name, a time and a category. The
whole job is a per-row projection and filter: one scan, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.categories import last_category_field, without_category_fields
from stridekit.functions.race_keys import race_key
from stridekit.functions.text import java_split, java_trim, last_field
from stridekit.functions.times import is_time_token, last_time_field, normalize_time, without_time_fields
from stridekit.sources.raw_files import read_race_files

CLEAN_COLUMNS = ("city", "year", "distance", "time", "category_raw", "rank_raw", "name", "club")
FIELD_COLUMNS = ("rank_raw", "name", "category_raw", "time", "club")

def with_runner(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``rank_raw``, ``name`` and ``rest`` (the fields after the name, rejoined by ``;``).

    ``rank_raw`` is field 0. If field 1 has a space followed by a non-space it is the whole
    name and the other fields start at field 2; otherwise the name is field 1, a space and
    field 2, and the others start at field 3. A line with one field or none only has a rank.
    The name is upper-cased and not trimmed.
    """
    base = df.columns
    split = df.select(*base, java_split(F.col(line_col), ";").alias("_fields"))
    fields = F.col("_fields")
    n = F.size(fields)
    f1 = F.get(fields, 1)
    joined = f1.rlike(" [^ ]")
    name = (
        F.when(n <= 1, F.lit(""))
        .when(joined, F.upper(f1))
        .otherwise(F.concat(F.upper(f1), F.lit(" "), F.upper(F.coalesce(F.get(fields, 2), F.lit("")))))
    )
    rest = (
        F.when(n <= 1, F.array().cast("array<string>"))
        .when(joined, F.slice(fields, 3, n))
        .otherwise(F.slice(fields, 4, n))
    )
    return split.select(
        *base,
        F.coalesce(F.get(fields, 0), F.lit("")).alias("rank_raw"),
        name.alias("name"),
        F.array_join(rest, ";").alias("rest"),
    )


def classify_fields(df: DataFrame, short_times: bool = False, rest_col: str = "rest") -> DataFrame:
    """Replace ``rest`` by ``category_raw``, ``time_raw`` and ``club``.

    Each non-empty field is trimmed; one containing a category word is the category
    (upper-cased), else a time token is the time, else it is the club (upper-cased); later
    fields win, and a blank field erases the club. Read with regular expressions over the
    rejoined text, all compiled code: the category is the last field containing a category
    word, the time the last field that is a time token (a token has no run of five letters,
    so it never contains a category word), and the club the last non-empty field left once
    category and time fields are emptied. Unset values are ``''`` (``time_raw``: NULL).
    """
    keep = [c for c in df.columns if c != rest_col]
    rest = F.col(rest_col)
    found = df.select(
        *keep,
        last_category_field(F.upper(rest)).alias("_cat"),
        last_time_field(rest, short_times).alias("time_raw"),
        last_field(without_category_fields(F.upper(without_time_fields(rest, short_times)))).alias("_club"),
    )
    return found.select(
        *keep,
        F.coalesce(java_trim(F.col("_cat")), F.lit("")).alias("category_raw"),
        "time_raw",
        java_trim(F.col("_club")).alias("club"),
    )


def normalize_times(df: DataFrame, token_col: str = "time_raw") -> DataFrame:
    """Replace the time token column by ``time`` in ``HH:MM:SS`` (``''`` when there is none)."""
    keep = [c for c in df.columns if c != token_col]
    return df.select(*keep, F.coalesce(normalize_time(F.col(token_col)), F.lit("")).alias("time"))


def with_line_values(df: DataFrame, short_times: bool = False, line_col: str = "line") -> DataFrame:
    """Add the five values the cleaning rules read from a raw line:
    ``rank_raw, name, category_raw, time, club`` (values never set are ``''``).

    The steps are separate projections so that Catalyst keeps each expensive column (the
    split line, the rejoined fields) computed once per line.
    """
    return normalize_times(classify_fields(with_runner(df, line_col), short_times))


def with_line_fields(raw: DataFrame, short_times: bool = False) -> DataFrame:
    """Add the race key (``key_valid, city, year, distance``) and the five line values."""
    keyed = raw.select("*", race_key(F.col("file_name")).alias("_key"))
    valued = with_line_values(keyed, short_times)
    return valued.select(
        *raw.columns,
        F.col("_key.valid").alias("key_valid"),
        F.col("_key.city").alias("city"),
        F.col("_key.year").alias("year"),
        F.col("_key.distance").alias("distance"),
        *FIELD_COLUMNS,
    )


def with_race_key(raw: DataFrame) -> DataFrame:
    """Add ``city, year, distance`` parsed from ``file_name`` (NULL when the name is not a race)."""
    key = race_key(F.col("file_name"))
    return raw.select("*", key["city"].alias("city"), key["year"].alias("year"), key["distance"].alias("distance"))


def drop_incomplete(fielded: DataFrame) -> DataFrame:
    """Keep the rows of ``with_line_fields`` that have a race key, a name, a time and a category."""
    return fielded.where(rejection_reason().isNull())


def rejection_reason() -> Column:
    """Why a line is dropped (the first reason that applies), NULL when it is kept."""
    return (
        F.when(~F.col("key_valid"), F.lit("bad_file_name"))
        .when(F.col("name") == "", F.lit("no_name"))
        .when(F.col("time") == "", F.lit("no_time"))
        .when(F.col("category_raw") == "", F.lit("no_category"))
    )


def clean_results(raw: DataFrame, short_times: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaning job over a ``file_name, line`` table: the kept lines as result rows.

    ``keep`` names extra input columns to carry (for example ``file_name``). Kept rows are
    emitted by a generator rather than a filter: a filter would be pushed below the field
    extraction and repeat the per-field work for every condition it tests.
    """
    needed = ["file_name", "line", *[c for c in keep if c not in ("file_name", "line")]]
    fielded = with_line_fields(raw.select(*needed), short_times)
    out = F.struct(*[F.col(c) for c in (*keep, *CLEAN_COLUMNS)])
    return fielded.select(F.inline(F.when(rejection_reason().isNull(), F.array(out))))


def clean_race_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the raw race file lines into typed result rows (repeated lines repeat)."""
    return clean_results(read_race_files(spark, tables_dir))


def clean_race_files_short_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning job, also accepting minutes-and-seconds times such as ``42:10``."""
    return clean_results(read_race_files(spark, tables_dir), short_times=True)


def raw_result_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every raw line, kept or not, the values the cleaning rules read from it."""
    raw = read_race_files(spark, tables_dir).select("file_name", "line")
    return with_line_values(raw).select("file_name", "line", "rank_raw", "name", "category_raw", "time", "club")


def rejected_lines(raw: DataFrame, short_times: bool = False) -> DataFrame:
    """The lines the cleaning job drops, with ``reason`` (emitted by a generator, as in
    ``clean_results``)."""
    fielded = with_line_fields(raw.select("file_name", "line"), short_times)
    reason = rejection_reason()
    out = F.struct(F.col("file_name"), F.col("line"), reason.alias("reason"))
    return fielded.select(F.inline(F.when(reason.isNotNull(), F.array(out))))


def rejected_race_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine: every raw line the cleaning job drops, with the first reason."""
    return rejected_lines(read_race_files(spark, tables_dir).select("file_name", "line"))


def cleaning_summary_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: lines read, kept and rejected (partial counts combine map-side)."""
    fielded = with_line_fields(read_race_files(spark, tables_dir).select("file_name", "line"))
    kept = rejection_reason().isNull().cast("bigint")
    return fielded.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(kept).alias("kept"),
    ).select("file_name", "lines", "kept", (F.col("lines") - F.col("kept")).alias("rejected"))


def race_file_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per raw file: its race key, validity, line count and last modification.

    The name is parsed once per file, after the lines are counted.
    """
    files = read_race_files(spark, tables_dir).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.max("file_modified").alias("last_modified")
    )
    key = race_key(F.col("file_name"))
    return files.select(
        "file_name",
        key["valid"].alias("valid"),
        key["city"].alias("city"),
        key["year"].alias("year"),
        key["distance"].alias("distance"),
        "lines",
        "last_modified",
    )


def time_tokens(raw: DataFrame, short_times: bool = False) -> DataFrame:
    """Every distinct time token of the raw lines with its normalised form."""
    lines = raw.select("line")
    tokens = lines.select(F.explode(F.split(F.col("line"), ";")).alias("f")).select(java_trim(F.col("f")).alias("token"))
    distinct = tokens.where(is_time_token(F.col("token"), short_times)).distinct()
    return distinct.select("token", normalize_time(F.col("token")).alias("time"))


def normalize_time_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each distinct time token found in the raw lines with its ``HH:MM:SS`` form."""
    return time_tokens(read_race_files(spark, tables_dir).select("line"))
