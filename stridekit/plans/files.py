"""Raw race files as a whole: files re-sent under another name with the same content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.race_keys import race_key
from stridekit.plans.cleaning import CLEAN_COLUMNS, clean_results
from stridekit.sources.raw_files import read_race_files

_WIDE = "decimal(38,0)"


def content_fingerprints(raw: DataFrame) -> DataFrame:
    """Per file name: its line count and an order-independent fingerprint of its lines.

    The fingerprint sums two independent hashes of each line (64-bit xxHash and 32-bit
    Murmur3) in wide decimals, so it identifies the multiset of lines (order ignored,
    repeats counted) and is computed with map-side partial sums even for a huge file.
    """
    return raw.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line").cast(_WIDE)).alias("h1"),
        F.sum(F.hash("line").cast(_WIDE)).alias("h2"),
        F.sum(F.length("line").cast(_WIDE)).alias("h3"),
    )


def repeated_files(raw: DataFrame) -> DataFrame:
    """File names whose content equals that of at least one other name."""
    prints = content_fingerprints(raw)
    groups = prints.groupBy("lines", "h1", "h2", "h3").agg(
        F.count(F.lit(1)).alias("group_size"), F.min("file_name").alias("original")
    ).where(F.col("group_size") >= 2)
    return prints.join(groups, ["lines", "h1", "h2", "h3"], "inner").select(
        "file_name", "original", "group_size", "lines"
    )


def repeated_race_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw race files sent again under another name with the same content."""
    return repeated_files(read_race_files(spark, tables_dir).select("file_name", "line"))


def consolidate(raw: DataFrame) -> DataFrame:
    """Each result once: newest version of every race file, without copies sent under other
    names (the first name in byte order counts) and without repeated rows."""
    races = raw.where(race_key(F.col("file_name"))["valid"])
    newest = races.groupBy(F.col("file_name").alias("_name")).agg(F.max("file_modified").alias("_newest"))
    current = races.join(newest, (F.col("file_name") == F.col("_name")) & (F.col("file_modified") == F.col("_newest")))
    current = current.select("file_name", "line")
    originals = content_fingerprints(current).groupBy("lines", "h1", "h2", "h3").agg(F.min("file_name").alias("_name"))
    kept = current.join(originals.select("_name"), F.col("file_name") == F.col("_name"), "left_semi")
    return clean_results(kept).select(*CLEAN_COLUMNS).distinct()


def consolidated_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One results table from everything delivered, with each result once."""
    return consolidate(read_race_files(spark, tables_dir))
