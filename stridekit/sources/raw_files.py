"""Raw race result files: one row per line, tagged with its file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.sources.tables import read_table


def read_raw_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file directly inside ``folder`` as text lines.

    Returns ``file_name, file_modified, line``. The name comes from the scan's file
    metadata, which is URL-encoded; ``+`` is protected before decoding so that it
    survives. No recursion and no extension filter: every file is a candidate and the
    cleaning rules decide from the name whether it is a race file.
    """
    text = spark.read.option("recursiveFileLookup", "false").text(folder)
    name = F.col("_metadata.file_name")
    return text.select(
        F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("value").alias("line"),
    )


def read_race_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``race_files`` table: ``file_name, file_modified, line``."""
    return read_table(spark, tables_dir, "race_files")
