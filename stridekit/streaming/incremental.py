"""Keeping the cleaned results current as raw files arrive.

A raw file may be re-sent under the same name with corrected content; only the rows of its newest
version (greatest ``file_modified``) may be seen. The stream appends one row for every raw line: the
cleaned result, or nulls where the cleaning job drops the line, so a version without results still
replaces the one before. Readers find each file's newest version with an aggregate over two columns
and leave the other rows out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stridekit.plans.cleaning import CLEAN_COLUMNS, rejection_reason, with_line_fields
from stridekit.streaming.jobs import read_stream, table_stream, trigger
from stridekit.streaming.storage import fresh_run_dir

VERSION_KEYS = ("file_name", "file_modified")
ROW_COLUMNS = (*VERSION_KEYS, *CLEAN_COLUMNS)
ROW_SCHEMA = "file_name string, file_modified timestamp, " + ", ".join(f"{c} string" for c in CLEAN_COLUMNS)


def versioned_rows(raw: DataFrame) -> DataFrame:
    """One row per raw line with its version; the result columns are null for dropped lines."""
    fielded = with_line_fields(raw.select(*VERSION_KEYS, "line"))
    result = F.when(rejection_reason().isNull(), F.struct(*CLEAN_COLUMNS)).alias("r")
    return fielded.select(*VERSION_KEYS, result).select(*VERSION_KEYS, *[F.col("r")[c].alias(c) for c in CLEAN_COLUMNS])


def start_upsert_stream(spark: SparkSession, source: str, table_dir: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None, file_glob: str | None = None) -> StreamingQuery:
    """Clean raw lines as they land and add them to the table in ``table_dir``."""
    rows = versioned_rows(read_stream(spark, source, max_files_per_trigger, file_glob))
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return trigger(writer, available_now).start(table_dir)


def _newest_versions(spark: SparkSession, table_dirs: tuple[str, ...]) -> DataFrame:
    rows = reduce(DataFrame.union, [spark.read.schema(ROW_SCHEMA).parquet(t).select(*ROW_COLUMNS) for t in table_dirs])
    newest = rows.groupBy("file_name").agg(F.max("file_modified").alias("file_modified"))
    return rows.join(newest, list(VERSION_KEYS), "left_semi").select(*ROW_COLUMNS)


def current_rows(spark: SparkSession, *table_dirs: str) -> DataFrame:
    """The cleaned rows of each file's newest version in one or several tables."""
    return _newest_versions(spark, table_dirs).where("name is not null")


def compact(spark: SparkSession, target_dir: str, *table_dirs: str) -> None:
    """Write the newest versions alone to ``target_dir``, a new table that takes the place of
    ``table_dirs``. Later files go to a table of their own, and both are read together."""
    _newest_versions(spark, table_dirs).write.parquet(target_dir)


def incremental_clean_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned results of the raw files, of which only the newest version counts."""
    run = fresh_run_dir(spark, "incremental_clean_upsert")
    start_upsert_stream(spark, table_dir=f"{run}/rows", checkpoint=f"{run}/checkpoint", **table_stream(tables_dir, "race_files")).awaitTermination()
    return current_rows(spark, f"{run}/rows")
