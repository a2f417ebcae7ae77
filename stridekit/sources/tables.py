"""Access to the Parquet tables of a data folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# Column types of the input tables. Declaring them spares every read a pass over the
# Parquet footers to infer the schema.
TABLE_SCHEMAS = {
    "race_files": "file_name string, file_modified timestamp, line string",
    "result_lines": "line string",
    "city_lines": "line string",
    "points": "id bigint, x double, y double",
    "prediction_requests": "request_id bigint, category string, prev_distance string, prev_time string, next_distance string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
