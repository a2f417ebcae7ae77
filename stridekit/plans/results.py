"""Typed view of the cleaned result lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stridekit.sources.results import read_results


def typed_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned result lines read by position into typed rows (seconds, km, category word)."""
    return read_results(spark, tables_dir)
