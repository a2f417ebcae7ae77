"""Runners across all results: spellings of their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.names import plain_words
from stridekit.operators.standings import reuse
from stridekit.plans.cleaning import clean_results
from stridekit.sources.raw_files import read_race_files
from stridekit.sources.results import read_results


def identities(names: DataFrame) -> DataFrame:
    """``name, runner, spellings, results`` per distinct ``name`` that has a letter.

    ``runner`` has the words of the name in capitals, without accents and in byte order;
    ``spellings`` counts the names that share it and ``results`` the rows with this name.
    """
    counts = names.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("results"))
    named = reuse(counts.select("name", plain_words("name").alias("runner"), "results").where("runner <> ''"))
    shared = named.groupBy(F.col("runner").alias("_runner")).agg(F.count(F.lit(1)).alias("spellings"))
    return named.join(shared, F.col("runner") == F.col("_runner")).select("name", "runner", "spellings", "results")


def runner_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The different spellings of each runner's name in the raw files and the result lines."""
    cleaned = clean_results(read_race_files(spark, tables_dir)).select("name")
    return identities(cleaned.union(read_results(spark, tables_dir).select("name")))
