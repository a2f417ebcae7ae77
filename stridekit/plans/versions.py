"""Versions of race files: what re-sent files changed, results over time, and deliveries.

A version is the lines of one ``file_name`` that share a ``file_modified``. It replaces the earlier
versions of that name, also if the cleaning job keeps none of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.operators.standings import reuse
from stridekit.plans.cleaning import CLEAN_COLUMNS, clean_results
from stridekit.sources.raw_files import read_race_files

VERSION = ("file_name", "file_modified")


def file_versions(raw: DataFrame) -> DataFrame:
    """``file_name, file_modified, lines, place, next_modified``: every version with its number
    of lines, its place among those of its name (from 1) and the version that replaced it."""
    versions = raw.groupBy(*VERSION).agg(F.count(F.lit(1)).alias("lines"))
    order = Window.partitionBy("file_name").orderBy("file_modified")
    return versions.select("*", F.row_number().over(order).alias("place"), F.lead("file_modified").over(order).alias("next_modified"))


def copies_by_version(raw: DataFrame) -> DataFrame:
    """How often each cleaned result occurs in each version."""
    return clean_results(raw, keep=VERSION).groupBy(*VERSION, *CLEAN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def corrections(raw: DataFrame) -> DataFrame:
    """Per later version and result, the copies in it minus those in the version before.

    Each count is added at its own version and taken off at the next one, so versions meet in an
    aggregate and no row is joined with another. Only files that came more than once are cleaned.
    """
    versions = file_versions(raw.select(*VERSION)).where("place > 1 or next_modified is not null")
    versions = reuse(versions.select(F.col("file_name").alias("_name"), F.col("file_modified").alias("_modified"), "place", "next_modified"))
    same = (F.col("file_name") == F.col("_name")) & (F.col("file_modified") == F.col("_modified"))
    counts = copies_by_version(raw.join(versions, same, "left_semi")).join(versions, same)
    added = F.when(F.col("place") > 1, F.struct(F.col("file_modified").alias("at"), F.col("copies").alias("n")))
    removed = F.when(F.col("next_modified").isNotNull(), F.struct(F.col("next_modified").alias("at"), (-F.col("copies")).alias("n")))
    changes = counts.select("file_name", *CLEAN_COLUMNS, F.explode(F.array_compact(F.array(added, removed))).alias("c"))
    total = changes.groupBy("file_name", F.col("c.at").alias("file_modified"), *CLEAN_COLUMNS).agg(F.sum("c.n").alias("change"))
    return total.where("change <> 0")


def result_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each re-sent version of a race file changed in the cleaned results."""
    return corrections(read_race_files(spark, tables_dir))


def history(raw: DataFrame) -> DataFrame:
    """Every cleaned result with the time from which and until which it was current.

    Versions in a row that hold a result equally often become one row: their places and their
    numbers among the versions with that many copies grow in step.
    """
    versions = reuse(file_versions(raw.select(*VERSION)).drop("lines"))
    counts = copies_by_version(raw).join(versions, list(VERSION))
    result = ["file_name", *CLEAN_COLUMNS, "copies"]
    step = F.col("place") - F.row_number().over(Window.partitionBy(*result).orderBy("place"))
    runs = counts.withColumn("_run", step).groupBy(*result, "_run")
    return runs.agg(F.min("file_modified").alias("valid_from"), F.max_by("next_modified", "place").alias("valid_to")).drop("_run")


def results_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned result with the time span in which it was current."""
    return history(read_race_files(spark, tables_dir))


def deliveries(raw: DataFrame, hours: float = 6) -> DataFrame:
    """Group the versions of all files into deliveries, which end before a pause of ``hours``.

    Time is cut into slots as long as the pause. All landings in a slot belong together, so only
    one row per slot, however many files landed, goes through the search for pauses.
    """
    if not hours > 0:
        raise ValueError("hours must be above 0")
    pause = int(hours * 3_600_000_000)
    versions = file_versions(raw.select(*VERSION)).select(*VERSION, "lines", F.expr(f"unix_micros(file_modified) div {pause} - int(unix_micros(file_modified) % {pause} < 0)").alias("slot"))
    slots = versions.groupBy("slot").agg(F.min("file_modified").alias("first"), F.max("file_modified").alias("last"), F.count(F.lit(1)).alias("n"))
    order = Window.orderBy("slot")
    opens = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) >= pause
    numbered = slots.withColumn("_opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn("_delivery", F.sum("_opens").over(order))
    whole = Window.partitionBy("_delivery")
    spans = numbered.select(
        F.col("slot").alias("_slot"),
        F.min("first").over(whole).alias("delivery_start"),
        F.max("last").over(whole).alias("delivery_end"),
        F.sum("n").over(whole).alias("versions"),
    )
    return versions.join(spans, F.col("slot") == F.col("_slot")).select(*VERSION, "delivery_start", "delivery_end", "versions", "lines")


def delivery_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which race files arrived together."""
    return deliveries(read_race_files(spark, tables_dir))
