"""All printed reports from raw race files in one run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.categories import category_tail
from stridekit.operators.ranking import top_k
from stridekit.operators.standings import reuse
from stridekit.plans.cleaning import clean_results
from stridekit.plans.jobs import parse_k
from stridekit.plans.races import club_entries, participation, participation_by_category, speed_histogram_of, timed
from stridekit.sources.raw_files import read_race_files, read_raw_results
from stridekit.sources.results import with_category, with_measures
from stridekit.sources.text_sink import write_lines

REPORTS = ("top_races", "top_races_by_category", "top_performances", "top_performances_by_category", "top_clubs", "speed_histogram")


def report_lines(raw: DataFrame, k: int = 10) -> DataFrame:
    """``report, line`` and the order of lines in each report, ``group`` then ``position``.

    The cleaned rows are written once and read by all six reports. Of several entries that tie
    for a position, the one whose line comes first in byte order is printed.
    """
    if not isinstance(k, int) or isinstance(k, bool):
        raise ValueError(f"k must be an integer, got {k!r}")
    results = reuse(with_category(with_measures(clean_results(raw))))

    def ranked(report: str, rows: DataFrame, groups: list[str], measure: str, descending: bool, head: str, tail) -> DataFrame:
        """Lines ``head - position<TAB>tail``; ``head`` names the group, if any."""
        best = top_k(rows.withColumn("tail", tail), groups, measure, k, descending, carry=["tail"])
        line = F.concat(F.format_string(head, *groups), F.col("position").cast("string"), F.lit("\t"), F.col("tail"))
        return best.select(F.lit(report).alias("report"), F.concat_ws(";", *groups).alias("group"), "position", line.alias("line"))

    one, two = "%s - ", "(%s, %s) - "
    race = F.concat_ws(";", "city", "year", "distance")
    entered = F.concat(F.lit(" : "), F.col("participants").cast("string"))
    run = F.concat(F.lit(" : "), F.col("time"), F.lit(";"), F.col("name"))
    by_category = participation_by_category(results)
    clubs = club_entries(results)
    times = timed(results)
    # This report ranks by distance alone, too; the category only labels the row.
    labelled = times.withColumn("category", category_tail(F.col("category_raw")))
    labelled = labelled.withColumns({"label": F.format_string(two, "distance", "category"), "tail": F.concat(F.concat_ws(";", "distance", "category"), run)})
    performances = top_k(labelled, ["distance"], "time_s", k, descending=False, carry=["label", "tail"]).select(
        F.lit("top_performances_by_category").alias("report"),
        F.col("distance").alias("group"),
        "position",
        F.concat("label", F.col("position").cast("string"), F.lit("\t"), "tail").alias("line"),
    )
    bands = speed_histogram_of(results)
    bands = bands.select(
        F.lit("speed_histogram").alias("report"), F.concat_ws(";", "category", "distance", "band").alias("group"), F.lit(1).alias("position"),
        F.format_string("(%s, %s, %s) : %d", "category", "distance", "band", "participants").alias("line"),
    )
    return (
        ranked("top_races", participation(results), ["distance"], "participants", True, one, F.concat(race, entered))
        .union(ranked("top_races_by_category", by_category, ["distance", "category"], "participants", True, two, F.concat(race, F.lit(";"), F.col("category"), entered)))
        .union(ranked("top_performances", times, ["distance"], "time_s", False, one, F.concat(F.col("distance"), run)))
        .union(performances)
        .union(ranked("top_clubs", clubs, [], "entries", True, "", F.concat(F.col("club"), F.lit(" : "), F.col("entries").cast("string"))))
        .union(bands)
    )


def publish_reports(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The lines of all six reports."""
    return report_lines(read_race_files(spark, tables_dir), k).select("report", "line")


def run_reports(spark: SparkSession, input_folder: str, output_folder: str, k: str | int = 10) -> None:
    """Write each report of the raw files in ``input_folder`` as ordered text lines to a new
    folder of its own in ``output_folder``."""
    lines = reuse(report_lines(read_raw_results(spark, input_folder), parse_k(k)))
    for report in REPORTS:
        write_lines(lines.where(F.col("report") == report), os.path.join(output_folder, report), order=["group", "position"])
