"""End-to-end jobs over folders: read raw inputs, compute, write text or tables.

These are what the command line runs (``python -m stridekit ...``). No write replaces or
removes anything. The cleaning jobs can be run again into the same folder: each run writes a
folder ``run=...`` of its own, and the newest finished one is the table (``read_clean_table``,
``read_consolidated``). Any Parquet reader can open the folder above them: it sees all finished runs,
with ``run`` as a column, and the greatest ``run`` is the current table.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stridekit.plans import layouts
from stridekit.plans.cities import deduplicate, total_or_null
from stridekit.plans.cleaning import CLEAN_COLUMNS, clean_results, rejected_lines
from stridekit.plans.files import consolidate
from stridekit.plans.races import participation, rank_races
from stridekit.plans.texts import cleaned_lines
from stridekit.sources.cities import read_city_text
from stridekit.sources.raw_files import read_race_files, read_raw_results
from stridekit.sources.text_sink import write_grouped, write_lines, write_report
from stridekit.streaming.storage import finished_attempts, new_attempt

# Queries that have a text layout, and the function making their lines.
REPORT_LAYOUTS = {
    "race_participation": layouts.race_count_lines,
    "race_participation_by_category": layouts.race_count_lines,
    "top_races": layouts.race_ranking_lines,
    "top_races_by_category": layouts.race_ranking_lines,
    "top_races_ties_keep": layouts.race_ranking_lines,
    "clean_and_top_races": layouts.race_ranking_lines,
    "top_performances": layouts.performance_ranking_lines,
    "top_performances_by_category": layouts.performance_ranking_lines,
    "top_performances_per_category": layouts.performance_ranking_lines,
    "top_performances_ties_break": layouts.performance_ranking_lines,
    "top_performances_ties_keep": layouts.performance_ranking_lines,
    "top_clubs": layouts.club_ranking_lines,
    "top_clubs_ties_keep": layouts.club_ranking_lines,
    "predict_time": layouts.prediction_lines,
    "city_population": layouts.city_population_lines,
    "city_log_histogram": layouts.decade_lines,
    "points_text": layouts.point_text_lines,
}
# Aggregates whose report is small enough for one file.
SINGLE_FILE_REPORTS = ("speed_histogram_report", "city_log_histogram_report")


def parse_k(value) -> int:
    """``k`` from a command-line or API value; anything but an integer is rejected."""
    if isinstance(value, bool):
        raise ValueError(f"k must be an integer, got {value!r}")
    if isinstance(value, int):
        return value
    text = str(value).strip()
    if not text.lstrip("+-").isdigit():
        raise ValueError(f"k must be an integer, got {value!r}")
    return int(text)


def top_races_of_raw(raw: DataFrame, k: int) -> DataFrame:
    """Clean raw lines, count entrants per race, rank races per distance."""
    return rank_races(participation(clean_results(raw)), parse_k(k))


def clean_and_top_races(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """From the raw race file lines: the k best-attended races at each distance."""
    return top_races_of_raw(read_race_files(spark, tables_dir), k)


def ranking_lines(ranking: DataFrame) -> DataFrame:
    """``dd - pos<TAB>city;yy;dd : n`` lines, ordered by distance then position."""
    line = F.format_string(
        "%s - %d\t%s;%s;%s : %d", "distance", "position", "city", "year", "distance", "participants"
    )
    return ranking.select("distance", "position", line.alias("line"))


def write_clean_table(clean: DataFrame, output: str) -> None:
    """Write cleaned rows as Parquet grouped by race key (year and distance folders, rows
    sorted by city inside them). Time and name extend the sort key so that one very large
    race is split across several writer tasks instead of one."""
    write_grouped(clean.select(*CLEAN_COLUMNS), output, ["year", "distance"], ["city", "time", "name"])


def new_run(folder: str) -> str:
    """A new folder ``run=<time>-<random>`` for one run; later runs sort behind earlier ones."""
    return new_attempt(folder, f"run={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-")


def read_newest_run(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned rows of the newest finished run in ``folder``."""
    runs = finished_attempts(spark, folder)
    if not runs:
        raise ValueError(f"no finished run in {folder}")
    return spark.read.schema(", ".join(f"{c} string" for c in CLEAN_COLUMNS)).parquet(runs[-1]).select(*CLEAN_COLUMNS)


def run_clean(spark: SparkSession, input_folder: str, output_folder: str, short_times: bool = False) -> None:
    """Clean every raw file of ``input_folder`` into a new folder of ``output_folder/clean`` and
    put the dropped lines, with their reason, in a new folder of ``output_folder/rejected``.
    With ``short_times``, minutes-and-seconds times such as ``42:10`` count as times."""
    raw = read_raw_results(spark, input_folder)
    write_clean_table(clean_results(raw, short_times), new_run(os.path.join(output_folder, "clean")))
    rejected_lines(raw, short_times).write.parquet(new_run(os.path.join(output_folder, "rejected")))


def read_clean_table(spark: SparkSession, output_folder: str) -> DataFrame:
    """The cleaned rows of the newest finished ``run_clean`` into ``output_folder``."""
    return read_newest_run(spark, os.path.join(output_folder, "clean"))


def run_consolidate(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Write each result of the raw files once, grouped by race key, into a new folder of
    ``output_folder/consolidated``."""
    write_clean_table(consolidate(read_raw_results(spark, input_folder)), new_run(os.path.join(output_folder, "consolidated")))


def read_consolidated(spark: SparkSession, output_folder: str) -> DataFrame:
    """The results of the newest finished ``run_consolidate`` into ``output_folder``."""
    return read_newest_run(spark, os.path.join(output_folder, "consolidated"))


def run_cleaned_text(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Clean the raw files and write the cleaned lines as text files in race-key order
    (rows of one race follow each other)."""
    lines = cleaned_lines(clean_results(read_raw_results(spark, input_folder)))
    write_lines(lines, os.path.join(output_folder, "cleaned_text"), order=["line_no"])


def run_report(spark: SparkSession, query: str, tables_dir: str, output: str, **params) -> None:
    """Run a query over a folder of tables and write its text layout as ordered lines.

    Small reports make one file; other lines, however many, make ordered part files.
    """
    from stridekit.plans.catalog import QUERIES

    result = QUERIES[query](spark, tables_dir, **params)
    if query in SINGLE_FILE_REPORTS:
        write_report(result, output)
        return
    if query == "cleaned_results_text":
        write_lines(result, output)
        return
    lines = REPORT_LAYOUTS[query](result)
    write_lines(lines, output, order=layouts.ordered(lines))


def run_city_population(spark: SparkSession, input_folder: str, output_folder: str) -> dict:
    """Write one ``country,city<TAB>population`` line per city from city list text files
    and return the counters, gathered by observations while the lines are written (no
    second pass over the data)."""
    rows = read_city_text(spark, input_folder)
    rows_seen = Observation("valid_rows")
    totals = Observation("city_totals")
    cities = deduplicate(rows.observe(rows_seen, F.count(F.lit(1)).alias("nb_cities")))
    counted = cities.observe(
        totals, F.count(F.lit(1)).alias("nb_pop"), total_or_null("population").alias("total_pop")
    )
    lines = layouts.city_population_lines(counted)
    # Sorted inside each file only: a global sort would sample the rows in an extra job
    # and count them twice in the observation.
    path = os.path.join(output_folder, "city_population")
    lines.sortWithinPartitions("_order").select("line").write.text(path)
    return {**rows_seen.get, **totals.get}


def run_clean_and_top_races(spark: SparkSession, input_folder: str, output_folder: str, k) -> None:
    """Clean the raw files, then write the per-distance ranking as ordered text lines."""
    k = parse_k(k)
    raw = read_raw_results(spark, input_folder)
    ranking = top_races_of_raw(raw, k)
    write_lines(ranking_lines(ranking), os.path.join(output_folder, "top_races"), order=["distance", "position"])
