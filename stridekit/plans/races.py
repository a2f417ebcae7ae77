"""Analyses of cleaned race results: attendance, rankings, clubs, histograms, summaries.

All of them read the cleaned result lines (``result_lines``) through
``stridekit.sources.results.read_results``. A race is the exact text triple
``(city, year, distance)``; distances compare as text, so ``05`` and ``5`` differ.

Scale notes: every grouping here is a hash aggregate whose partial counts are combined
map-side, so a race or a distance holding a large share of all rows is reduced before the
shuffle. Rankings run on those reduced tables (see ``stridekit.operators.ranking``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.functions.categories import category_tail, category_word
from stridekit.functions.text import java_trim
from stridekit.operators.binning import SPEEDS_KMH, with_speed_band
from stridekit.operators.numbering import number_small
from stridekit.operators.ranking import top_k
from stridekit.plans.cleaning import clean_results
from stridekit.sources.raw_files import read_race_files
from stridekit.sources.results import read_results, with_measures
from stridekit.sources.tables import read_table

RACE = ("city", "year", "distance")


# --- attendance ---------------------------------------------------------------------

def entrants(results: DataFrame) -> DataFrame:
    """Rows whose raw category has a category word as a whole word (case-sensitive)."""
    return results.withColumn("entry_category", category_word(F.col("category_raw"))).where(
        F.col("entry_category").isNotNull()
    )


def participation(results: DataFrame) -> DataFrame:
    """Entrants per race."""
    return entrants(results).groupBy(*RACE).agg(F.count(F.lit(1)).alias("participants"))


def participation_by_category(results: DataFrame) -> DataFrame:
    """Entrants per race and category word."""
    return (
        entrants(results)
        .groupBy(*RACE, F.col("entry_category").alias("category"))
        .agg(F.count(F.lit(1)).alias("participants"))
    )


def race_participation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the entrants of every race."""
    return participation(read_results(spark, tables_dir))


def race_participation_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the entrants of every race within each category."""
    return participation_by_category(read_results(spark, tables_dir))


def rank_races(counts: DataFrame, k: int, ties: str = "collapse", by_category: bool = False) -> DataFrame:
    """The k best-attended races per distance (and category)."""
    groups = ["distance", "category"] if by_category else ["distance"]
    ranked = top_k(counts, groups, "participants", k, descending=True, ties=ties, carry=["city", "year"])
    return ranked.select(*groups, "position", "city", "year", "participants")


def top_races(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Position p per distance holds the p-th largest distinct attendance and one race with it."""
    return rank_races(race_participation(spark, tables_dir), k)


def top_races_by_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best-attended races at each distance within each category."""
    return rank_races(race_participation_by_category(spark, tables_dir), k, by_category=True)


def top_races_ties_keep(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every race whose attendance is among the k largest values of its distance."""
    return rank_races(race_participation(spark, tables_dir), k, ties="keep")


# --- performances -------------------------------------------------------------------

def timed(results: DataFrame) -> DataFrame:
    return results.where(F.col("name").isNotNull() & F.col("time_s").isNotNull())


def rank_performances(results: DataFrame, k: int, ties: str = "collapse", per_category: bool = False,
                      label_category: bool = False) -> DataFrame:
    """The k fastest times per distance (per category word with ``per_category``)."""
    rows = timed(results)
    groups = ["distance"]
    carry = ["name"]
    if per_category:
        rows = rows.where(F.col("category").isNotNull())
        groups = ["distance", "category"]
    elif label_category:
        rows = rows.withColumn("category", category_tail(F.col("category_raw")))
        carry = ["name", "category"]
    ranked = top_k(rows, groups, "time_s", k, descending=False, ties=ties, carry=carry)
    return ranked.select(*groups, "position", "time_s", *carry)


def top_performances(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k fastest distinct finishing times at each distance, across all races."""
    return rank_performances(read_results(spark, tables_dir), k)


def top_performances_by_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k fastest times per distance, each labelled with the category text of its row."""
    return rank_performances(read_results(spark, tables_dir), k, label_category=True)


def top_performances_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k fastest times per distance, ranked separately within each category word."""
    return rank_performances(read_results(spark, tables_dir), k, per_category=True)


def top_performances_ties_break(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Exactly k fastest results per distance; tied times take consecutive positions."""
    return rank_performances(read_results(spark, tables_dir), k, ties="break")


def top_performances_ties_keep(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every result whose time is among the k fastest distinct times of its distance."""
    return rank_performances(read_results(spark, tables_dir), k, ties="keep")


# --- clubs --------------------------------------------------------------------------

def with_club(results: DataFrame) -> DataFrame:
    return results.where(F.col("club").isNotNull() & (java_trim(F.col("club")) != ""))


def club_entries(results: DataFrame) -> DataFrame:
    """Result rows per club text (not distinct runners)."""
    return with_club(results).groupBy("club").agg(F.count(F.lit(1)).alias("entries"))


def club_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count result rows per club."""
    return club_entries(read_results(spark, tables_dir))


def rank_clubs(entries: DataFrame, k: int, ties: str = "collapse") -> DataFrame:
    ranked = top_k(entries, [], "entries", k, descending=True, ties=ties, carry=["club"])
    return ranked.select("position", "club", "entries")


def top_clubs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most active clubs: position p holds the p-th largest distinct entry count."""
    return rank_clubs(club_activity(spark, tables_dir), k)


def top_clubs_ties_keep(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every club whose entry count is among the k largest values."""
    return rank_clubs(club_activity(spark, tables_dir), k, ties="keep")


def club_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club and distance: entries, distinct runners, best and mean time."""
    rows = with_club(read_results(spark, tables_dir)).where(F.col("time_s").isNotNull())
    return rows.groupBy("club", "distance").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("name").alias("runners"),
        F.min("time_s").alias("best_s"),
        F.avg("time_s").alias("mean_s"),
    )


def approx_top_clubs(spark: SparkSession, tables_dir: str, phi: float = 0.001) -> DataFrame:
    """Clubs holding at least ``phi`` of all club entries (heavy hitters).

    The counts are exact (one aggregate with map-side partial counts), so the estimate
    equals the true count; the total is a scalar subquery over the same counts.
    """
    if not 0 < phi <= 1:
        raise ValueError("phi must be in (0, 1]")
    entries = club_activity(spark, tables_dir)
    total = entries.select(F.sum("entries")).scalar()
    return entries.where(F.col("entries") >= F.lit(phi) * total).select(
        "club", F.col("entries").alias("entries_est")
    )


# --- histograms ---------------------------------------------------------------------

def speed_histogram_of(results: DataFrame, speeds=SPEEDS_KMH, limits: str = "whole_hours") -> DataFrame:
    rows = results.where(
        F.col("category").isNotNull() & F.col("distance_km").isNotNull() & F.col("time_s").isNotNull()
    )
    banded = with_speed_band(rows.select("category", "distance", "distance_km", "time_s"), "distance_km", "time_s", speeds, limits)
    return (
        banded.where(F.col("band").isNotNull())
        .groupBy("category", "distance", "band")
        .agg(F.count(F.lit(1)).alias("participants"))
    )


def speed_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishers per category, distance and time band (limits in whole hours at 5-20 km/h)."""
    return speed_histogram_of(read_results(spark, tables_dir))


def speed_histogram_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finishers per category, distance and time band with exact minute limits."""
    return speed_histogram_of(read_results(spark, tables_dir), limits="exact")


def histogram_report_lines(hist: DataFrame) -> DataFrame:
    """The report text: ``(category, distance, band) : n`` lines in byte order of
    ``category;distance;band``, each band starting at 0 preceded by a one-space line."""
    key = F.concat_ws(";", "category", "distance", "band")
    body = hist.select(
        key.alias("_key"),
        F.lit(1).alias("_sub"),
        F.format_string("(%s, %s, %s) : %d", "category", "distance", "band", "participants").alias("line"),
    )
    spacers = hist.where(F.col("band").startswith("0..")).select(
        key.alias("_key"), F.lit(0).alias("_sub"), F.lit(" ").alias("line")
    )
    lines = body.unionByName(spacers)
    return number_small(lines, [F.col("_key"), F.col("_sub")]).select("line_no", "line")


def speed_histogram_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed histogram as the ordered text report users read."""
    return histogram_report_lines(speed_histogram(spark, tables_dir))


def pace_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results per distance in 30-second-per-kilometre pace bands."""
    rows = read_results(spark, tables_dir).where(
        F.col("time_s").isNotNull() & F.col("distance_km").isNotNull() & (F.col("distance_km") > 0)
    )
    band = (F.floor(F.col("time_s") / F.col("distance_km") / 30) * 30).cast("bigint")
    return rows.groupBy("distance", band.alias("band_start")).agg(F.count(F.lit(1)).alias("results"))


# --- per race, runner and city --------------------------------------------------------

def race_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest finisher(s) of every race in every category; tied winners all appear.

    One row per runner is left before the ranking, which then drops all but the leaders of
    each task before rows move.
    """
    rows = timed(read_results(spark, tables_dir)).where(F.col("category").isNotNull())
    groups = [*RACE, "category"]
    best = rows.groupBy(*groups, "name").agg(F.min("time_s").alias("time_s"))
    place = F.rank().over(Window.partitionBy(*groups).orderBy("time_s"))
    return best.withColumn("_place", place).where(F.col("_place") == 1).select(*groups, "time_s", "name")


def race_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per race: finishers, distinct runners and clubs, fastest, median and slowest time.

    The median is the time at place ceil(m / 2), taken from counts per distinct time that
    are combined before the shuffle.
    """
    rows = read_results(spark, tables_dir).where(F.col("time_s").isNotNull())
    times = rows.groupBy(*RACE).agg(
        F.count(F.lit(1)).alias("finishers"),
        F.min("time_s").alias("best_s"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY time_s)").cast("bigint").alias("median_s"),
        F.max("time_s").alias("worst_s"),
    )
    club = F.when(F.col("club").isNotNull() & (java_trim(F.col("club")) != ""), F.col("club"))
    distinct = rows.groupBy(*RACE).agg(F.countDistinct("name").alias("runners"), F.countDistinct(club).alias("clubs"))
    return times.join(distinct, list(RACE)).select(*RACE, "finishers", "runners", "clubs", "best_s", "median_s", "worst_s")


def runner_best_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each runner's personal best per distance, with results and distinct races behind it."""
    rows = timed(read_results(spark, tables_dir))
    return rows.groupBy("name", "distance").agg(
        F.min("time_s").alias("best_s"),
        F.count(F.lit(1)).alias("results"),
        F.countDistinct("city", "year").alias("races"),
    )


def runner_race_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per runner: results, races, distances, first and last year."""
    rows = timed(read_results(spark, tables_dir))
    starts = rows.groupBy("name", *RACE).agg(F.count(F.lit(1)).alias("n"))
    whole = F.lit(True)
    for column in RACE:
        whole = whole & F.col(column).isNotNull()
    return starts.groupBy("name").agg(
        F.sum("n").alias("results"),
        F.count_if(whole).alias("races"),
        F.countDistinct("distance").alias("distances"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def category_mix_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each category among a race's categorised entrants."""
    rows = read_results(spark, tables_dir).where(F.col("category").isNotNull())
    counts = rows.groupBy(*RACE, "category").agg(F.count(F.lit(1)).alias("participants"))
    per_race = Window.partitionBy(*RACE)
    return counts.select(
        *RACE, "category", "participants",
        (F.col("participants") / F.sum("participants").over(per_race)).alias("share"),
    )


def distance_participation_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year and distance: races held, total and largest attendance."""
    return race_participation(spark, tables_dir).groupBy("year", "distance").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("participants").alias("participants"),
        F.max("participants").alias("largest"),
    )


def city_race_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host city: distinct races, first and last year, sorted list of distances."""
    rows = read_results(spark, tables_dir).where(
        F.col("city").isNotNull() & F.col("year").isNotNull() & F.col("distance").isNotNull()
    )
    races = rows.select(*RACE).distinct()
    return races.groupBy("city").agg(
        F.count(F.lit(1)).alias("races"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.array_sort(F.collect_set("distance")).alias("distances"),
    )


def duplicate_result_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned result lines that occur more than once, with their number of copies."""
    lines = read_table(spark, tables_dir, "result_lines")
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def approx_distinct_runners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct runners per race (HyperLogLog, about 1% relative error).

    The sketch of a small race stays small, so many small races cost little memory."""
    rows = read_results(spark, tables_dir).where(F.col("name").isNotNull())
    return rows.groupBy(*RACE).agg(F.hll_sketch_estimate(F.hll_sketch_agg("name", 14)).alias("runners_est"))


APPROX_TIME_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_finish_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate finishing-time quantiles per distance, one pass (rank error <= 0.01%)."""
    rows = read_results(spark, tables_dir).where(F.col("time_s").isNotNull())
    qs = list(APPROX_TIME_QUANTILES)
    agg = rows.groupBy("distance").agg(F.percentile_approx("time_s", qs, 10000).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("time_s"))
    return agg.select("distance", F.inline(pairs)).select("distance", "q", F.col("time_s").cast("bigint"))


# --- trends -------------------------------------------------------------------------

def runner_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per runner, distance and year: best time and results, with the previous year the
    runner ran that distance and the change in best time since then (negative = faster).

    Rows are first reduced to one per (name, distance, year); the window that compares a
    year with the previous one then sees at most one row per year of one runner.
    """
    rows = timed(read_results(spark, tables_dir)).where(F.col("year").isNotNull())
    per_year = rows.groupBy("name", "distance", "year").agg(
        F.min("time_s").alias("best_s"), F.count(F.lit(1)).alias("results")
    )
    w = Window.partitionBy("name", "distance").orderBy("year")
    return per_year.select(
        "name", "distance", "year", "best_s", "results",
        F.lag("year").over(w).alias("prev_year"),
        (F.col("best_s") - F.lag("best_s").over(w)).alias("change_s"),
    )


def race_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per race series (city and distance) and edition year: entrants, the previous
    edition's year and the change in entrants since then."""
    counts = race_participation(spark, tables_dir)
    w = Window.partitionBy("city", "distance").orderBy("year")
    return counts.select(
        "city", "distance", "year", "participants",
        F.lag("year").over(w).alias("prev_year"),
        (F.col("participants") - F.lag("participants").over(w)).alias("change"),
    )


def club_results_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club and category word: entries, distinct runners and best time (the figures
    behind club trophies). Rows need a non-blank club, a category word and a time."""
    rows = with_club(read_results(spark, tables_dir)).where(F.col("category").isNotNull() & F.col("time_s").isNotNull())
    return rows.groupBy("club", "category").agg(
        F.count(F.lit(1)).alias("entries"),
        F.countDistinct("name").alias("runners"),
        F.min("time_s").alias("best_s"),
    )


# --- attendance report and rank check -----------------------------------------------------

def attendance_levels(results: DataFrame) -> DataFrame:
    """Entrants, races and runners for every choice of kept columns among city, year and
    distance; columns left open are null, so the row with three nulls is the grand total.

    Rows are first reduced to one per race, and to one per race and runner for the runners.
    """
    starts = entrants(results).groupBy(*RACE, "name").agg(F.count(F.lit(1)).alias("n"))
    races = starts.groupBy(*RACE).agg(F.sum("n").alias("n"))
    level = F.grouping_id().alias("_level")
    totals = races.cube(*RACE).agg(level, F.sum("n").alias("participants"), F.count(F.lit(1)).alias("races"))
    runners = starts.cube(*RACE).agg(level, F.countDistinct("name").alias("runners"))
    runners = runners.select(*[F.col(c).alias(f"_{c}") for c in (*RACE, "_level")], "runners")
    same = F.col("_level") == F.col("__level")
    for c in RACE:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return totals.join(runners, same).select(*RACE, "participants", "races", "runners")


def entrants_at_every_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance by city, year and distance, with all subtotals."""
    return attendance_levels(read_results(spark, tables_dir))


RANKS_AT_ONCE = 4096


def misplaced_results(clean: DataFrame) -> DataFrame:
    """``ranked`` and ``misplaced`` rows per race: a row is misplaced if someone with a greater
    rank has a smaller time.

    Only the best time at each rank matters to the others. Ranks are cut into ranges, and the
    best time behind a range is found among ranges, so a huge race is checked by many tasks.
    """
    rank = java_trim(F.col("rank_raw"))
    rows = with_measures(clean).where(rank.rlike(r"\A[0-9]{1,9}\z") & F.col("time_s").isNotNull())
    counted = rows.groupBy(*RACE, rank.try_cast("int").alias("rank"), "time_s").agg(F.count(F.lit(1)).alias("n"))
    counted = counted.withColumn("range", F.floor(F.col("rank") / RANKS_AT_ONCE))
    ranges = counted.groupBy(*RACE, "range").agg(F.min("time_s").alias("least"))
    further = Window.partitionBy(*RACE).orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(*[F.col(c).alias(f"_{c}") for c in (*RACE, "range")], F.min("least").over(further).alias("beyond"))
    same = F.col("range") == F.col("_range")
    for c in RACE:
        same = same & (F.col(c) == F.col(f"_{c}"))
    behind = Window.partitionBy(*RACE, "range").orderBy(F.desc("rank")).rangeBetween(Window.unboundedPreceding, -1)
    checked = counted.withColumn("inside", F.min("time_s").over(behind)).join(ranges, same)
    return checked.groupBy(*RACE).agg(
        F.sum("n").alias("ranked"),
        F.sum(F.when(F.least("inside", "beyond") < F.col("time_s"), F.col("n")).otherwise(0)).alias("misplaced"),
    )


def race_rank_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Races whose cleaned times contradict the finishing ranks."""
    return misplaced_results(clean_results(read_race_files(spark, tables_dir)))
