"""City list analyses: de-duplication, counters, log-scale histograms and rankings.

Valid rows come from ``stridekit.sources.cities``. A city is the exact text pair
``(country, city)``; its population is the largest of its rows, floored at 0. City names
are skewed (a few recur very often), which the map-side partial aggregates absorb.

Populations are 64-bit integers. A total that doesn't fit is null; the last decade of a
histogram ends at the largest 64-bit integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.functions.numbers import int_div
from stridekit.operators.binning import decade_bounds, decade_class_bounds, range_label
from stridekit.operators.numbering import number_small
from stridekit.sources.cities import read_cities

CITY = ("country", "city")
POPULATION_QUANTILES = (0.5, 0.9, 0.99)


def valid_city_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City lines with a country, a city and an integer population (repeats repeat)."""
    return read_cities(spark, tables_dir)


def deduplicate(rows: DataFrame) -> DataFrame:
    """One row per city with its largest population, floored at 0."""
    return rows.groupBy(*CITY).agg(F.greatest(F.max("population"), F.lit(0)).cast("bigint").alias("population"))


def city_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated cities with their population."""
    return deduplicate(read_cities(spark, tables_dir))


def total_or_null(column: str) -> Column:
    """The sum of a column without nulls: 0 over no rows, null if it exceeds 64 bits."""
    return F.when(F.count(F.lit(1)) > 0, F.try_sum(column)).otherwise(F.lit(0)).cast("bigint")


def counters(rows: DataFrame) -> DataFrame:
    """``nb_cities`` valid rows, ``nb_pop`` distinct cities, ``total_pop`` their population.

    Two-level aggregate: per city (rows and largest population), then one global row.
    """
    per_city = rows.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("rows"), F.greatest(F.max("population"), F.lit(0)).alias("population")
    )
    return per_city.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("nb_cities"),
        F.count(F.lit(1)).alias("nb_pop"),
        total_or_null("population").alias("total_pop"),
    )


def city_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count valid city rows, distinct cities and their total population."""
    return counters(read_cities(spark, tables_dir))


def log_histogram(cities: DataFrame, stats: bool = False, integer_avg: bool = False, classes: int | None = None) -> DataFrame:
    """Cities per decade of population (or per ``classes`` equal slices of each decade)."""
    pop = F.col("population")
    lo, hi = decade_bounds(pop) if classes is None else decade_class_bounds(pop, classes)
    banded = cities.select(lo.alias("lo"), hi.alias("hi"), pop)
    aggs = [F.count(F.lit(1)).alias("cities")]
    if stats:
        mean = int_div(F.sum(pop.cast("decimal(19,0)")), F.count(F.lit(1))) if integer_avg else F.avg(pop)
        aggs += [mean.cast("double").alias("avg"), F.min(pop).alias("min"), F.max(pop).alias("max")]
    out = banded.groupBy("lo", "hi").agg(*aggs)
    return out.select(range_label(F.col("lo"), F.col("hi")).alias("label"), "lo", "hi", *[a for a in out.columns if a not in ("lo", "hi")])


def city_log_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count de-duplicated cities per decade of population."""
    return log_histogram(city_population(spark, tables_dir))


def city_log_histogram_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade: cities, mean, smallest and largest population."""
    return log_histogram(city_population(spark, tables_dir), stats=True)


def city_log_histogram_int_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade statistics with the mean truncated to a whole number."""
    return log_histogram(city_population(spark, tables_dir), stats=True, integer_avg=True)


def city_log_histogram_classes(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Per decade cut into ``n`` equal-width classes (truncated edges): statistics."""
    return log_histogram(city_population(spark, tables_dir), stats=True, classes=n)


def histogram_report(hist: DataFrame) -> DataFrame:
    """Text report: a header, then ``lo..hi<TAB>count     avg     min     max`` per class,
    classes in increasing order."""
    header = hist.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("_lo"), F.lit(0).alias("_h"),
        F.lit("class\tcities     avg     min     max").alias("line"),
    )
    body = hist.select(
        F.col("lo").alias("_lo"), F.lit(1).alias("_h"),
        F.format_string("%s\t%d     %s     %d     %d", "label", "cities", F.col("avg").cast("string"), "min", "max").alias("line"),
    )
    return number_small(header.unionByName(body), [F.col("_h"), F.col("_lo")]).select("line_no", "line")


def city_log_histogram_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decade histogram with statistics as a text report with one header line."""
    return histogram_report(city_log_histogram_stats(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most populous distinct (country, city, population) rows; ties go to the
    greater ``country,city`` text."""
    return top_city_rows(read_cities(spark, tables_dir), k)


def top_city_rows(valid_rows: DataFrame, k: int = 10) -> DataFrame:
    """Global top-k of distinct valid rows: a sort with a limit (``TakeOrderedAndProject``
    keeps k rows per task), then numbering of the k rows."""
    if not isinstance(k, int) or isinstance(k, bool):
        raise ValueError("k must be an integer")
    rows = valid_rows.distinct()
    order = [F.col("population").desc(), F.concat_ws(",", "country", "city").desc()]
    top = rows.orderBy(*order).limit(max(k, 0))
    ranked = number_small(top, order, "position")
    return ranked.select("position", "country", "city", "population")


def country_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country: de-duplicated cities, their total population, the largest one."""
    return city_population(spark, tables_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("cities"), total_or_null("population").alias("total"), F.max("population").alias("largest")
    )


def top_cities_per_country(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k most populous de-duplicated cities of each country (ties by city name)."""
    return top_cities_by_country(city_population(spark, tables_dir), k)


def top_cities_by_country(cities: DataFrame, k: int = 5) -> DataFrame:
    """Per country the k most populous cities; ``row_number() <= k`` gets a per-partition
    group limit before the shuffle, so a country holding most cities is cut early."""
    if not isinstance(k, int) or isinstance(k, bool):
        raise ValueError("k must be an integer")
    w = Window.partitionBy("country").orderBy(F.col("population").desc(), F.col("city").asc())
    ranked = cities.withColumn("position", F.row_number().over(w))
    kept = ranked.where(F.col("position") <= F.lit(k)) if k > 0 else ranked.where(F.lit(False))
    return kept.select("country", "position", "city", "population")


def conflicting_city_populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities listed more than once with different populations."""
    return conflicts(read_cities(spark, tables_dir))


def conflicts(rows: DataFrame) -> DataFrame:
    """Cities with at least two distinct population values among their valid rows."""
    return rows.groupBy(*CITY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("population").alias("values"),
        F.min("population").alias("min_pop"),
        F.max("population").alias("max_pop"),
    ).where(F.col("values") >= 2)


def approx_distinct_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct cities (HyperLogLog++, 0.5% relative error)."""
    rows = read_cities(spark, tables_dir)
    return rows.agg(F.approx_count_distinct(F.struct(*CITY), rsd=0.005).alias("cities_est"))


def approx_population_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of de-duplicated populations (rank error <= 0.01%)."""
    qs = list(POPULATION_QUANTILES)
    agg = city_population(spark, tables_dir).agg(F.percentile_approx("population", qs, 10000).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("population"))
    return agg.select(F.inline(pairs)).where(F.col("population").isNotNull()).select("q", F.col("population").cast("bigint"))
