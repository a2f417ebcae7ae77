"""Matching the host cities of races with the listed cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.names import plain_letters
from stridekit.operators.standings import reuse
from stridekit.plans.cities import city_population
from stridekit.plans.cleaning import clean_results
from stridekit.sources.raw_files import read_race_files
from stridekit.sources.results import read_results


def with_one_letter_less(name: Column) -> Column:
    """Hashes of a name and of every form of it that lacks one letter.

    Two names that differ by one insertion, deletion or replacement always share one of them.
    """
    n = F.length(name)
    shorter = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))


def match_cities(hosts: DataFrame, listed: DataFrame) -> DataFrame:
    """``city, country, listed_city, population, edits`` for each distinct ``city`` of ``hosts``.

    ``listed`` has ``country, city, population``. Names are compared by their letters alone. The
    match has the fewest edits, one at most; of equals the most populous city counts, then the
    first country and city. A city without a match has nulls.

    Listed cities are reduced to the best one per plain name before names meet.
    """
    races = reuse(hosts.where("city <> ''").select("city").distinct().withColumn("plain", plain_letters("city")))
    best = F.struct((-F.col("population")).alias("less"), "country", F.col("city").alias("listed_city"), "population")
    cities = listed.select(plain_letters("city").alias("found"), best.alias("best")).where("found <> ''").groupBy("found").agg(F.min("best").alias("best"))
    asked = races.select("plain").where("plain <> ''").distinct()
    # A listed name much longer than every host's needs no shorter forms.
    longest = asked.select(F.max(F.length("plain"))).scalar()
    cities = cities.where(F.length("found") <= longest + 1)
    asked, cities = (df.select("*", F.explode(with_one_letter_less(F.col(c))).alias(k)) for df, c, k in ((asked, "plain", "key"), (cities, "found", "_key")))
    near = asked.join(cities, F.col("key") == F.col("_key")).withColumn("edits", F.levenshtein("plain", "found", 1)).where("edits >= 0")
    match = near.groupBy(F.col("plain").alias("_plain")).agg(F.min(F.struct("edits", "best")).alias("m"))
    return races.join(match, F.col("plain") == F.col("_plain"), "left").select(
        "city", F.col("m.best.country").alias("country"), "m.best.listed_city", "m.best.population", "m.edits"
    )


def race_city_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed city that each race's host city means."""
    cleaned = clean_results(read_race_files(spark, tables_dir)).select("city")
    typed = read_results(spark, tables_dir).where("distance is not null").select("city")
    return match_cities(cleaned.union(typed), city_population(spark, tables_dir))
