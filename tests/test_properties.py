"""Properties: results do not depend on partitioning, and class counts add up."""

import pytest
from pyspark.sql import functions as F

from stridekit.plans.cities import city_population, log_histogram
from stridekit.plans.cleaning import clean_results
from stridekit.plans.races import participation
from stridekit.sources.results import read_results
from stridekit.sources.tables import read_table
from tests.frames import assert_same_rows, spark_rows


def test_cleaning_does_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "race_files").select("file_name", "line")
    a = spark_rows(clean_results(raw))
    b = spark_rows(clean_results(raw.repartition(13)))
    c = spark_rows(clean_results(raw.orderBy(F.col("line").desc()).coalesce(3)))
    assert_same_rows(a, b)
    assert_same_rows(a, c)


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    results = read_results(spark, sf001)
    assert_same_rows(spark_rows(participation(results)), spark_rows(participation(results.repartition(11))))


@pytest.mark.parametrize("n", [1, 2, 3, 7, 20])
def test_class_counts_sum_to_cities(spark, sf001, n):
    cities = city_population(spark, sf001)
    total = log_histogram(cities, classes=n).agg(F.sum("cities")).first()[0]
    assert total == cities.count()
    for r in log_histogram(cities, stats=True, classes=n).collect():
        assert r["lo"] <= r["min"] <= r["max"] and (r["max"] < r["hi"] or r["hi"] == 0)
