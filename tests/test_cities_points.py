"""City de-duplication, counters, decade histograms, rankings; point shares."""

import math

import pytest
from pyspark.sql import functions as F

from stridekit.plans.cities import conflicts, counters, deduplicate, log_histogram, top_city_rows
from stridekit.plans.points import radius_profile_of, share_within
from stridekit.sources.points import random_points
from tests.helpers import city_rows

# Invented city list lines, with a header, a missing population and an empty country.
CITY_LINES = [
    "Country,City,Name,Region,Population,Lat,Lon",
    "aa,alpha,Alpha,01,250,0,0",
    "aa,alpha,Alpha,02,120,0,0",
    "aa,beta,Beta,01,401,0,0",
    "bb,gamma,Gamma,01,1000,0,0",
    "bb,delta,Delta,01,,0,0",
    ",eps,Eps,01,77,0,0",
    "bb,zeta,Zeta,01,0,0,0",
    "bb,\"Zeta, Old\",Zeta,01,5,0,0",
    "cc,neg,Neg,01,-1,0,0",
    "cc,na,Na,01,n/a,0,0",
]


@pytest.fixture()
def rows(spark):
    return city_rows(spark, CITY_LINES)


def test_valid_rows_and_population(rows):
    assert rows.count() == 7
    got = {(r["city"], r["population"]) for r in deduplicate(rows).collect()}
    assert got == {("alpha", 250), ("beta", 401), ("gamma", 1000), ("zeta", 0), ("neg", 0), ('"Zeta', 1)}


def test_counters(rows):
    base = rows.where(~F.col("city").isin("neg", '"Zeta'))
    r = counters(base).first()
    assert (r["nb_cities"], r["nb_pop"], r["total_pop"]) == (5, 4, 1651)


def test_decade_histogram_and_stats(rows):
    base = deduplicate(rows.where(~F.col("city").isin("neg", '"Zeta')))
    plain = {r["label"]: r["cities"] for r in log_histogram(base).collect()}
    assert plain == {"0..0": 1, "100..1000": 2, "1000..10000": 1}
    stats = {r["label"]: r for r in log_histogram(base, stats=True).collect()}
    s = stats["100..1000"]
    assert (s["cities"], s["avg"], s["min"], s["max"]) == (2, 325.5, 250, 401)
    assert {r["label"]: r["avg"] for r in log_histogram(base, stats=True, integer_avg=True).collect()}["100..1000"] == 325.0
    classes = {r["label"]: r["cities"] for r in log_histogram(base, stats=True, classes=3).collect()}
    assert classes == {"0..0": 1, "100..400": 1, "400..700": 1, "1000..4000": 1}


def test_very_large_populations(spark):
    large = 9 * 10**18
    df = spark.createDataFrame([("a", "b", large), ("a", "c", large)], "country string, city string, population long")
    r = counters(df).first()
    assert (r["nb_cities"], r["nb_pop"], r["total_pop"]) == (2, 2, None)
    assert counters(df.limit(0)).first()["total_pop"] == 0
    for classes in (None, 1):
        r = log_histogram(df, stats=True, integer_avg=True, classes=classes).first()
        assert (r["label"], r["cities"], r["avg"]) == ("1000000000000000000..9223372036854775807", 2, float(large))


def test_truncated_class_edges(spark):
    df = spark.createDataFrame([("a", "b", 32)], "country string, city string, population long")
    assert log_histogram(df, classes=4).first()["label"] == "32..55"
    with pytest.raises(ValueError):
        log_histogram(df, classes=0)


def test_one_class_equals_decades(spark, sf001):
    from stridekit.plans.cities import city_population

    cities = city_population(spark, sf001)
    a = sorted(tuple(r) for r in log_histogram(cities, stats=True).collect())
    b = sorted(tuple(r) for r in log_histogram(cities, stats=True, classes=1).collect())
    assert a == b


def test_top_cities(rows):
    base = rows.where(~F.col("city").isin("neg", '"Zeta'))
    got = [(r["position"], r["city"], r["population"]) for r in top_city_rows(base, 4).orderBy("position").collect()]
    assert got == [(1, "gamma", 1000), (2, "beta", 401), (3, "alpha", 250), (4, "alpha", 120)]


def test_conflicts(rows):
    got = [(r["city"], r["rows"], r["values"], r["min_pop"], r["max_pop"]) for r in conflicts(rows).collect()]
    assert got == [("alpha", 2, 2, 120, 250)]


def test_share_and_profile(spark):
    df = spark.createDataFrame([(1, 0.5, 0.5), (2, 0.9, 0.9), (3, 0.0, 1.0), (4, None, 0.1)], "id long, x double, y double")
    r = share_within(df, 1.0).first()
    assert (r["inside"], r["total"], r["share"], r["area"]) == (2, 4, 0.5, 2.0)
    prof = radius_profile_of(df).orderBy("r").collect()
    assert len(prof) == 15 and prof[-1]["inside"] == 3 and prof[0]["inside"] == 0
    inside = [p["inside"] for p in prof]
    assert inside == sorted(inside)


def test_generated_points_do_not_depend_on_partitions(spark):
    a = sorted(tuple(r) for r in random_points(spark, 500, 1, seed=7).collect())
    b = sorted(tuple(r) for r in random_points(spark, 500, 7, seed=7).collect())
    assert a == b and len(a) == 500
    assert all(0.0 <= x < 1.0 and 0.0 <= y < 1.0 for _, x, y in a)
    area = share_within(random_points(spark, 20000, 4, seed=1)).first()["area"]
    assert abs(area - math.pi) < 0.1
