"""Text reports and the approximate queries (checked against exact answers)."""

from pyspark.sql import functions as F

from stridekit.plans import cities, races
from stridekit.plans.races import histogram_report_lines


def test_histogram_report_layout(spark):
    hist = spark.createDataFrame(
        [("SENIOR", "10", "120..+", 3), ("SENIOR", "10", "60..120", 2), ("SENIOR", "10", "0..60", 1)],
        "category string, distance string, band string, participants long",
    )
    lines = [r["line"] for r in histogram_report_lines(hist).orderBy("line_no").collect()]
    assert lines == [" ", "(SENIOR, 10, 0..60) : 1", "(SENIOR, 10, 120..+) : 3", "(SENIOR, 10, 60..120) : 2"]


def test_city_report_has_a_header(spark, sf001):
    lines = cities.city_log_histogram_report(spark, sf001).orderBy("line_no").collect()
    assert lines[0]["line_no"] == 1 and lines[0]["line"].startswith("class")
    assert len(lines) == cities.city_log_histogram_stats(spark, sf001).count() + 1


def test_approx_distinct_runners_within_five_percent(spark, sf001):
    est = races.approx_distinct_runners(spark, sf001)
    from stridekit.sources.results import read_results

    exact = read_results(spark, sf001).where(F.col("name").isNotNull()).groupBy("city", "year", "distance").agg(
        F.countDistinct("name").alias("n")
    )
    joined = est.join(exact, ["city", "year", "distance"]).collect()
    assert len(joined) == exact.count()
    assert all(abs(r["runners_est"] - r["n"]) <= 0.05 * r["n"] for r in joined)


def test_approx_distinct_cities_within_two_percent(spark, sf001):
    est = cities.approx_distinct_cities(spark, sf001).first()["cities_est"]
    exact = cities.city_counters(spark, sf001).first()["nb_pop"]
    assert abs(est - exact) <= 0.02 * exact


def test_approx_population_quantiles_rank_error(spark, sf001):
    pops = sorted(r[0] for r in cities.city_population(spark, sf001).select("population").collect())
    m = len(pops)
    for r in cities.approx_population_quantiles(spark, sf001).collect():
        below = sum(1 for p in pops if p < r["population"])
        at_or_below = sum(1 for p in pops if p <= r["population"])
        assert below <= (r["q"] + 0.01) * m and at_or_below >= (r["q"] - 0.01) * m


def test_approx_time_quantiles_rank_error(spark, sf001):
    from stridekit.sources.results import read_results

    times = {}
    for r in read_results(spark, sf001).where(F.col("time_s").isNotNull()).select("distance", "time_s").collect():
        times.setdefault(r["distance"], []).append(r["time_s"])
    for r in races.approx_finish_time_quantiles(spark, sf001).collect():
        ts = times[r["distance"]]
        n = len(ts)
        assert sum(t < r["time_s"] for t in ts) <= (r["q"] + 0.01) * n
        assert sum(t <= r["time_s"] for t in ts) >= (r["q"] - 0.01) * n


def test_approx_top_clubs_bounds(spark, sf001):
    exact = {r["club"]: r["entries"] for r in races.club_activity(spark, sf001).collect()}
    n = sum(exact.values())
    got = {r["club"]: r["entries_est"] for r in races.approx_top_clubs(spark, sf001).collect()}
    assert {c for c, e in exact.items() if e >= 0.001 * n} <= set(got)
    assert all(exact[c] >= (0.001 - 0.0001) * n and exact[c] <= got[c] <= exact[c] + 0.0001 * n for c in got)
