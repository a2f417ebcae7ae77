"""Rankings with the three tie modes, speed bands and race summaries on small tables."""

import pytest
from pyspark.sql import functions as F

from stridekit.operators.ranking import top_k
from stridekit.plans.races import rank_performances, race_summary, speed_histogram_of
from tests.helpers import result_line, result_rows


@pytest.fixture()
def ties(spark):
    lines = [
        result_line("paris", "16", "10", 1800, "SENIOR", 1, "A"),
        result_line("paris", "16", "10", 1800, "SENIOR", 2, "B"),
        result_line("lyon", "16", "10", 1900, "M SENIOR", 3, "C"),
        result_line("lyon", "16", "10", 2000, "JUNIOR", 4, "D"),
    ]
    return result_rows(spark, lines)


def positions(df):
    return sorted((r["position"], r["name"]) for r in df.collect())


def test_collapse_keeps_one_row_per_distinct_time(ties):
    assert positions(rank_performances(ties, 2)) == [(1, "A"), (2, "C")]


def test_break_numbers_rows(ties):
    assert positions(rank_performances(ties, 2, ties="break")) == [(1, "A"), (2, "B")]


def test_keep_returns_every_tied_row(ties):
    assert positions(rank_performances(ties, 2, ties="keep")) == [(1, "A"), (1, "B"), (2, "C")]


def test_k_zero_or_negative_gives_nothing(ties):
    for mode in ("collapse", "break", "keep"):
        assert rank_performances(ties, 0, ties=mode).count() == 0
        assert rank_performances(ties, -3, ties=mode).count() == 0


def test_k_must_be_an_integer(ties):
    with pytest.raises(ValueError):
        rank_performances(ties, "3")


def test_category_label_is_the_tail(ties):
    rows = rank_performances(ties, 3, label_category=True).orderBy("position").collect()
    assert [(r["name"], r["category"]) for r in rows] == [("A", ""), ("C", "SENIOR"), ("D", "")]


def test_ranking_does_not_depend_on_partitioning(spark, ties):
    a = positions(rank_performances(ties, 3, ties="keep"))
    b = positions(rank_performances(ties.repartition(5), 3, ties="keep"))
    assert a == b


def test_top_k_without_groups(spark):
    df = spark.createDataFrame([("x", 3), ("y", 3), ("z", 1)], "club string, entries long")
    got = top_k(df, [], "entries", 5, descending=True, carry=["club"]).orderBy("position").collect()
    assert [(r["position"], r["club"], r["entries"]) for r in got] == [(1, "x", 3), (2, "z", 1)]


BANDS = [
    (10, 7201, "120..+", "120..+"),
    (10, 7200, "60..120", "60..120"),
    (10, 3000, "0..60", "40..60"),
    (10, 2000, "0..60", "30..40"),
    (21, 3599, "0..60", "0..63"),
    (21, 3600, None, "0..63"),
    (21, 3780, "60..120", "0..63"),
    (42, 9000, "120..240", "126..168"),
    (3, 900, "0..+", "12..18"),
]


@pytest.mark.parametrize("km,seconds,whole,exact", BANDS)
def test_speed_bands(spark, km, seconds, whole, exact):
    rows = result_rows(spark, [result_line("paris", "16", f"{km:02d}", seconds, "SENIOR", 1, "A")])
    got_whole = [r["band"] for r in speed_histogram_of(rows).collect()]
    got_exact = [r["band"] for r in speed_histogram_of(rows, limits="exact").collect()]
    assert got_whole == ([whole] if whole else [])
    assert got_exact == [exact]


def test_exact_bands_sum_to_eligible_rows(spark, sf001):
    from stridekit.sources.results import read_results

    results = read_results(spark, sf001)
    eligible = results.where(F.col("category").isNotNull() & F.col("distance_km").isNotNull() & F.col("time_s").isNotNull())
    total = speed_histogram_of(results, limits="exact").agg(F.sum("participants")).first()[0]
    assert total == eligible.count()


def test_race_summary_median(spark, tables_from_rows):
    lines = [result_line("paris", "16", "10", t, "SENIOR", i, f"R{i}") for i, t in enumerate([100, 300, 200, 400, 300])]
    out = race_summary(spark, tables_from_rows(result_lines=lines)).first()
    assert (out["finishers"], out["best_s"], out["median_s"], out["worst_s"]) == (5, 100, 300, 400)


def test_runner_progression_and_race_growth(spark, tables_from_rows):
    from stridekit.plans.races import race_growth, runner_progression

    lines = [
        result_line("paris", "16", "10", 3000, "SENIOR", 1, "A"),
        result_line("paris", "16", "10", 2900, "SENIOR", 2, "A"),
        result_line("paris", "18", "10", 2800, "SENIOR", 1, "A"),
        result_line("paris", "18", "10", 3100, "JUNIOR", 2, "B"),
        result_line("paris", "18", "10", 3200, "JUNIOR", 3, "C"),
    ]
    folder = tables_from_rows(result_lines=lines)
    prog = {(r["name"], r["year"]): (r["best_s"], r["results"], r["prev_year"], r["change_s"]) for r in runner_progression(spark, folder).collect()}
    assert prog[("A", "16")] == (2900, 2, None, None)
    assert prog[("A", "18")] == (2800, 1, "16", -100)
    growth = {r["year"]: (r["participants"], r["prev_year"], r["change"]) for r in race_growth(spark, folder).collect()}
    assert growth == {"16": (2, None, None), "18": (3, "16", 1)}
