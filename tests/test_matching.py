"""Names of runners and cities, neighbouring points, levels, ranks and prediction errors, with
expected rows written by hand or counted pair by pair. All names and results are invented."""

import random

import pytest

from stridekit.operators.neighbours import count_neighbours
from stridekit.plans.places import match_cities, race_city_match
from stridekit.plans.points import neighbours_of
from stridekit.plans.prediction import accuracy
from stridekit.plans.races import attendance_levels, misplaced_results
from stridekit.plans.runners import identities
from tests.helpers import result_line, result_rows

POINTS = "id long, x double, y double"


def test_spellings_of_a_runner(spark):
    names = ["1380 LE DRAFEN NÉAIS", " Neais Le Drafen", "LE-DRAFEN NEAIS", "LE-DRAFEN NEAIS", "Ana Ana", "ANA", "42", "", None]
    found = {tuple(r) for r in identities(spark.createDataFrame([(n,) for n in names], "name string")).collect()}
    assert found == {
        ("1380 LE DRAFEN NÉAIS", "DRAFEN LE NEAIS", 3, 1),
        (" Neais Le Drafen", "DRAFEN LE NEAIS", 3, 1),
        ("LE-DRAFEN NEAIS", "DRAFEN LE NEAIS", 3, 2),
        ("Ana Ana", "ANA ANA", 1, 1),
        ("ANA", "ANA", 1, 1),
    }


LISTED = [("fr", "St Veran", 300), ("it", "st veran", 300), ("ch", "St Veren", 9000), ("fr", "Brazel", 10), ("de", "Brazol", 50), ("fr", "A", 5), ("xx", "12", 7)]


def test_cities_with_at_most_one_slip(spark):
    hosts = ["st-véran1", "stvern", "brazl", "BRAZEL", "brzl", "77", "b", "st-véran1", "", None]
    listed = spark.createDataFrame(LISTED, "country string, city string, population long")
    found = {r.city: tuple(r)[1:] for r in match_cities(spark.createDataFrame([(h,) for h in hosts], "city string"), listed).collect()}
    none = (None, None, None, None)
    assert found == {
        "st-véran1": ("fr", "St Veran", 300, 0),
        "stvern": ("ch", "St Veren", 9000, 1),
        "brazl": ("de", "Brazol", 50, 1),
        "BRAZEL": ("fr", "Brazel", 10, 0),
        "brzl": none,
        "77": none,
        "b": ("fr", "A", 5, 1),
    }
    assert match_cities(spark.createDataFrame([], "city string"), listed).count() == 0


def test_some_hosts_are_listed(spark, sf001):
    rows = race_city_match(spark, sf001).collect()
    assert len({r.city for r in rows}) == len(rows) and any(r.edits == 0 for r in rows)


def pairs_within(points, r):
    return {i: sum(i != j and (x - u) * (x - u) + (y - v) * (y - v) <= r * r for j, u, v in points) for i, x, y in points}


@pytest.mark.parametrize("pairs_at_once", [10_000, 4])
def test_neighbours_of_crowded_and_scattered_points(spark, pairs_at_once):
    """Also with cells so small a limit that crowded ones are cut up many times."""
    rng = random.Random(1)
    spots = [(rng.random(), rng.random()) for _ in range(200)]
    spots += [(0.5 + rng.gauss(0, 0.02), 0.5 + rng.gauss(0, 0.02)) for _ in range(300)] + [(0.25, 0.25)] * 50 + [(0.25, 0.35), (-0.1, 0.0), (0.0, 0.0)]
    points = [(i, x, y) for i, (x, y) in enumerate(spots)]
    counts = {(r.x, r.y): r.neighbours for r in count_neighbours(spark.createDataFrame(points, POINTS), 0.1, pairs_at_once).collect()}
    assert {i: counts[x, y] - 1 for i, x, y in points} == pairs_within(points, 0.1)


def test_neighbours_of_odd_points(spark):
    nan, inf = float("nan"), float("inf")
    points = [(1, 0.0, 0.0), (2, -0.0, 0.0), (3, 3.0, 4.0), (4, nan, 0.0), (5, inf, 0.0), (6, None, 0.0), (7, nan, 0.0)]
    frame = spark.createDataFrame(points, POINTS)
    count = lambda r: {p.id: p.neighbours for p in neighbours_of(frame, r).collect()}
    assert count(5.0) == {1: 2, 2: 2, 3: 2, 4: 0, 5: 0, 6: 0, 7: 0}
    assert count(4.99) == count(0.0) == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0}
    assert neighbours_of(frame.limit(0)).count() == 0
    with pytest.raises(ValueError):
        neighbours_of(frame, -1.0)


def test_attendance_at_every_level(spark):
    starts = [("metz", "20", "10", "ANA"), ("metz", "20", "10", "BEA"), ("metz", "21", "10", "ANA"), ("lyon", "20", "10", "ANA")]
    rows = result_rows(spark, [result_line(c, y, d, 2400, "SENIOR", 1, n) for c, y, d, n in starts] + [result_line("metz", "20", "10", 2400, "M40", 2, "CLO")])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in attendance_levels(rows).collect()}
    assert found == {
        ("metz", "20", "10"): (2, 1, 2), ("metz", "21", "10"): (1, 1, 1), ("lyon", "20", "10"): (1, 1, 1),
        ("metz", "20", None): (2, 1, 2), ("metz", "21", None): (1, 1, 1), ("lyon", "20", None): (1, 1, 1),
        ("metz", None, "10"): (3, 2, 2), ("lyon", None, "10"): (1, 1, 1),
        (None, "20", "10"): (3, 2, 2), (None, "21", "10"): (1, 1, 1),
        ("metz", None, None): (3, 2, 2), ("lyon", None, None): (1, 1, 1),
        (None, "20", None): (3, 2, 2), (None, "21", None): (1, 1, 1), (None, None, "10"): (4, 3, 2), (None, None, None): (4, 3, 2),
    }


def test_ranks_against_times(spark):
    """Ranks far apart are compared, too."""
    row = lambda race, rank, s: (race, "20", "10", f"00:{s // 60}:{s % 60:02}", rank)
    rows = [row("a", " 1", 2400), row("a", "2", 2700), row("a", "3", 2500), row("a", "4", 2600), row("a", "x", 1000)]
    rows += [row("b", "1", 2400), row("b", "1", 2300), row("b", "9000", 2350), row("b", "9000", 2400), row("c", "7", 2000), row("d", "", 2000)]
    found = {tuple(r)[0]: tuple(r)[3:] for r in misplaced_results(spark.createDataFrame(rows, "city string, year string, distance string, time string, rank_raw string")).collect()}
    assert found == {"a": (4, 1), "b": (4, 1), "c": (1, 0)}


def test_prediction_errors(spark):
    """Both fields rank the three runners alike, so only Clo, who is second at 10 km and last at
    21 km, is predicted wrongly."""
    times = {"ANA": (2400, 5400), "BEA": (3000, 6000), "CLO": (2700, 6600), " ": (3000, 6000)}
    lines = [result_line("metz", "20", d, times[n][i], "SENIOR", 1, n) for n in times if n != " " for i, d in enumerate(("10", "21"))]
    lines += [result_line("metz", "21", "10", 2400, "SENIOR", 1, "ANA")]
    found = {(r.prev_distance, r.next_distance): tuple(r)[3:] for r in accuracy(result_rows(spark, lines)).collect()}
    # 10 km: 3000, 2700, 2400, 2400; 21 km: 6600, 6000, 5400. BEA: 1 of 4 slower, place 0, no answer.
    # CLO: 2 of 4, place 1, 6600. ANA: 4 of 4, place 3, 5400.
    assert found[("10", "21")] == (2, 0, 0)
    # ANA: 3 of 3, place 4, 2400. BEA: 2 of 3, place 2, 2700. CLO: 1 of 3, place 1, 3000.
    assert found[("21", "10")] == (3, 0, 300)
