"""Race difficulty against a direct solution of the same equations, on invented results."""

import math

import numpy as np
import pytest

from stridekit.plans.difficulty import difficulty, race_difficulty
from stridekit.sources.results import read_results
from tests.helpers import result_line, result_rows


def direct_solution(rows):
    """``rows``: (race, runner, seconds); unknowns are all race and runner numbers at once."""
    races, runners = (sorted({r[i] for r in rows}) for i in (0, 1))
    a = np.zeros((len(rows) + len(runners), len(races) + len(runners)))
    y = np.zeros(len(a))
    at = {**{r: i for i, r in enumerate(races)}, **{("runner", r): len(races) + i for i, r in enumerate(runners)}}
    for i, (race, runner, seconds) in enumerate(rows):
        a[i, at[race]] = a[i, at["runner", runner]] = 1
        y[i] = math.log(seconds)
    a[len(rows) :, len(races) :] = np.eye(len(runners))
    solved = np.linalg.lstsq(a, y, rcond=None)[0]
    return {race: math.exp(solved[at[race]]) for race in races}


def test_same_as_solving_directly(spark, sf001):
    kept = read_results(spark, sf001).where("time_s > 0 and name is not null").select("city", "year", "distance", "name", "time_s").collect()
    kept = [r for r in kept if any(c > " " for c in r["name"])]
    expected = direct_solution([((r.city, r.year, r.distance), r["name"], r.time_s) for r in kept if r.distance == "21"])
    found = {tuple(r)[:3]: r for r in race_difficulty(spark, sf001).collect()}
    assert sum(r.results for r in found.values()) == len(kept)
    for race, par in expected.items():
        assert found[race].par_s == pytest.approx(par, rel=1e-9)


def test_hard_and_easy_races(spark):
    """Two strangers make a geometric mean; a race where everybody is slower than elsewhere is harder."""
    lines = [result_line("alone", "20", "42", s, "SENIOR", 1, n) for s, n in ((10000, "X"), (12100, "Y"))]
    for name, usual in (("ANA", 2400), ("BEA", 2700), ("CLO", 3000)):
        lines += [result_line("flat", "20", "10", usual, "SENIOR", 1, name), result_line("hilly", "20", "10", usual * 11 // 10, "SENIOR", 1, name)]
    lines += [result_line("flat", "20", "10", 0, "SENIOR", 1, "ANA"), result_line("flat", "20", "10", 900, "SENIOR", 1, " ")]
    found = {r.city: r.par_s for r in difficulty(result_rows(spark, lines)).collect()}
    assert found["alone"] == pytest.approx(11000)
    assert found["hilly"] / found["flat"] == pytest.approx(1.1)


def test_no_results(spark):
    assert difficulty(result_rows(spark, [";"])).count() == 0
