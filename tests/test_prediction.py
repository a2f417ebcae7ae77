"""Standing and prediction by percentile matching."""

import pytest
from pyspark.sql import functions as F

from stridekit.plans import prediction
from stridekit.plans.prediction import predict_one, predict_requests, standing_of, time_at_standing_of
from tests.helpers import result_line, result_rows

TEN = [2400, 2700, 3000, 3300]
HALF = [5400, 6000, 6600, 7200, 7800]


@pytest.fixture()
def results(spark):
    lines = [result_line("paris", "16", "10", t, "SENIOR", i, f"A{i}") for i, t in enumerate(TEN)]
    lines += [result_line("lyon", "16", "21", t, "M SENIOR", i, f"B{i}") for i, t in enumerate(HALF)]
    lines += [result_line("lyon", "16", "21", 9999, "JUNIOR", 9, "C")]
    return result_rows(spark, lines)


def fmt(seconds):
    return f"{seconds // 3600}:{seconds % 3600 // 60:02d}:{seconds % 60:02d}"


@pytest.mark.parametrize("prev,pct,expected", [(2000, 100, 5400), (2700, 75, 6600), (2701, 50, 7200), (3300, 25, 7800), (3301, 0, None)])
def test_prediction_table(results, prev, pct, expected):
    rows = predict_one(results, "senior", "10", fmt(prev), "21").collect()
    if expected is None:
        assert rows == []
    else:
        assert len(rows) == 1
        assert rows[0]["time_s"] == expected and rows[0]["pct"] == pytest.approx(pct)
        assert rows[0]["category"] == "SENIOR" and rows[0]["distance"] == "21"


def test_standing(results):
    r = standing_of(results, "SENIOR", "10", "00:45:00").first()
    assert (r["slower"], r["total"], r["pct"]) == (3, 4, 75.0)
    assert standing_of(results, "SENIOR", "5", "00:45:00").count() == 0


def test_time_at_standing(results):
    r = time_at_standing_of(results, "SENIOR", "21", 3, 4).first()
    assert (r["place"], r["time_s"]) == (3, 6600)
    assert time_at_standing_of(results, "SENIOR", "21", 0, 4).count() == 0


def test_bad_parameters(results):
    with pytest.raises(ValueError):
        standing_of(results, "SENIOR", "10", "45:00")
    with pytest.raises(ValueError):
        predict_one(results, "SENIOR", "10", None, "21")
    with pytest.raises(ValueError):
        time_at_standing_of(results, "SENIOR", "21", 5, 4)


def test_equal_distances_work(results):
    r = predict_one(results, "SENIOR", "10", fmt(2700), "10").first()
    assert r["time_s"] == 2700


def test_faster_never_predicts_slower(results):
    got = [predict_one(results, "SENIOR", "10", fmt(t), "21").collect() for t in range(2300, 3400, 50)]
    times = [g[0]["time_s"] for g in got if g]
    assert times == sorted(times)


def test_one_prediction_counts_only_the_cohorts_it_needs(results, monkeypatch):
    seen = []
    table = prediction.cohort_table
    monkeypatch.setattr(prediction, "cohort_table", lambda rows: seen.append(table(rows)) or seen[-1])
    predict_one(results, "SENIOR", "10", fmt(2700), "10")
    assert {(r["category"], r["distance"]) for r in seen[0].collect()} == {("SENIOR", "10")}


def test_batch_requests(spark, results):
    # Invented requests, including malformed ones that get no answer.
    requests = spark.createDataFrame(
        [(1, "senior", "10", "0:45:00", "21"), (2, "SENIOR", "10", " 0:45:00", "21"), (3, "SENIOR", "10", "45:00", "21"),
         (4, None, "10", "0:45:00", "21"), (5, "SENIOR", "10", "0:45:00", None), (6, "SENIOR", "05", "0:45:00", "21"),
         (7, "SENIOR", "10", "0:33:20", "21"), (8, "SENIOR", "10", "0:55:01", "21")],
        "request_id long, category string, prev_distance string, prev_time string, next_distance string",
    )
    got = {r["request_id"]: r["time_s"] for r in predict_requests(requests, results).collect()}
    assert got == {1: 6600, 2: 6600, 7: 5400}
