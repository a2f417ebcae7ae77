"""Standings and time prediction by percentile matching.

A cohort is the results of one category word and one distance text that have a rank, a
time and a category. A runner's *standing* at a time t is the share of the cohort that
finished in t or slower. A time is *predicted* at another distance by taking the time at
the same standing there: with m results in the target cohort, the answer is the time at
place ``floor(m * slower / total)`` counted from the slowest (place 0 gives no answer).

Everything is computed on one table of counts per (category, distance, time); lookups
into it are as-of joins (``stridekit.operators.standings``), so the work per cohort is
bounded by its number of distinct times, however many results it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.text import java_trim
from stridekit.functions.times import time_param_seconds, time_to_seconds
from stridekit.operators.standings import (
    cohort_counts,
    cohort_totals,
    cumulative_from_top,
    place_from_fraction,
    reuse,
    rows_at_or_above,
    value_at_place,
)
from stridekit.sources.results import read_results
from stridekit.sources.tables import read_table

COHORT = ("category", "distance")
COMMON_DISTANCES = ("05", "10", "21", "42")
DECILES = tuple(range(10, 100, 10))


def cohort_rows(results: DataFrame, *more: str) -> DataFrame:
    return results.where(
        F.col("rank_raw").isNotNull() & F.col("time_s").isNotNull() & F.col("category").isNotNull()
    ).select(*COHORT, *more, "time_s")


def cohort_table(results: DataFrame) -> DataFrame:
    """Per cohort and distinct time: ``n``, ``cum_ge`` (results at that time or slower), ``total``.

    It is computed once and reused (see ``stridekit.operators.standings.reuse``).
    """
    rows = cohort_rows(results)
    return reuse(cumulative_from_top(cohort_counts(rows, COHORT, "time_s"), COHORT, "time_s"))


def _pct(slower: Column, total: Column) -> Column:
    return F.lit(100.0) * slower / total


def predict(keys: DataFrame, cum: DataFrame) -> DataFrame:
    """Answer distinct prediction keys ``category, prev_distance, prev_time_s, next_distance``.

    Returns the keys with ``pct`` and ``time_s``; keys without an answer are absent.
    """
    at_prev = keys.withColumn("distance", F.col("prev_distance"))
    standing = rows_at_or_above(at_prev, cum, COHORT, "prev_time_s", "time_s").where(
        F.col("total").isNotNull()
    ).drop("distance")
    targets = cohort_totals(cum, COHORT).select(
        "category", F.col("distance").alias("next_distance"), F.col("total").alias("target_total")
    )
    placed = standing.join(targets, ["category", "next_distance"], "inner").select(
        *keys.columns,
        _pct(F.col("slower"), F.col("total")).alias("pct"),
        place_from_fraction(F.col("target_total"), F.col("slower"), F.col("total")).alias("place"),
        F.col("next_distance").alias("distance"),
    ).where(F.col("place") >= 1)
    found = value_at_place(placed, cum, COHORT, "place", "time_s", "predicted_s")
    return found.where(F.col("predicted_s").isNotNull()).select(
        *keys.columns, "pct", F.col("predicted_s").alias("time_s")
    )


def predict_requests(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Answer a table of requests ``request_id, category, prev_distance, prev_time, next_distance``.

    Requests with a missing or empty field, or a time that does not convert, get no row.
    Equal requests are answered once and the answer is joined back to each of them.
    """
    fields = ["category", "prev_distance", "prev_time", "next_distance"]
    ok = F.lit(True)
    for c in fields:
        ok = ok & F.col(c).isNotNull() & (F.col(c) != "")
    normal = requests.where(ok).select(
        "request_id",
        F.upper(F.col("category")).alias("category"),
        "prev_distance",
        time_to_seconds(F.col("prev_time")).alias("prev_time_s"),
        "next_distance",
    ).where(F.col("prev_time_s").isNotNull())
    key_cols = ["category", "prev_distance", "prev_time_s", "next_distance"]
    answers = predict(normal.select(*key_cols).distinct(), cohort_table(results))
    return normal.join(answers, key_cols, "inner").select(
        "request_id", "pct", "category", F.col("next_distance").alias("distance"), "time_s"
    )


def batch_predict_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every stored prediction request at once."""
    return predict_requests(read_table(spark, tables_dir, "prediction_requests"), read_results(spark, tables_dir))


def _require(value, name: str):
    if value is None or value == "":
        raise ValueError(f"missing parameter {name}")
    return value


def predict_time(
    spark: SparkSession,
    tables_dir: str,
    category: str = "SENIOR",
    prev_distance: str = "10",
    prev_time: str = "00:45:00",
    next_distance: str = "21",
) -> DataFrame:
    """Predict a runner's time at ``next_distance`` from their time at ``prev_distance``."""
    return predict_one(read_results(spark, tables_dir), category, prev_distance, prev_time, next_distance)


def predict_one(results: DataFrame, category: str, prev_distance: str, prev_time: str, next_distance: str) -> DataFrame:
    """One prediction over a table of typed results (one row, or none)."""
    for v, n in ((category, "category"), (prev_distance, "prev_distance"), (next_distance, "next_distance")):
        _require(v, n)
    seconds = time_param_seconds(_require(prev_time, "prev_time"))
    keys = results.sparkSession.range(1).select(
        F.upper(F.lit(category)).alias("category"),
        F.lit(prev_distance).alias("prev_distance"),
        F.lit(seconds).cast("bigint").alias("prev_time_s"),
        F.lit(next_distance).alias("next_distance"),
    )
    asked = (F.col("category") == F.upper(F.lit(category))) & F.col("distance").isin(prev_distance, next_distance)
    answers = predict(keys, cohort_table(results.where(asked)))
    return answers.select("pct", "category", F.col("next_distance").alias("distance"), "time_s")


def runner_standing(
    spark: SparkSession, tables_dir: str, category: str = "SENIOR", distance: str = "10", time: str = "00:45:00"
) -> DataFrame:
    """Share of a cohort's results as slow as or slower than ``time``."""
    return standing_of(read_results(spark, tables_dir), category, distance, time)


def standing_of(results: DataFrame, category: str, distance: str, time: str) -> DataFrame:
    """Standing of one time in one cohort of a table of typed results."""
    seconds = time_param_seconds(time)
    rows = cohort_rows(results).where(
        (F.col("category") == F.upper(F.lit(category))) & (F.col("distance") == F.lit(distance))
    )
    agg = rows.agg(
        F.count_if(F.col("time_s") >= F.lit(seconds)).alias("slower"), F.count(F.lit(1)).alias("total")
    ).where(F.col("total") > 0)
    return agg.select(
        F.upper(F.lit(category)).alias("category"),
        F.lit(distance).alias("distance"),
        "slower",
        "total",
        _pct(F.col("slower"), F.col("total")).alias("pct"),
    )


def time_at_standing(
    spark: SparkSession, tables_dir: str, category: str = "SENIOR", distance: str = "21", slower: int = 3, total: int = 4
) -> DataFrame:
    """The time at place ``floor(m * slower / total)`` from the slowest of a cohort."""
    return time_at_standing_of(read_results(spark, tables_dir), category, distance, slower, total)


def time_at_standing_of(results: DataFrame, category: str, distance: str, slower: int, total: int) -> DataFrame:
    """The time at place ``floor(m * slower / total)`` from the slowest, over typed results."""
    for v in (slower, total):
        if not isinstance(v, int) or isinstance(v, bool):
            raise ValueError("slower and total must be integers")
    if not (total > 0 and 0 <= slower <= total):
        raise ValueError("need 0 <= slower <= total and total > 0")
    results = results.where(
        (F.col("category") == F.upper(F.lit(category))) & (F.col("distance") == F.lit(distance))
    )
    cum = cohort_table(results)
    queries = cohort_totals(cum, COHORT).select(
        *COHORT, place_from_fraction(F.col("total"), F.lit(slower), F.lit(total)).alias("place")
    ).where(F.col("place") >= 1)
    found = value_at_place(queries, cum, COHORT, "place", "time_s", "time_s")
    return found.where(F.col("time_s").isNotNull()).select(*COHORT, "place", "time_s")


def equivalent_times_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each category and ordered pair of common distances, the predicted time at the
    second distance for every distinct time recorded at the first."""
    cum = cohort_table(read_results(spark, tables_dir))
    dists = F.array(*[F.lit(d) for d in COMMON_DISTANCES])
    sources = cum.where(F.col("distance").isin(*COMMON_DISTANCES)).select(
        "category",
        F.col("distance").alias("prev_distance"),
        F.col("time_s").alias("prev_time_s"),
        F.explode(F.filter(dists, lambda d: d != F.col("distance"))).alias("next_distance"),
    )
    answers = predict(sources, cum)
    return answers.select("category", "prev_distance", "prev_time_s", "next_distance", "pct", "time_s")


def result_standing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standing of every result within its cohort (one row per result row)."""
    results = read_results(spark, tables_dir).where(
        F.col("rank_raw").isNotNull() & F.col("time_s").isNotNull() & F.col("category").isNotNull()
    )
    cum = cohort_table(results).select(*COHORT, "time_s", "cum_ge", "total")
    joined = results.join(cum, [*COHORT, "time_s"], "inner")
    return joined.select(
        "city", "year", "distance", "category", "name", "time_s", _pct(F.col("cum_ge"), F.col("total")).alias("pct")
    )


def finish_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort, the time at each tenth of the field counted from the slowest."""
    cum = cohort_table(read_results(spark, tables_dir))
    per = cohort_totals(cum, COHORT).select(*COHORT, "total", F.explode(F.array(*[F.lit(p) for p in DECILES])).alias("p"))
    queries = per.select(*COHORT, "p", place_from_fraction(F.col("total"), F.col("p"), F.lit(100)).alias("place"))
    found = value_at_place(queries.where(F.col("place") >= 1), cum, COHORT, "place", "time_s", "time_s")
    return found.where(F.col("time_s").isNotNull()).select("distance", "category", F.col("p").cast("int"), "time_s")


def category_time_standards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, distance and year, the time at each tenth of the field counted from the
    slowest: qualifying standards that follow the field year by year.

    A place p of m is found on the running count over distinct times, so no field is sorted
    row by row.
    """
    field = (*COHORT, "year")
    cum = cumulative_from_top(cohort_counts(cohort_rows(read_results(spark, tables_dir), "year"), field, "time_s"), field, "time_s")
    places = F.transform(F.array(*[F.lit(p) for p in DECILES]), lambda p: F.struct(p.alias("p"), F.expr("total").alias("m")))
    tenths = cum.select(*field, "time_s", "n", "cum_ge", F.explode(places).alias("t"))
    place = place_from_fraction(F.col("t.m"), F.col("t.p"), F.lit(100))
    held = (place >= 1) & (place <= F.col("cum_ge")) & (place > F.col("cum_ge") - F.col("n"))
    return tenths.where(held).select(*field, F.col("t.p").cast("int").alias("p"), F.col("time_s").cast("bigint").alias("time_s"))


def accuracy(results: DataFrame) -> DataFrame:
    """How far predicted times were from times that the same runner ran in the same year.

    A runner-year is first reduced to its best time per distance. Equal pairs of times are counted
    before the prediction, which is made once for each distinct question.
    """
    named = results.where(F.col("name").isNotNull() & (java_trim(F.col("name")) != ""))
    best = cohort_rows(named, "name", "year").groupBy("name", "year", *COHORT).agg(F.min("time_s").alias("time_s"))
    times = best.groupBy("name", "year", "category").agg(F.collect_list(F.struct("distance", "time_s")).alias("t")).where(F.size("t") > 1)
    pairs = times.select("category", "t", F.explode("t").alias("prev")).select("category", "prev", F.explode("t").alias("next"))
    key = ["category", "prev_distance", "prev_time_s", "next_distance"]
    pairs = pairs.where("prev.distance <> next.distance").select(
        "category", F.col("prev.distance").alias(key[1]), F.col("prev.time_s").alias(key[2]), F.col("next.distance").alias(key[3]), F.col("next.time_s").alias("real_s")
    )
    pairs = reuse(pairs.groupBy(*key, "real_s").agg(F.count(F.lit(1)).alias("n")))
    answers = predict(pairs.select(*key).distinct(), cohort_table(results)).select(*key, F.col("time_s").alias("predicted_s"))
    errors = pairs.join(answers, key).withColumn("error", F.col("predicted_s") - F.col("real_s"))
    pair = ["category", "prev_distance", "next_distance"]
    counted = errors.groupBy(*pair, "error").agg(F.sum("n").alias("n"))
    return counted.groupBy(*pair).agg(
        F.sum("n").alias("compared"),
        _lower_median("error").alias("median_error_s"),
        _lower_median("abs(error)").alias("median_abs_error_s"),
    )


def _lower_median(value: str) -> Column:
    """The value at place ceil(m / 2) of m rows in ascending order; ``n`` counts equal rows."""
    ordered = F.array_sort(F.collect_list(F.expr(f"struct({value} as v, n)")))
    start = F.struct(F.lit(0).cast("bigint").alias("before"), F.lit(None).cast("bigint").alias("v"))

    def step(state: Column, row: Column) -> Column:
        reached = state["v"].isNull() & (2 * (state["before"] + row["n"]) >= F.sum("n"))
        return F.struct((state["before"] + row["n"]).alias("before"), F.when(reached, row["v"]).otherwise(state["v"]).alias("v"))

    return F.aggregate(ordered, start, step)["v"]


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted times against real ones, per category and pair of distances."""
    return accuracy(read_results(spark, tables_dir))
