"""How hard races were, allowing for who ran them.

The logarithm of a time is modelled as a number for the race plus one for the runner at that distance.
All numbers together make the squared errors plus the squared runner numbers as small as possible.
Runner numbers follow directly from race numbers, so only one linear equation per race is left. These
are solved by conjugate gradients: each round is two joins and two aggregates over the starts of
runners who ran several races, and the rounds needed hardly grow with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.functions.text import java_trim
from stridekit.operators.standings import reuse
from stridekit.plans.races import RACE
from stridekit.sources.results import read_results

TOLERANCE = 1e-11


def _times_matrix(state: DataFrame, starts: DataFrame) -> DataFrame:
    """``state`` with ``q``, the equations' left sides for the race numbers ``p``."""
    p = state.select(F.col("race").alias("_race"), "p")
    runs = starts.join(p, F.col("race") == F.col("_race")).groupBy("runner").agg(F.sum(F.col("n") * F.col("p")).alias("t"))
    shared = starts.join(runs.withColumnRenamed("runner", "_runner"), F.col("runner") == F.col("_runner"))
    shared = shared.groupBy(F.col("race").alias("_race")).agg(F.sum(F.col("n") * F.col("t") / (F.col("n_runner") + 1)).alias("shared"))
    joined = state.join(shared, F.col("race") == F.col("_race"), "left")
    return joined.select(*state.columns, (F.col("weight") * F.col("p") - F.coalesce("shared", F.lit(0.0))).alias("q"))


def _solve(races: DataFrame, starts: DataFrame) -> DataFrame:
    """``race, x`` from ``race, weight, diagonal, r``, where ``r`` holds the right sides."""
    state = races.select("race", "weight", "diagonal", F.lit(0.0).alias("x"), "r", (F.col("r") / F.col("diagonal")).alias("p"))
    first = None
    while True:
        state = reuse(_times_matrix(state, starts))
        dot = lambda a, b: F.coalesce(F.sum(F.col(a) * F.col(b) / F.col("diagonal")), F.lit(0.0))
        left, rr, rq, qq = state.agg(F.coalesce(F.sum(F.col("p") * F.col("q")), F.lit(0.0)), dot("r", "r"), dot("r", "q"), dot("q", "q")).first()
        first = rr if first is None else first
        if rr <= TOLERANCE**2 * first or left <= 0:
            return state.select("race", "x")
        step = rr / left
        turn = max(0.0, rr - 2 * step * rq + step * step * qq) / rr
        r = F.col("r") - step * F.col("q")
        state = state.select("race", "weight", "diagonal", (F.col("x") + step * F.col("p")).alias("x"), r.alias("r"), (r / F.col("diagonal") + turn * F.col("p")).alias("p"))


def difficulty(results: DataFrame) -> DataFrame:
    """``city, year, distance, results, par_s`` per race; ``par_s`` is the time in seconds that an
    average runner would need there."""
    rows = results.where((F.col("time_s") > 0) & F.col("name").isNotNull() & (java_trim(F.col("name")) != ""))
    starts = rows.groupBy(*RACE, "name").agg(F.count(F.lit(1)).alias("n"), F.sum(F.log("time_s")).alias("s"))
    starts = reuse(starts)
    races = starts.groupBy(*RACE).agg(F.sum("n").alias("results"), (F.sum("s") / F.sum("n")).alias("mean"))
    races = reuse(races.withColumn("race", F.monotonically_increasing_id()))
    # Times count from the mean of their race, which only moves the race's number.
    starts = starts.join(races.select(*RACE, "race", "mean"), list(RACE)).withColumn("s", F.col("s") - F.col("n") * F.col("mean"))
    runner = F.struct("name", "distance")
    runners = starts.groupBy("name", "distance").agg(F.sum("n").alias("n_runner"), F.sum("s").alias("s_runner"), F.count(F.lit(1)).alias("n_races"))
    starts = starts.select("race", "name", "distance", "n", "s").join(runners, ["name", "distance"])
    starts = reuse(starts.select("race", runner.alias("runner"), "n", "s", "n_runner", "s_runner", "n_races"))
    own = F.col("n") * F.col("n") / (F.col("n_runner") + 1)
    equations = starts.groupBy("race").agg(
        F.sum(F.col("n") - F.when(F.col("n_races") == 1, own).otherwise(0.0)).alias("weight"),
        F.sum(F.col("n") - own).alias("diagonal"),
        F.sum(F.col("s") - F.col("n") * F.col("s_runner") / (F.col("n_runner") + 1)).alias("r"),
    )
    found = _solve(equations, reuse(starts.where("n_races > 1").select("race", "runner", "n", "n_runner")))
    return races.join(found.withColumnRenamed("race", "_race"), F.col("race") == F.col("_race")).select(*RACE, "results", F.exp(F.col("mean") + F.col("x")).alias("par_s"))


def race_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How hard each race was, allowing for who ran it."""
    return difficulty(read_results(spark, tables_dir))
