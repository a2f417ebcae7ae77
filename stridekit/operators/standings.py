"""Standings within cohorts: how many results are as slow or slower than a time, and
which time sits at a given place counted from the slowest.

Both questions are answered on the per-cohort count of each distinct value, never on the
raw rows, so a cohort holding a third of all results is reduced by a map-side aggregate
to one row per distinct value before anything is shuffled. Looking a query up in that
table is an as-of join: queries and count rows are unioned, sorted per cohort, and a
running aggregate carries the answer to each query row. No pair of rows is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.functions.numbers import mul_div
from stridekit.streaming.storage import fresh_run_dir

_RUNNING = (Window.unboundedPreceding, Window.currentRow)


def cohort_counts(rows: DataFrame, cohort_cols: Sequence[str], value: str) -> DataFrame:
    """One row per cohort and distinct value with ``n``, the number of rows holding it."""
    return rows.groupBy(*cohort_cols, value).agg(F.count(F.lit(1)).alias("n"))


def cumulative_from_top(counts: DataFrame, cohort_cols: Sequence[str], value: str) -> DataFrame:
    """Add ``cum_ge`` (rows of the cohort with a value >= this one) and ``total``."""
    cohort = Window.partitionBy(*cohort_cols)
    running = cohort.orderBy(F.col(value).desc()).rowsBetween(*_RUNNING)
    return counts.select(
        *cohort_cols,
        value,
        "n",
        F.sum("n").over(running).alias("cum_ge"),
        F.sum("n").over(cohort).alias("total"),
    )


def reuse(reduced: DataFrame) -> DataFrame:
    """Write a reduced table once and read it back, for plans that join it or read it often.

    Meant for tables of one row per group and distinct value, which stay small however many
    rows lie behind them. The copy goes under the folder the session names in
    ``spark.checkpoint.dir`` (shared storage on a cluster, so a lost executor does not lose
    it). Spark then knows the table's true size and broadcasts it only if it is below
    ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = reduced.sparkSession
    path = fresh_run_dir(spark, "reduced")
    reduced.write.parquet(path)
    return spark.read.schema(reduced.schema).parquet(path)


def cohort_totals(cum: DataFrame, cohort_cols: Sequence[str]) -> DataFrame:
    """One row per non-empty cohort with its size."""
    return cum.groupBy(*cohort_cols).agg(F.max("total").alias("total"))


def rows_at_or_above(
    queries: DataFrame,
    cum: DataFrame,
    cohort_cols: Sequence[str],
    query_value: str,
    value: str,
    out: str = "slower",
) -> DataFrame:
    """For each query row, the number of cohort rows whose value is >= ``query_value``.

    Adds ``out`` (0 when no row qualifies) and ``total`` (NULL when the cohort is empty).
    """
    qcols = queries.columns
    q = queries.select(
        *cohort_cols,
        F.col(query_value).alias("_v"),
        F.lit(1).alias("_q"),
        F.lit(None).cast("bigint").alias("_cum"),
        F.lit(None).cast("bigint").alias("_tot"),
        F.struct(*qcols).alias("_row"),
    )
    c = cum.select(
        *cohort_cols,
        F.col(value).alias("_v"),
        F.lit(0).alias("_q"),
        F.col("cum_ge").alias("_cum"),
        F.col("total").alias("_tot"),
        F.lit(None).cast(q.schema["_row"].dataType).alias("_row"),
    )
    cohort = Window.partitionBy(*cohort_cols)
    running = cohort.orderBy(F.col("_v").desc(), F.col("_q").asc()).rowsBetween(*_RUNNING)
    both = q.unionByName(c).select(
        "_q",
        "_row",
        F.coalesce(F.max("_cum").over(running), F.lit(0)).alias(out),
        F.max("_tot").over(cohort).alias("total"),
    )
    return both.where(F.col("_q") == 1).select(*[F.col("_row")[x].alias(x) for x in qcols], out, "total")


def value_at_place(
    queries: DataFrame,
    cum: DataFrame,
    cohort_cols: Sequence[str],
    place: str,
    value: str,
    out: str,
) -> DataFrame:
    """For each query row, the value at 1-based ``place`` counted from the largest value.

    ``out`` is NULL when the place is below 1 or beyond the cohort size.
    """
    qcols = queries.columns
    q = queries.select(
        *cohort_cols,
        F.col(place).cast("bigint").alias("_k"),
        F.lit(1).alias("_q"),
        F.lit(None).cast(cum.schema[value].dataType).alias("_v"),
        F.struct(*qcols).alias("_row"),
    )
    c = cum.select(
        *cohort_cols,
        F.col("cum_ge").alias("_k"),
        F.lit(0).alias("_q"),
        F.col(value).alias("_v"),
        F.lit(None).cast(q.schema["_row"].dataType).alias("_row"),
    )
    running = Window.partitionBy(*cohort_cols).orderBy(F.col("_k").desc(), F.col("_q").asc()).rowsBetween(*_RUNNING)
    both = q.unionByName(c).select("_q", "_k", "_row", F.max("_v").over(running).alias(out))
    found = F.when(F.col("_k") >= 1, F.col(out))
    return both.where(F.col("_q") == 1).select(*[F.col("_row")[x].alias(x) for x in qcols], found.alias(out))


def place_from_fraction(m: Column, s: Column, n: Column) -> Column:
    """``floor(m * s / n)`` for non-negative counts, in exact integer arithmetic."""
    return mul_div(m, s, n)
