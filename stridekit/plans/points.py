"""Point tables: share of points within a radius of the origin, and its radial profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stridekit.operators.neighbours import count_neighbours
from stridekit.sources.points import read_points

PROFILE_RADII = tuple(round(0.1 * i, 1) for i in range(1, 16))


def _squared(points_df: DataFrame) -> Column:
    return F.col("x") * F.col("x") + F.col("y") * F.col("y")


def share_within(points_df: DataFrame, r: float = 1.0) -> DataFrame:
    """``inside`` (x^2 + y^2 <= r^2), ``total``, ``share`` and ``area = 4 * share``.

    One global aggregate: each task counts its rows and only the partial counts move.
    A row with a NULL coordinate counts in ``total`` only. An empty table has no share (NULL).
    """
    if r is None or r < 0:
        raise ValueError("r must be >= 0")
    rr = float(r) * float(r)
    agg = points_df.agg(
        F.count_if(_squared(points_df) <= F.lit(rr)).alias("inside"), F.count(F.lit(1)).alias("total")
    )
    share = F.try_divide("inside", "total")
    return agg.select("inside", "total", share.alias("share"), (F.lit(4.0) * share).alias("area"))


def share_within_radius(spark: SparkSession, tables_dir: str, r: float = 1.0) -> DataFrame:
    """Share of the stored points within radius ``r``; with r = 1 the area estimates pi."""
    return share_within(read_points(spark, tables_dir), r)


def radius_profile_of(points_df: DataFrame, radii=PROFILE_RADII) -> DataFrame:
    """Cumulative share of points within each radius, in one pass.

    Each point is assigned to the smallest radius containing it (a CASE chain), the
    points are counted per radius, and a running sum over the few radii gives the
    cumulative counts.
    """
    radii = sorted(float(r) for r in radii)
    d2 = _squared(points_df)
    idx = F.when(d2.isNull(), F.lit(None))
    for i, r in enumerate(radii):
        idx = idx.when(d2 <= F.lit(r * r), F.lit(i))
    counts = points_df.select(idx.alias("i")).groupBy("i").agg(F.count(F.lit(1)).alias("n"))
    spark = points_df.sparkSession
    values = F.array(*[F.lit(r) for r in radii])
    grid = spark.range(len(radii)).select(F.col("id").cast("int").alias("i"), F.get(values, F.col("id")).alias("r"))
    total = counts.select(F.sum("n")).scalar()
    inner = counts.where(F.col("i").isNotNull())
    joined = grid.join(inner, "i", "left").select("i", "r", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    running = Window.orderBy("i").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = joined.select("r", F.sum("n").over(running).cast("bigint").alias("inside"), total.cast("bigint").alias("total"))
    return out.select("r", "inside", "total", (F.col("inside") / F.col("total")).alias("share"))


def radius_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative share of the stored points within radii 0.1, 0.2, ..., 1.5."""
    return radius_profile_of(read_points(spark, tables_dir))


def neighbours_of(points_df: DataFrame, r: float = 0.001) -> DataFrame:
    """``id, neighbours``: for each row, how many others lie within ``r`` of it.

    A row with a null, NaN or infinite coordinate has none and is none of any other's.
    """
    if r is None or not r >= 0:
        raise ValueError("r must be >= 0")
    finite = F.lit(True)
    for c in "xy":
        finite = finite & F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))
    counts = count_neighbours(points_df.where(finite).select("x", "y"), r).select(F.col("x").alias("_x"), F.col("y").alias("_y"), "neighbours")
    joined = points_df.join(counts, (F.col("x") == F.col("_x")) & (F.col("y") == F.col("_y")), "left")
    return joined.select("id", F.coalesce(F.col("neighbours") - 1, F.lit(0)).alias("neighbours"))


def point_neighbours(spark: SparkSession, tables_dir: str, r: float = 0.001) -> DataFrame:
    """How many other points lie close to each point."""
    return neighbours_of(read_points(spark, tables_dir), r)
