"""Point tables: the stored ``points`` table and a seeded, partition-independent generator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stridekit.sources.tables import read_table

_MANTISSA = float(1 << 52)


def read_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "points")


def _uniform(seed: int, axis: str, ids) -> F.Column:
    """A value in [0, 1) from 52 bits of md5(seed, axis, id): same for any partitioning."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(axis), ids.cast("string")))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(_MANTISSA)


def random_points(spark: SparkSession, n: int, partitions: int | None = None, seed: int = 0) -> DataFrame:
    """Generate ``n`` points uniform on [0, 1)^2 with ids 1..n.

    Each coordinate is derived from a hash of the seed, the axis and the id, so the rows do
    not depend on the number of partitions or on task retries (unlike ``rand(seed)``).
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    if partitions is not None and partitions < 1:
        raise ValueError("partitions must be >= 1")
    ids = spark.range(1, n + 1, 1, partitions)
    return ids.select(
        F.col("id"), _uniform(seed, "x", F.col("id")).alias("x"), _uniform(seed, "y", F.col("id")).alias("y")
    )
