"""Consecutive line numbers over an ordered DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.operators.standings import reuse

BUCKETS = 1024
COPIES_AT_ONCE = 10_000


def number_by_group(rows: DataFrame, group: str, value: str, name: str = "line_no") -> DataFrame:
    """``value`` and ``name`` = 1, 2, 3 ... in the order of ``group``; the order inside a group
    is free. Neither column may hold nulls.

    Copies of a value are counted before they move, and the counts are written once, since they are
    needed twice. A group is cut into buckets by a hash
    of the value, so one that holds a third of all rows is still numbered by many tasks. Only
    the running total over groups, of one row each, is taken in one task.
    """
    before = (Window.unboundedPreceding, -1)
    so_far = lambda size, window: F.coalesce(F.sum(size).over(window.rowsBetween(*before)), F.lit(0))
    counted = rows.groupBy(F.col(group).alias("_group"), F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    counted = reuse(counted.withColumn("_bucket", F.pmod(F.xxhash64("_value"), F.lit(BUCKETS))))
    buckets = counted.groupBy("_group", "_bucket").agg(F.sum("_n").alias("_size"))
    groups = buckets.groupBy("_group").agg(F.sum("_size").alias("_size"))
    groups = groups.select("_group", so_far("_size", Window.orderBy("_group")).alias("_before_group"))
    inside = so_far("_size", Window.partitionBy("_group").orderBy("_bucket")).alias("_before_bucket")
    starts = buckets.select("_group", "_bucket", inside).join(groups, "_group")
    placed = counted.withColumn("_before", so_far("_n", Window.partitionBy("_group", "_bucket").orderBy("_value")))
    first = F.col("_before_group") + F.col("_before_bucket") + F.col("_before") + 1
    runs = placed.join(starts, ["_group", "_bucket"]).select("_value", first.alias("_first"), (first + F.col("_n") - 1).alias("_last"))
    runs = runs.select("_value", "_last", F.explode(F.sequence("_first", "_last", F.lit(COPIES_AT_ONCE).cast("bigint"))).alias("_from"))
    number = F.explode(F.sequence("_from", F.least("_last", F.col("_from") + COPIES_AT_ONCE - 1)))
    return runs.select(F.col("_value").alias(value), number.alias(name))


def number_small(df: DataFrame, order: Sequence[Column | str], name: str = "line_no") -> DataFrame:
    """Line numbers for an output whose size is bounded by its grouping (a report).

    One window task is fine here because the input is an aggregate with a handful of rows
    per group key, not the fact table.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))
