"""Per-group top-k with three ways of treating ties.

* ``collapse`` -- position p holds the p-th best *distinct* measure value; the other
  columns come from one row having that value. Rows are first reduced to one row per
  (group, value) by an aggregate, which Spark combines map-side, so a group holding a
  third of all rows is cut down before any shuffle.
* ``break`` -- exactly k rows per group ordered by the measure, ties taking consecutive
  positions. ``row_number() <= k`` lets Spark insert a per-partition group limit before
  the shuffle, so no task sees more than k rows of a group from one input partition.
* ``keep`` -- every row whose value is among the k best distinct values, with the dense
  rank of its value. The k values per group are found on the reduced table and the rows
  are matched to them with an equi-join on (group, value). The values are written first, so
  that Spark knows their size and can broadcast them instead of shuffling every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridekit.operators.standings import reuse

TIES = ("collapse", "break", "keep")


def _order(measure: str, descending: bool) -> Column:
    return F.col(measure).desc() if descending else F.col(measure).asc()


def _check(k: int, ties: str) -> None:
    if not isinstance(k, int) or isinstance(k, bool):
        raise ValueError(f"k must be an integer, got {k!r}")
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}, got {ties!r}")


def _window(group_cols: Sequence[str], *order: Column):
    return Window.partitionBy(*group_cols).orderBy(*order) if group_cols else Window.orderBy(*order)


def top_k_values(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    k: int,
    descending: bool,
    carry: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """``ties='collapse'``: one row per group and each of its k best distinct values.

    ``carry`` columns are taken together from one row holding the value (the smallest
    such row in column order, so the answer is repeatable).
    """
    _check(k, "collapse")
    group_cols = list(group_cols)
    aggs = [F.min(F.struct(*carry)).alias("_rep")] if carry else [F.count(F.lit(1)).alias("_n")]
    reduced = df.where(F.col(measure).isNotNull()).groupBy(*group_cols, measure).agg(*aggs)
    ranked = reduced.withColumn(position, F.row_number().over(_window(group_cols, _order(measure, descending))))
    out = ranked.where(F.col(position) <= F.lit(k)) if k > 0 else ranked.where(F.lit(False))
    return out.select(*group_cols, position, measure, *[F.col("_rep")[c].alias(c) for c in carry])


def top_k_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    k: int,
    descending: bool,
    tie_break: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """``ties='break'``: the first k rows per group by the measure, positions 1..k."""
    _check(k, "break")
    group_cols = list(group_cols)
    order = [_order(measure, descending), *[F.col(c).asc() for c in tie_break]]
    rows = df.where(F.col(measure).isNotNull())
    ranked = rows.withColumn(position, F.row_number().over(_window(group_cols, *order)))
    return ranked.where(F.col(position) <= F.lit(k)) if k > 0 else ranked.where(F.lit(False))


def top_k_ties(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    k: int,
    descending: bool,
    position: str = "position",
) -> DataFrame:
    """``ties='keep'``: every row whose value is among the group's k best distinct values."""
    _check(k, "keep")
    group_cols = list(group_cols)
    rows = df.where(F.col(measure).isNotNull())
    keys = [*group_cols, measure]
    values = top_k_values(rows, group_cols, measure, k, descending, position=position).select(
        *[F.col(c).alias(f"_top_{c}") for c in keys], F.col(position).alias("_top_position")
    )
    values = reuse(values)
    cond = [F.col(c).eqNullSafe(F.col(f"_top_{c}")) for c in keys]
    joined = rows.join(values, cond, "inner")
    return joined.select(*rows.columns, F.col("_top_position").alias(position))


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    k: int,
    descending: bool,
    ties: str = "collapse",
    carry: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Dispatch on the tie mode; see the module docstring."""
    _check(k, ties)
    if ties == "collapse":
        return top_k_values(df, group_cols, measure, k, descending, carry, position)
    if ties == "break":
        out = top_k_rows(df, group_cols, measure, k, descending, carry, position)
        return out.select(*group_cols, position, measure, *carry)
    out = top_k_ties(df, group_cols, measure, k, descending, position)
    return out.select(*group_cols, position, measure, *carry)
