"""Projection with a filter, computed once per row.

Catalyst pushes a filter below the projection that defines the columns it tests and
substitutes their defining expressions into the filter condition. For cheap columns that
is a win; for derived columns built from splits, regular expressions and arithmetic it
means every test re-evaluates the whole derivation, and the filter does not share common
subexpressions. Emitting the projected row through a generator (``inline`` of a zero- or
one-element array) computes each value once; filters written later reference the
generator's output attributes and stay above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_where(df: DataFrame, condition: Column | None, *cols: Column) -> DataFrame:
    """``df.where(condition).select(*cols)`` evaluated as one generator step."""
    row = F.array(F.struct(*cols))
    return df.select(F.inline(row if condition is None else F.when(condition, row)))
