"""Exact integer arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def int_div(a: Column, b: Column) -> Column:
    """Integer quotient truncated toward zero (SQL ``div``); exact for bigint and decimals."""
    return F.call_function("div", a, b)


def mul_div(a: Column, b: Column, c: Column) -> Column:
    """``(a * b) div c`` for non-negative integers without overflow.

    The product is formed in 38-digit decimals (enough for two 64-bit factors) and the
    quotient is truncated exactly, so no floating-point rounding enters.
    """
    return int_div(a.cast(_WIDE) * b.cast(_WIDE), c.cast(_WIDE))
