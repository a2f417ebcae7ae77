"""Banding rules as column expressions: finishing-time bands set by running speeds, and
decade (log-scale) classes of a non-negative integer, optionally cut into n classes.

They are plain ``CASE``/arithmetic expressions, so the grouping that follows them is an
ordinary hash aggregate with map-side partial counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stridekit.functions.numbers import int_div, mul_div

SPEEDS_KMH = (5, 10, 15, 20)
LIMIT_MODES = ("whole_hours", "exact")
LARGEST = (1 << 63) - 1


def speed_limits_minutes(km: Column, speeds: Sequence[int], limits: str) -> list[Column]:
    """Band limits in minutes, one per speed (slowest speed first, so limits decrease).

    ``whole_hours``: ``(km div v) * 60``. ``exact``: ``(km * 60) div v``.
    """
    if limits not in LIMIT_MODES:
        raise ValueError(f"limits must be one of {LIMIT_MODES}, got {limits!r}")
    speeds = sorted(speeds)
    if len(speeds) < 1 or any(v <= 0 for v in speeds):
        raise ValueError("speeds must be positive")
    k = km.cast("bigint")
    if limits == "whole_hours":
        return [int_div(k, F.lit(v).cast("bigint")) * 60 for v in speeds]
    return [int_div(k * 60, F.lit(v).cast("bigint")) for v in speeds]


def speed_band_of_limits(seconds: Column, limits_minutes: Sequence[Column], closed_last: bool) -> Column:
    """Label ``lo..hi`` (minutes) of the band a finishing time falls in; NULL if dropped.

    ``limits_minutes`` decrease (slowest speed first). The first test that holds wins:
    ``t > 60*L1`` gives ``L1..+``, ``t > 60*L(i+1)`` gives ``L(i+1)..Li``, and the last band
    ``0..Ln`` takes ``t < 60*Ln``, or ``t <= 60*Ln`` when ``closed_last``.
    """
    t = seconds.cast("bigint")
    lims = list(limits_minutes)

    def label(lo: Column, hi: Column) -> Column:
        return F.concat(lo.cast("string"), F.lit(".."), hi)

    expr = F.when(t > lims[0] * 60, label(lims[0], F.lit("+")))
    for upper, lower in zip(lims, lims[1:]):
        expr = expr.when(t > lower * 60, label(lower, upper.cast("string")))
    last = lims[-1]
    closing = (t <= last * 60) if closed_last else (t < last * 60)
    return expr.when(closing, label(F.lit(0), last.cast("string")))


def with_speed_band(df, km: str, seconds: str, speeds: Sequence[int] = SPEEDS_KMH, limits: str = "whole_hours", out: str = "band"):
    """Add the speed band of each row (see ``speed_band_of_limits``).

    The limits are computed in their own projection first, so the band expression works on
    plain columns and stays small enough for whole-stage code generation.
    """
    lims = speed_limits_minutes(F.col(km), speeds, limits)
    names = [f"_limit{i}" for i in range(len(lims))]
    staged = df.select("*", *[c.alias(n) for c, n in zip(lims, names)])
    band = speed_band_of_limits(F.col(seconds), [F.col(n) for n in names], closed_last=(limits == "exact"))
    return staged.select(*df.columns, band.alias(out))


def decade_bounds(x: Column) -> tuple[Column, Column]:
    """``(lo, hi)`` of the decade of ``x``: ``10^(d-1), 10^d`` for d digits; ``0, 0`` for 0.
    The last decade ends at the largest 64-bit integer."""
    digits = F.length(x.cast("string"))
    lo = F.when(x == 0, F.lit(0)).otherwise(F.pow(F.lit(10), digits - 1).try_cast("bigint"))
    hi = F.when(x == 0, F.lit(0)).otherwise(F.coalesce(F.pow(F.lit(10), digits).try_cast("bigint"), F.lit(LARGEST)))
    return lo.cast("bigint"), hi.cast("bigint")


def decade_class_bounds(x: Column, n: int) -> tuple[Column, Column]:
    """``(lo, hi)`` of the class of ``x`` when each decade is cut into ``n`` classes.

    With ``B = 10^(d-1)``, edge i is ``B + (9*B*i) div n`` (edges truncated to integers) and
    ``x`` is in class ``i = ((x - B + 1)*n - 1) div (9*B)``. Zero stays in ``0..0``.
    """
    if not isinstance(n, int) or isinstance(n, bool) or n < 1:
        raise ValueError(f"n must be an integer >= 1, got {n!r}")
    base, _ = decade_bounds(x)
    wide = "decimal(38,0)"
    nine_b = base.cast(wide) * 9
    i = int_div((x.cast(wide) - base + 1) * n - 1, nine_b)
    lo = base + mul_div(nine_b, i, F.lit(n))
    hi = F.least(base.cast(wide) + mul_div(nine_b, i + 1, F.lit(n)), F.lit(LARGEST).cast(wide))
    return F.when(x == 0, F.lit(0)).otherwise(lo).cast("bigint"), F.when(x == 0, F.lit(0)).otherwise(hi).cast("bigint")


def range_label(lo: Column, hi: Column) -> Column:
    return F.concat(lo.cast("string"), F.lit(".."), hi.cast("string"))
