"""Exact arithmetic and rounding.

Money stays DECIMAL until the very end; ratios are rounded half-up (away
from zero) with integer division, so the result never depends on how a
binary double happens to print.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str | int | float) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def round_half_up(c: Column | str, places: int = 2) -> Column:
    """Round a DECIMAL half-up and return it as a double."""
    return F.round(_as_col(c), places).cast("double")


def widened(c: Column | str) -> Column:
    """An integer or DECIMAL with room for 38 digits, so products of sums over large tables don't overflow."""
    return _as_col(c) + F.lit(0).cast("decimal(38,0)")


def half_up_ratio(num: Column | str, den: Column | str, places: int = 2,
                  times: int = 1) -> Column:
    """``times * num / den`` rounded half-up to ``places``, as a double.

    Exact for integer and DECIMAL inputs: with s = 10**places the result is
    sign * ((2*s*times*|num| + |den|) div (2*|den|)) / s.  NULL when the
    denominator is NULL or 0.
    """
    n = widened(num)
    d = widened(den)
    scale = (10 ** places) * times
    a = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = F.call_function("div", a, b)
    sign = F.signum(n) * F.signum(d)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None).cast("double")).otherwise(
        (q * sign).cast("double") / F.lit(10 ** places)
    )


def half_up_mean(c: Column | str, places: int = 2, times: int = 1) -> Column:
    """Aggregate: mean of the non-NULL values of an integer or DECIMAL column, rounded half-up."""
    col = _as_col(c)
    return half_up_ratio(F.sum(col), F.count(col), places, times)


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """100 * num / den rounded half-up."""
    return half_up_ratio(num, den, places, times=100)


def parse_number(c: Column) -> Column:
    """Text to double; text that is not a number, NaN and infinities become NULL."""
    d = c.try_cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def parse_decimal(c: Column, precision: int = 12, scale: int = 2) -> Column:
    """Text to DECIMAL; text that is not a number becomes NULL."""
    return c.try_cast(f"decimal({precision},{scale})")


def truncate_to_int(c: Column) -> Column:
    """Drop the fraction toward zero: 2.7 -> 2, 0.5 -> 0, -1.5 -> -1."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast("int")
