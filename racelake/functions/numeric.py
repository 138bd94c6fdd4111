"""Numeric helpers: NaN handling, lenient integers and exact half-up rounding.

Durations arrive with three decimals. Averages are rounded on their exact
decimal value: sums are kept in integer milliseconds and divided with integer
arithmetic, so ``round(mean, 3)`` never depends on floating-point error or on
the order in which a cluster adds the values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN counts as a missing value."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def whole_number(c: Column | str, to: str = "bigint") -> Column:
    """An integer sent as ``3`` or ``3.0`` reads as 3; ``3.5``, NaN or text give NULL."""
    c = _col(c)
    as_double = c.try_cast("double")
    whole = F.when((~F.isnan(as_double)) & (F.floor(as_double) == as_double), as_double.try_cast(to))
    # text of digits alone is cast as it is: a double would change values above 2^53
    return F.when(c.cast("string").rlike(r"^\s*[+-]?\d+\s*$"), c.cast("string").try_cast(to)).otherwise(whole)


def to_millis(seconds: Column | str) -> Column:
    """Seconds with at most three decimals as whole milliseconds."""
    return F.round(_col(seconds) * 1000).cast("bigint")


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to an integer.

    Exact: computed in ``decimal(38,0)``, where ``pos - (pos mod d)`` is an
    exact multiple of ``d``. NULL when the denominator is 0 or NULL.
    """
    num = F.abs(numerator).cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    pos = num * 2 + den
    twice = den * 2
    magnitude = ((pos - F.pmod(pos, twice)) / twice).cast("bigint")
    return F.when(denominator > 0, F.when(numerator < 0, -magnitude).otherwise(magnitude))


def mean_r3_millis(sum_millis: Column, count: Column) -> Column:
    """Mean of millisecond values, in seconds, rounded half-up to 3 decimals."""
    return (half_up_div(sum_millis, count) / F.lit(1000.0)).cast("double")


def mean_r2(sum_units: Column, count: Column) -> Column:
    """Mean of integer values rounded half-up to 2 decimals."""
    return (half_up_div(sum_units * 100, count) / F.lit(100.0)).cast("double")


def r3(c: Column | str) -> Column:
    """Round a 3-decimal value (a min, max or sum of such values) to 3 decimals."""
    return F.round(_col(c), 3)
