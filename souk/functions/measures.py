"""Exact rounding for money, means and percentages.

Results are rounded half away from zero to two places. Ratios are rounded in
integer arithmetic so no binary floating point or intermediate decimal scale
can move a value across a rounding boundary: for integers n and d > 0 the
result in hundredths is sign(n) * ((2|n| + d) div 2d).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money_cents(col: Column | str) -> Column:
    """An exact two-place amount (or sum of amounts) as whole cents."""
    return (_c(col) * 100).cast(_WIDE)


def hundredths_ratio(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator / 100, 2) exactly, as a double.

    Both arguments must be whole numbers: the numerator already in
    hundredths of the result unit. A zero or NULL denominator gives NULL.
    """
    n = numerator.cast(_WIDE)
    d = denominator.cast(_WIDE)
    a = F.abs(n) * 2 + d
    b = d * 2
    whole = ((a - F.pmod(a, b)) / b).cast(_WIDE)
    return F.when(d > 0, (F.signum(n).cast(_WIDE) * whole).cast("double") / 100)


def mean_money(sum_col: Column, count_col: Column) -> Column:
    """Mean amount from an exact sum and a count, to the cent."""
    return hundredths_ratio(money_cents(sum_col), count_col)


def percentage(part: Column, whole: Column) -> Column:
    """100 x part / whole, to two places."""
    return hundredths_ratio(part.cast(_WIDE) * 10000, whole)


def mean_of_integers(sum_col: Column, count_col: Column) -> Column:
    """Mean of whole numbers (days, scores) from their sum and count, to two places."""
    return hundredths_ratio(sum_col.cast(_WIDE) * 100, count_col)


def round2(col: Column | str) -> Column:
    """Round a double half away from zero to two places."""
    return F.round(_c(col), 2)


def money_double(col: Column | str) -> Column:
    """An exact amount, rounded to the cent, as a double for reporting."""
    return F.round(_c(col), 2).cast("double")
