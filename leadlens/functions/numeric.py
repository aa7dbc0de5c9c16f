"""Exact ratios and roundings as Spark column expressions.

Rates such as ``100 * tracked / leads`` are rounded from their integer
numerator and denominator, so a tie like 12.25 is decided exactly instead of
through a binary floating point value.  Everything stays a built-in
expression and therefore inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_quotient(num, den, *, half_even: bool = False) -> Column:
    """Integer quotient ``num / den`` rounded to the nearest whole number.

    Both sides must be integral and ``den`` positive.  Halves go away from zero
    (half-up) or to the even neighbour (half-even).  Returns a long column.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    a = F.abs(n)
    r = a % d
    q = ((a - r) / d).cast("long")
    twice = r * 2
    if half_even:
        bump = F.when(twice > d, 1).when((twice == d) & (q % 2 == 1), 1).otherwise(0)
    else:
        bump = F.when(twice >= d, 1).otherwise(0)
    mag = q + bump
    return F.when(n < 0, -mag).otherwise(mag)


def rate(num, den, *, factor: int = 100, scale: int = 1, half_even: bool = False,
         on_zero=None) -> Column:
    """``factor * num / den`` rounded to ``scale`` decimals, exactly.

    ``on_zero`` is returned when ``den`` is 0 or NULL (NULL by default).
    With ``scale`` 0 the result is a long; otherwise a double.
    """
    mult = factor * (10 ** scale)
    d = _col(den)
    q = rounded_quotient(_col(num).cast("long") * F.lit(mult), d, half_even=half_even)
    value = q if scale == 0 else q / F.lit(float(10 ** scale))
    fallback = F.lit(on_zero)
    if on_zero is not None:
        fallback = fallback.cast("long" if scale == 0 else "double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(value)


def plain_ratio(num, den, *, factor: float = 1.0, on_zero=None) -> Column:
    """Unrounded ``factor * num / den`` as a double; ``on_zero`` when ``den`` is 0."""
    d = _col(den)
    value = _col(num).cast("double") * F.lit(factor) / d.cast("double")
    fallback = F.lit(on_zero).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(value)


def whole_units(amount) -> Column:
    """Money rounded half-up to whole currency units, as a long."""
    return F.round(_col(amount), 0).cast("long")
