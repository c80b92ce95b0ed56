"""Exact money arithmetic.

Amounts are dollars with two decimals stored as doubles.  Summing doubles
depends on row order, and rounding a double mean can go either way at a
half cent (1.005 is stored as 1.00499...).  So amounts are turned into
whole cents (longs), summed exactly, and divided or rounded with integer
arithmetic: the result is the same on any partitioning and any engine.
``scale`` is the number of units per dollar (100 for cents).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def cents(amount, scale: int = 100) -> Column:
    """Whole units of an amount: round(amount * scale) as a long."""
    return F.round(_c(amount) * F.lit(float(scale))).cast("long")


def exact_sum(amount, scale: int = 100) -> Column:
    """Aggregate: the sum of an amount, exact to the unit, as a double.

    NULLs are skipped; a sum over only NULLs is NULL.
    """
    return F.sum(cents(amount, scale)).cast("double") / F.lit(float(scale))


def int_div(num: Column, den: Column) -> Column:
    """Integer division of longs (SQL ``div``), truncating toward zero."""
    return F.call_function("div", num, den)


def round_half_away_ratio(num, den) -> Column:
    """round(num / den) half away from zero, for longs, with den > 0.

    NULL when ``den`` is 0 or either side is NULL.  Integer division only,
    so no floating-point step can move a value across a half.
    """
    num, den = _c(num), _c(den)
    up = int_div(F.abs(num) * F.lit(2) + den, den * F.lit(2))
    return F.when(den > 0, F.signum(num).cast("long") * up)


def rounded_mean(unit_sum, count, scale: int = 100) -> Column:
    """Mean from a sum of units and a count, rounded half away to one unit,
    in dollars (``scale`` units per dollar)."""
    return round_half_away_ratio(unit_sum, count).cast("double") / F.lit(float(scale))


def rounded_percentage(part, whole, digits: int = 2) -> Column:
    """100 * part / whole rounded half away to ``digits`` decimals."""
    unit = 10**digits
    return round_half_away_ratio(_c(part) * F.lit(100 * unit), whole).cast("double") / F.lit(float(unit))
