"""Exact rounding of ratios and means.

Reports round half away from zero. Rounding a binary double can go the wrong
way at a half, so ratios are rounded with integer arithmetic on the exact
numerator and denominator, and only the rounded result becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(num: Column | str, den: Column | str, scale: int = 2, factor: int = 1) -> Column:
    """round(factor * num / den, scale), half away from zero, as a double.

    ``num`` and ``den`` must hold exact integers (counts, sums of integers or
    unscaled decimals). NULL when ``den`` is 0 or either side is NULL.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    mult = F.lit(factor * 10**scale).cast(_WIDE)
    two = F.lit(2).cast(_WIDE)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    # Integral division of non-negative exact integers is a floor, so
    # (2|n|m + |d|) div 2|d| is |n|m/|d| rounded half up.
    q = F.call_function("div", F.abs(n) * mult * two + F.abs(d), F.abs(d) * two)
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(
        (sign * q).cast("double") / F.lit(float(10**scale))
    )


def rounded_percent(part: Column | str, whole: Column | str, scale: int = 2) -> Column:
    """round(100 * part / whole, scale); NULL when ``whole`` is 0."""
    return rounded_ratio(part, whole, scale=scale, factor=100)


def rounded_mean(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """round(total / count, scale) for an integer sum; NULL when count is 0."""
    return rounded_ratio(total, count, scale=scale, factor=1)


def count_when(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as not true)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
