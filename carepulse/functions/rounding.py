"""Exact rounding helpers.

Report ratios round halves away from zero. Rounding a double such as 4.145
gives different answers in different engines, so ratios of whole numbers are
rounded in integer arithmetic: ``sign(q) * ((2|q| + d) div 2d)`` with
``q = factor * num * 10^scale``. Scores and dashboard deltas round halves to
even the way NumPy does: scale, ``rint``, unscale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _idiv(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def scaled_ratio(num: Column, den: Column, scale: int = 1, factor: int = 1) -> Column:
    """``round(factor * num / den, scale) * 10^scale`` as a long.

    ``num`` and ``den`` must be whole numbers (longs or integral decimals).
    Halves round away from zero; the result is NULL when ``den`` is 0 or NULL.
    """
    q = num.cast("long") * F.lit(factor * 10**scale).cast("long")
    d = den.cast("long")
    mag = _idiv(F.abs(q) * 2 + d, d * 2)
    return F.when(d > 0, F.when(q < 0, -mag).otherwise(mag))


def round_ratio(num: Column, den: Column, scale: int = 1, factor: int = 1) -> Column:
    """``round(factor * num / den, scale)`` as a double, halves away from zero."""
    return (scaled_ratio(num, den, scale, factor) / F.lit(10**scale)).cast("double")


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` to one decimal, halves away from zero; NULL on a 0 denominator."""
    return round_ratio(num, den, 1, 100)


def round_half_even(x: Column, scale: int = 0) -> Column:
    """Round a double to ``scale`` decimals with halves to even (NumPy's rule)."""
    factor = float(10**scale)
    return F.rint(x.cast("double") * F.lit(factor)) / F.lit(factor) + F.lit(0.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
