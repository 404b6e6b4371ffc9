"""Exact decimal arithmetic used by the statistics and reports.

Rates are ``decimal(18,4)``.  Means, fences and spreads are computed in decimal
so that comparisons against a fence and truncation to six places are exact;
doubles appear only in outputs that are declared as doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_quotient(total, count, scale: int = 6) -> Column:
    """``total / count`` truncated toward zero to ``scale`` places, as a decimal.

    Works on the unscaled value: ``q = (t - t % n) / n`` with ``t = total * 10^scale``
    divides exactly, so no intermediate rounding can leak into the kept digits.
    Null when ``count`` is zero or null.
    """
    factor = F.lit(10**scale).cast("decimal(20,0)")
    t = _col(total) * factor
    n = _col(count).cast("decimal(20,0)")
    n = F.when(n != 0, n)
    whole = (t - t % n) / n
    return (whole / factor).cast(f"decimal(38,{scale})")


def truncated_mean(c, scale: int = 6) -> Column:
    """Aggregate: mean of ``c`` truncated toward zero to ``scale`` places."""
    return truncated_quotient(F.sum(c), F.count(c), scale)


def percent_text(x) -> Column:
    """``x`` times 100, rounded half away from zero to two places, then ``%``.

    The value is turned into a decimal before scaling, so ``0.00125`` gives
    ``0.13%``; a value that rounds to zero prints ``0.00%`` and null stays null.
    """
    scaled = _col(x).cast("decimal(38,18)") * F.lit(100)
    rounded = F.round(scaled, 2).cast("decimal(38,2)")
    return F.concat(rounded.cast("string"), F.lit("%"))


def row_spread(cols) -> Column:
    """Sum over ``cols`` of ``floor(|x - m|)`` where ``m`` is the row mean of ``cols``.

    With ``S`` the row sum and ``k`` columns, ``|x - m| = |k*x - S| / k``.  The
    numerator is an exact decimal, and the quotient of a 4-place decimal by a
    small integer is never within rounding distance of the next integer, so the
    floor is exact.  Returns a bigint; null if any input is null.
    """
    cols = [_col(c) for c in cols]
    k = len(cols)
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    parts = [F.floor(F.abs(c * F.lit(k) - total) / F.lit(k)) for c in cols]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out.cast("bigint")


def interpolated_quantile(sorted_values, p: Decimal | float | str) -> Column:
    """Continuous quantile of a sorted array, exact in decimal.

    The value at 1-based position ``1 + p*(n-1)``, interpolated linearly between
    its two neighbours.  ``sorted_values`` must be an ascending array without
    nulls; an empty array gives null.
    """
    arr = _col(sorted_values)
    p = Decimal(str(p))
    n = F.size(arr)
    # Narrow decimal types keep every digit: Spark would round a product
    # whose nominal precision exceeds 38 digits.
    pos = (n - 1).cast("decimal(10,0)") * F.lit(p)  # 0-based exact position
    lo = F.floor(pos)
    frac = pos - lo
    lo_idx = (lo + 1).cast("int")
    hi_idx = F.least(lo_idx + 1, n)
    v_lo = F.element_at(arr, lo_idx).cast("decimal(20,4)")
    v_hi = F.element_at(arr, hi_idx).cast("decimal(20,4)")
    value = v_lo + frac * (v_hi - v_lo)
    return F.when(n > 0, value)


def discrete_quantile(sorted_values, p: Decimal | float | str) -> Column:
    """Smallest value ``v`` of a sorted array with at least ``p`` of the values <= v."""
    arr = _col(sorted_values)
    p = Decimal(str(p))
    n = F.size(arr)
    rank = F.greatest(F.ceil(n.cast("decimal(20,0)") * F.lit(p)), F.lit(1)).cast("int")
    return F.when(n > 0, F.element_at(arr, rank))
