"""Exact percentages and the text labels the funnel reports print.

Rates are computed in integers and rounded half away from zero, so 23 of 160
gives 14.38 where floating point would give 14.37.  Labels skip a missing
number the way SQL ``CONCAT`` skips nulls: a rate that cannot be computed
prints as the bare suffix.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = T.DecimalType(38, 0)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _exact_quotient(x: Column, y: Column) -> Column:
    """floor(x / y) for non-negative integers x and positive integers y, exactly."""
    xd = x.cast(WHOLE)
    yd = y.cast(WHOLE)
    return ((xd - F.pmod(xd, yd)) / yd).cast(WHOLE)


def exact_rate(num, den, places: int = 2, scale: int = 100, on_zero=0,
               cap: int | None = None) -> Column:
    """``scale * num / den`` rounded half away from zero to ``places`` decimals.

    Returns ``decimal(38, places)``.  A zero denominator gives ``on_zero``
    (``None`` for null); a null operand gives null.  ``cap`` bounds the result
    from above before rounding, which equals capping after rounding for any
    integer cap.
    """
    n = _as_col(num).cast(WHOLE)
    d = _as_col(den).cast(WHOLE)
    factor = 10 ** places
    a = F.abs(n) * F.lit(2 * scale * factor)
    q = _exact_quotient(a + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    out_type = T.DecimalType(38, places)
    value = (signed * F.lit(Decimal(1).scaleb(-places))).cast(out_type)
    if cap is not None:
        value = F.least(value, F.lit(Decimal(cap)).cast(out_type))
    zero = F.lit(None).cast(out_type) if on_zero is None else F.lit(Decimal(on_zero)).cast(out_type)
    return F.when(d == 0, zero).otherwise(value)


def suffix_label(value: Column, suffix: str) -> Column:
    """Decimal printed with its scale's digits followed by ``suffix``; null prints as the suffix."""
    return F.concat_ws("", value.cast("string"), F.lit(suffix))


def prefix_label(prefix: str, value: Column) -> Column:
    """``prefix`` followed by the decimal's text; null prints as the bare prefix."""
    return F.concat_ws("", F.lit(prefix), value.cast("string"))


def exact_money(amount) -> Column:
    """A dollar amount as ``decimal(38, 6)``, so sums do not depend on row order."""
    return _as_col(amount).cast(T.DecimalType(38, 6))


def cents(total: Column) -> Column:
    """A decimal total rounded half away from zero to cents."""
    return F.round(total, 2).cast(T.DecimalType(38, 2))
