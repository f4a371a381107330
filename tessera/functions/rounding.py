"""Exact rounding of fractions.

Means and shares are stated as exact fractions rounded to a number of decimals. A
floating-point quotient can land on the wrong side of a tie (231/56 = 4.125 exactly),
so these expressions round in whole-number arithmetic on DECIMAL(38,0) values and
convert only the final, already rounded value to a double. They are plain Column
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _whole(c: Column) -> Column:
    return c.cast(_WHOLE)


def _quotient(a: Column, b: Column) -> Column:
    """Truncating division of non-negative whole numbers, exact for any size."""
    return ((a - a % b) / b).cast(_WHOLE)


def _finish(num: Column, den: Column, q: Column, digits: int) -> Column:
    negative = (num < 0) != (den < 0)
    signed = F.when(negative, -q).otherwise(q)
    value = signed.cast("double") / F.lit(10**digits).cast("double")
    return F.when(den != 0, value)


def ratio_half_up(num: Column, den: Column, digits: int = 0) -> Column:
    """num / den rounded to `digits` decimals, exact ties away from zero.

    NULL when either side is NULL or the denominator is 0 (no error under ANSI mode).
    """
    n = F.abs(_whole(num)) * F.lit(10**digits).cast(_WHOLE)
    d = F.abs(_whole(den))
    safe_d = F.when(d == 0, F.lit(1).cast(_WHOLE)).otherwise(d)
    q = _quotient(n * 2 + safe_d, safe_d * 2)
    return _finish(num, den, q, digits)


def ratio_half_even(num: Column, den: Column, digits: int = 0) -> Column:
    """num / den rounded to `digits` decimals, exact ties to the even digit."""
    n = F.abs(_whole(num)) * F.lit(10**digits).cast(_WHOLE)
    d = F.abs(_whole(den))
    safe_d = F.when(d == 0, F.lit(1).cast(_WHOLE)).otherwise(d)
    q = _quotient(n, safe_d)
    r2 = (n - q * safe_d) * 2
    up = (r2 > safe_d) | ((r2 == safe_d) & (q % 2 == 1))
    q = F.when(up, q + 1).otherwise(q)
    return _finish(num, den, q, digits)


def ratio(num: Column, den: Column, digits: int = 0, mode: str = "half_up") -> Column:
    """Dispatch on the rounding mode: ``half_up`` (ties away from zero) or ``half_even``
    (ties to the even digit)."""
    if mode == "half_up":
        return ratio_half_up(num, den, digits)
    if mode == "half_even":
        return ratio_half_even(num, den, digits)
    raise ValueError(f"unknown rounding mode {mode!r}")


def hundredths(score: Column) -> Column:
    """A score in [0, 1] as whole hundredths (score * 100 rounded half up); NaN gives NULL."""
    as_double = score.cast("double")
    return F.when(~F.isnan(as_double), F.round(as_double * 100, 0).cast("long"))
