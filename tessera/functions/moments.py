"""Sample standard deviation of whole numbers, exact whenever it fits.

For integer columns the sums n, Σx and Σx² are exact in DECIMAL(38,0), so
(n·Σx² − (Σx)²) / (n·(n − 1)) needs one rounding (to double) before the square root:
the result does not depend on the order in which partial sums are combined. When any
intermediate would overflow 38 digits (very large values over very many rows) the
expression falls back to Spark's mergeable moment aggregate, which never overflows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def stddev_whole(c: Column) -> Column:
    """Sample standard deviation of an integer column (an aggregate); NULL for fewer
    than two values."""
    x = c.cast(_WHOLE)
    n = F.count(c).cast(_WHOLE)
    s = F.try_sum(x)
    ss = F.try_sum(x * x)
    num = F.try_subtract(F.try_multiply(n, ss), F.try_multiply(s, s))
    den = F.try_multiply(n, n - F.lit(1).cast(_WHOLE))
    exact = F.sqrt(num.cast("double") / den.cast("double"))
    return F.when(F.count(c) > 1, F.coalesce(exact, F.stddev_samp(c)))
