"""Null-safe scalar helpers shared by all operators.

Spark runs with ANSI semantics, so ``x / 0`` raises; NaN compares greater than
any number and ``sqrt(-1)`` is NaN.  The engine keeps NULL as its only missing
value: NaN and infinities are turned into NULL where values enter or leave.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """NULL for NaN and +/-inf, the value otherwise."""
    c = col(c)
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def div(a, b) -> Column:
    """a / b, NULL when b is 0 or NULL, NaN and inf mapped to NULL."""
    return finite(F.try_divide(col(a), col(b)))


def safe_log(c) -> Column:
    """ln(x) for x > 0, else NULL."""
    c = col(c)
    return F.when(c > 0, F.log(c))


def pct_change(cur, prev) -> Column:
    """100 * (cur / prev - 1), NULL when prev is 0 or either side is NULL."""
    return F.lit(100.0) * (div(cur, prev) - F.lit(1.0))


def ratio_change(cur, prev) -> Column:
    """cur / prev - 1, NULL when undefined."""
    return div(cur, prev) - F.lit(1.0)


def any_null(cols) -> Column:
    """True when any of the columns is NULL."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | col(c).isNull()
    return cond
