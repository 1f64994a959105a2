"""Numeric expressions with the semantics of IEEE doubles.

Spark's ANSI mode raises on division by zero; the ratios in this package need
the floating-point answers instead, so ``ieee_div`` states them explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ieee_div(a: Column | str, b: Column | str) -> Column:
    """a / b as doubles: x/0 is +-infinity, 0/0 is null, null in null out."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return (F.when(b == 0, F.when(a > 0, F.lit(INF)).when(a < 0, F.lit(-INF)))
            .otherwise(F.try_divide(a, b)))


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, as scaled ``rint``."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def log_return(price: Column | str, next_price: Column | str) -> Column:
    """ln(next_price) - ln(price); null unless both are positive."""
    p, n = _col(price), _col(next_price)
    return F.when((p > 0) & (n > 0), F.log(n) - F.log(p))


def is_finite(c: Column | str) -> Column:
    """True for a non-null value that is neither infinite nor NaN."""
    col = _col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(INF))


def replace_infinite(c: Column | str, value: float = 0.0) -> Column:
    """Replace +-infinity with ``value``; other values pass through."""
    col = _col(c)
    return F.when(F.abs(col) == F.lit(INF), F.lit(value)).otherwise(col)
