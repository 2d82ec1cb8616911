"""Exact ratios, rounding and blank-aware arithmetic.

Money stays decimal until the final division. Rounded outputs are computed
from exact integers (half away from zero), never by rounding a double, so
``1.005`` rounds the same way on every engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _as_unscaled(col: Column, scale: int, factor: int = 1) -> Column:
    """``col * factor * 10**scale`` as an integral decimal (exact for values
    with at most ``scale`` decimals)."""
    return (col * F.lit(factor * 10**scale)).cast(_INT)


def round_ratio(
    num: Column,
    den: Column,
    digits: int,
    factor: int = 1,
    scale: int = 2,
    as_decimal: bool = False,
) -> Column:
    """``factor * num / den`` rounded half away from zero to ``digits`` places.

    ``num`` and ``den`` are exact numbers with at most ``scale`` decimals.
    The quotient is formed on integers: ``q = (2|n| + |d|) div 2|d|``, so no
    intermediate rounding happens. NULL when ``den`` is NULL or zero. Returns a
    double, or ``decimal(38, digits)`` when ``as_decimal``.
    """
    n = _as_unscaled(num, scale, factor * 10**digits)
    d = _as_unscaled(den, scale)
    a = F.abs(n) * F.lit(2) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = ((a - F.pmod(a, b)) / b).cast(_INT)
    signed = q * F.signum(n).cast("int") * F.signum(d).cast("int")
    if as_decimal:
        value = (signed.cast(_INT) / F.lit(10**digits)).cast(f"decimal(38,{digits})")
    else:
        value = signed.cast("double") / F.lit(float(10**digits))
    return F.when(d.isNotNull() & (d != 0), value)


def truncated_quotient(num: Column, den: Column) -> Column:
    """Integer ``num / den`` truncated toward zero, as bigint; NULL on a NULL
    or zero divisor."""
    n = num.cast(_INT)
    d = den.cast(_INT)
    a = F.abs(n)
    b = F.abs(d)
    q = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(d.isNotNull() & (d != 0), q * F.signum(n).cast("long") * F.signum(d).cast("long"))


def ratio(num: Column, den: Column) -> Column:
    """Unrounded fraction as a double, dividing the exact operands once.
    NULL on a NULL or zero divisor."""
    return F.when(den.isNotNull() & (den != 0), num.cast("double") / den.cast("double"))


def mean(total: Column, count: Column) -> Column:
    """Exact mean from an exact sum and a count, as a double."""
    return ratio(total, count)


def blank_add(a: Column, b: Column) -> Column:
    """``a + b`` where a NULL side counts as zero unless both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def blank_sub(a: Column, b: Column) -> Column:
    """``a - b`` where a NULL side counts as zero unless both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )


def growth(current: Column, prior: Column) -> Column:
    """``(current - prior) / prior`` as a double; a NULL current counts as 0
    when prior exists; NULL when prior is NULL or zero."""
    diff = F.coalesce(current, F.lit(0)) - prior
    return ratio(diff, prior)


def null_if_zero(count: Column) -> Column:
    """A count of no rows is NULL, not 0 (measure semantics)."""
    return F.when(count != 0, count)
