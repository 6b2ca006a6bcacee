"""Rounding and rate helpers.

The star-schema KPI pack was written in SQL and rounds half away from zero; the
pandas-style reports round half to even. Both are computed on doubles after
scaling, so that a value such as 6.25 becomes 6.3 in the first and 6.2 in the
second. Rates also keep the operand order of their origin: ``pct`` multiplies
by 100 before dividing (SQL form), ``mean_pct`` takes the mean first and then
scales (pandas form). The two orders can round differently at a tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _scale(n: int) -> float:
    return float(10**n)


def round_half_up(x: Column, n: int) -> Column:
    """Round a number to ``n`` decimals, ties away from zero, as a double."""
    s = _scale(n)
    return F.round(x.cast("double") * F.lit(s), 0) / F.lit(s)


def round_half_even(x: Column, n: int) -> Column:
    """Round a number to ``n`` decimals, ties to even, as a double."""
    s = _scale(n)
    return F.rint(x.cast("double") * F.lit(s)) / F.lit(s)


def safe_div(a: Column, b: Column) -> Column:
    """Divide as doubles; NULL when the divisor is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def pct(a: Column, b: Column) -> Column:
    """100 x a / b with the multiplication first; NULL when b is 0 or NULL."""
    return F.try_divide(F.lit(100.0) * a.cast("double"), b.cast("double"))


def mean_pct(c: Column) -> Column:
    """Mean of a 0/1 column (nulls skipped) times 100."""
    return F.avg(c.cast("double")) * F.lit(100.0)


def flag_sum(c: Column) -> Column:
    """Number of rows where a 0/1 flag is set; nulls add 0 and no rows give 0."""
    return F.coalesce(F.sum(c.cast("long")), F.lit(0).cast("long"))


def exact_sum(c: Column, scale: int = 6) -> Column:
    """Sum of a double column as an exact decimal, returned as a double.

    A floating-point sum depends on the order in which partitions are added,
    so the same total could come out differently from run to run. Each value
    is taken at ``scale`` decimals (amounts are cents, so nothing is lost),
    summed exactly, and converted once; NULL when there is no value.
    """
    return exact_parts(c, scale).cast("double")


def exact_parts(c: Column, scale: int = 6) -> Column:
    """The same sum still as a decimal, to be added up further without loss."""
    return F.sum(c.cast(f"decimal(38,{scale})"))
