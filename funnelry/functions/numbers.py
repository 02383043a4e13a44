"""Exact rates and money arithmetic.

Rates and averages are rounded half away from zero to two places. Doing that
with floating point (or with Spark's decimal division, which already rounds to
six places) can be off by a cent on ties, so the quotient is taken in integers:
``round(n / d)`` is ``sign(n) * floor((2|n| + d) / (2d))`` for ``d > 0``, and
``t - t % u`` is an exact multiple of ``u``, so the final division is exact.

Money is carried as ``decimal(18,2)`` per row and summed as integer pence, so
totals never pick up float noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def _half_away_quotient(num: Column, den: Column) -> Column:
    """Integer ``num / den`` rounded half away from zero, for ``den > 0``."""
    num = num.cast("long")
    den = den.cast("long")
    t = F.abs(num) * 2 + den
    u = den * 2
    q = ((t - t % u) / u).cast("long")
    return F.when(num < 0, -q).otherwise(q)


def pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded half-up to 2 places; NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, _half_away_quotient(num.cast("long") * 10000, den) / 100.0)


def pct_or_zero(num: Column, den: Column) -> Column:
    """As :func:`pct`, but 0.0 instead of NULL for a zero denominator."""
    return F.coalesce(pct(num, den), F.lit(0.0))


def to_money(col: Column) -> Column:
    """A double amount -> ``decimal(18,2)``, half away from zero on its shortest text.

    An amount that doesn't fit becomes NULL, so that one absurd row stops no job.
    """
    return col.try_cast(MONEY_TYPE)


def to_pence(col: Column) -> Column:
    """A money amount (double with two places, or decimal) -> integer pence."""
    return (col.cast("decimal(20,2)") * 100).cast("long")


def pence_to_pounds(col: Column) -> Column:
    """Integer pence -> double pounds (the double nearest to the exact amount)."""
    return col / 100.0


def sum_money(col: Column) -> Column:
    """Exact sum of money amounts as double pounds; NULL when all are NULL."""
    return pence_to_pounds(F.sum(to_pence(col)))


def mean_money(col: Column) -> Column:
    """Mean of the non-NULL amounts, rounded half away from zero to pence."""
    return F.when(
        F.count(col) > 0,
        _half_away_quotient(F.sum(to_pence(col)), F.count(col)) / 100.0,
    )


def money_ratio(total: Column, count: Column) -> Column:
    """A money total over a count, rounded half away from zero; NULL when count is 0."""
    return F.when(count != 0, _half_away_quotient(to_pence(total), count) / 100.0)
