"""Exact money arithmetic on decimals.

Prices are decimal(10,2). Means and percents are computed from exact integer sums
of cents with half-up rounding, so batch marts, streaming state and reports agree to
the cent and no intermediate rounding can change a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
_WHOLE = "decimal(38,0)"


def to_money(col: Column) -> Column:
    """Cast to decimal(10,2), rounding the double's shortest decimal form half-up."""
    return col.cast(MONEY)


def _cents(amount: Column) -> Column:
    """An amount with at most two decimal places as an exact whole number of cents."""
    return (amount * 100).cast(_WHOLE)


def _half_up_quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up, for whole numerator >= 0 and denominator > 0.

    The quotient and remainder come from ``pmod`` and one exact division, and the
    quotient is raised by one when twice the remainder reaches the denominator.
    """
    num = numerator.cast(_WHOLE)
    den = denominator.cast(_WHOLE)
    rem = F.pmod(num, den)
    whole = ((num - rem) / den).cast(_WHOLE)
    return whole + F.when(rem * 2 >= den, F.lit(1)).otherwise(F.lit(0))


def mean_amount(total: Column, count: Column) -> Column:
    """Exact mean of 2-place amounts, rounded half-up to 6 places and then to 2.

    ``total`` is the exact decimal sum and ``count`` the number of summed values.
    Dividing decimal(38,2) by decimal(38,0) gives Spark's decimal(38,6) result,
    rounded half-up once from the exact quotient. Result decimal(11,2); null when
    count is 0.
    """
    mean6 = total.cast("decimal(38,2)") / count.cast(_WHOLE)
    return F.when(count > 0, F.round(mean6, 2).cast("decimal(11,2)"))


def ratio_amount(total: Column, count: Column, result_type: str = "decimal(31,2)") -> Column:
    """total / count rounded half-up to 2 places, e.g. revenue per order (total >= 0)."""
    cents = _half_up_quotient(_cents(total), count)
    return F.when(count > 0, (cents / 100).cast(result_type))


def percent_of(part: Column, whole: Column, result_type: str = "decimal(27,2)") -> Column:
    """100 * part / whole for 2-place amounts >= 0, rounded half-up to 2 places.

    Null when whole is null or not positive.
    """
    hundredths = _half_up_quotient(_cents(part) * 10000, _cents(whole))
    return F.when(whole > 0, (hundredths / 100).cast(result_type))


def count_percent(part: Column, whole: Column, result_type: str = "decimal(27,2)") -> Column:
    """100 * part / whole for counts, rounded half-up to 2 places; null when whole is 0."""
    hundredths = _half_up_quotient(part.cast(_WHOLE) * 10000, whole)
    return F.when(whole > 0, (hundredths / 100).cast(result_type))


def share_from_percent(pct: Column) -> Column:
    """A percent with 2 places as a fraction, decimal(31,6)."""
    return (pct / 100).cast("decimal(31,6)")
