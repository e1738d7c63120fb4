"""Money and ratio expressions.

Amounts are exact decimal(18,2); sums widen to decimal(38,2).  Ratios are
doubles and are null (not an error, not infinity) when the divisor is zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martlet.sources.schemas import MONEY


def cents_half_even(amount: Column) -> Column:
    """Round an exact amount to cents, ties to even (banker's rounding)."""
    return F.bround(amount, 2).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; null when the divisor is 0 or null."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def percent(numerator: Column, denominator: Column) -> Column:
    """100 x numerator / denominator as a double; null on a zero divisor."""
    return ratio(numerator, denominator) * F.lit(100.0)


def sum_money(amount: Column) -> Column:
    """Exact sum of decimal(18,2) amounts as decimal(38,2)."""
    return F.sum(amount).cast("decimal(38,2)")


def mean_of_money(amount: Column, window=None) -> Column:
    """Mean of exact amounts as a double, independent of summation order.

    The decimal sum is exact, so dividing it (as a double) by the count gives
    the same value whatever the partitioning, unlike an average of doubles.
    """
    total = F.sum(amount) if window is None else F.sum(amount).over(window)
    count = F.count(amount) if window is None else F.count(amount).over(window)
    return ratio(total, count)
