"""Percentage changes, investment growth and compound interest."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.rounding import exact_mean, fast_round

DAYS_PER_YEAR = 365.25

# Ratios have six decimal places, so percentages have four.
PERCENT_PLACES = 4


def percent_change(start: str, end: str, base: str) -> Column:
    """Return ``end - start`` as a percentage of ``base``, or null if the base is zero.

    The arguments are SQL expressions for prices that are already rounded to cents.
    """
    change_in_cents = f"rint((double({end}) - double({start})) * 100)"
    base_in_cents = f"rint(double({base}) * 100)"
    return fast_round(
        f"try_divide({change_in_cents} * 100, {base_in_cents})", PERCENT_PLACES
    )


def mean_percent(percent: str) -> Column:
    """Aggregate a percentage column to its mean as ``decimal(38,10)``."""
    return exact_mean(percent, PERCENT_PLACES, result_places=10)


def present_value(investment: Column, percent_growth: Column) -> Column:
    """Return the value of a decimal ``investment`` after ``percent_growth``, rounded to cents."""
    factor = 1 + percent_growth.try_cast("decimal(32,2)") * Decimal("0.01")
    return F.round(F.try_multiply(investment, factor), 2)


def compounded(principal: Column, rate: Column, years: Column) -> Column:
    """Compound ``principal`` for ``years`` at a fixed annual ``rate``, rounding half-even to cents.

    Return null for a negative term, a non-finite rate, a rate of -100% or less, or an overflow.
    """
    infinity = float("inf")
    amount = principal.cast("double") * F.pow(1 + rate, years)
    is_defined = (
        (years >= 0) & (rate > -1) & (rate < infinity) & (F.abs(amount) < infinity)
    )
    return F.when(is_defined, F.bround(amount, 2))


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of years between two dates, using the average year length."""
    return F.datediff(end, start) / DAYS_PER_YEAR
