"""Fast, decimal-accurate rounding and arithmetic using doubles.

Prices are read as doubles and output as ``decimal(38, n)``. Wide decimals are slow to compute with,
sort and shuffle, so intermediate values are held as the double nearest to the exact decimal value.
Sums use whole cents or millionths, which doubles add without error. Results match decimal
arithmetic up to the 15 significant digits of the source prices.

Rounding is half-up, away from zero, on the decimal string representation: 2.675 becomes 2.68
although the nearest double lies just below the tie. Arguments named ``value`` are SQL expressions,
usually a column name.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative perturbations that exceed the error of scaling a double by a power of ten.
_ROUNDING_EPSILONS = (1e-14, -1e-14)


def finite(value: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs({value}) < double('inf'), {value}, null)")


def fast_round(value: str, places: int) -> Column:
    """Round a double to ``places``. Equivalent to Spark's ``round``, but many times faster."""
    return _round_with_fallback(value, places, by_printing=f"round({value}, {places})")


def to_cents(value: str) -> Column:
    """A double rounded to cents; null if it is not finite or too large for ``decimal(38,2)``."""
    return _round_with_fallback(
        value, 2, by_printing=f"double(try_cast({value} AS decimal(38,2)))"
    )


def decimal_cast_sql(value: str, places: int) -> str:
    """Build SQL that casts a double to ``decimal(38, places)`` like ``try_cast``, but faster."""
    is_unambiguous, units = _fast_round_sql(value, places)
    scale_factor = f"cast(1e-{places}BD AS decimal(17,{places}))"
    cast_sql = f"""if(
        {is_unambiguous},
        cast(floor({units}) AS decimal(20,0)) * {scale_factor},
        try_cast({value} AS decimal(38,{places})))"""
    # Repeat the expression so subexpression elimination compiles it into its own method. Inlined,
    # the casts of a wide table would exceed the JVM's 8,000-byte method limit for JIT compilation.
    return f"least({cast_sql}, {cast_sql})"


def to_scaled_units(value: str, places: int) -> Column:
    """Scale a number with at most ``places`` decimals by ``10**places`` to an integral double."""
    return F.expr(f"rint(double({value}) * 1e{places})")


def divide_half_up(dividend: Column, divisor: Column, places: int) -> Column:
    """Divide two decimals, rounding once to ``places``. Return null for a zero divisor.

    Spark implicitly rounds a quotient of wide decimals to six places. Double rounding would turn
    0.0499996 into 0.1, so integer division is used instead.
    """
    numerator = F.try_add(
        F.try_multiply(F.abs(dividend), F.lit(2 * 10**places)), F.abs(divisor)
    )
    denominator = F.try_multiply(F.abs(divisor), F.lit(2))
    units = F.try_divide(numerator - F.try_mod(numerator, denominator), denominator)
    sign = (F.signum(dividend) * F.signum(divisor)).cast("decimal(1,0)")
    return (units * sign).try_cast(f"decimal({37 - places},0)") * Decimal(1).scaleb(
        -places
    )


def exact_mean(value: str, places: int, result_places: int) -> Column:
    """Aggregate numbers with ``places`` decimals to a decimal mean, independent of row order."""
    total = F.sum(to_scaled_units(value, places)).try_cast("decimal(38,0)")
    return divide_half_up(
        total, F.expr(f"count({value}) * {10**places}"), result_places
    )


def _round_with_fallback(value: str, places: int, by_printing: str) -> Column:
    is_unambiguous, units = _fast_round_sql(value, places)
    return F.expr(f"if({is_unambiguous}, {units} / 1e{places}, {by_printing})")


def _fast_round_sql(value: str, places: int) -> tuple[str, str]:
    """Build SQL for the fast-path condition and for the rounded value in scaled units.

    The fast path is safe if perturbing the value in either direction gives the same result. Ties,
    near-ties and very large numbers fall back to Spark, which rounds via string conversion.
    """
    upper, lower = (
        f"rint(({value}) * {10**places * (1 + eps)!r}d)" for eps in _ROUNDING_EPSILONS
    )
    return f"{upper} - {lower} = 0", upper
