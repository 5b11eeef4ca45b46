"""Fixed-point price arithmetic that rounds exact values half away from zero.

Stored prices have four decimal places, so they are integer numbers of *ticks* (ten-thousandths). Sums and
quotients of ticks are exact in 64-bit integers, which Spark evaluates much faster than high-precision decimals.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    rint,
    shiftright,
    signum,
    when,
)

from closebell.schemas import PRICE

TICKS_PER_UNIT = 10**PRICE.scale

# Decimal places computed per long-division step. A remainder in ticks scaled by this many places still fits in 64 bits.
_PLACES_PER_STEP = 6

# Floating-point error tolerated in a mean or standard deviation, in units of the last retained decimal place.
_ABSOLUTE_TOLERANCE = 1e-9
_RELATIVE_TOLERANCE = 1e-15


def to_ticks(price: Column | str) -> Column:
    """Convert a stored price to integer ticks. Its twelve digits fit in a double without loss of precision."""
    price = col(price) if isinstance(price, str) else price
    return rint(price.cast("double") * TICKS_PER_UNIT).cast("long")


def from_ticks(ticks: Column) -> Column:
    """Convert integer ticks to the stored price type."""
    return (ticks * lit(Decimal(1) / TICKS_PER_UNIT)).cast(PRICE)


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide two integers and round to the nearest integer; null if the divisor is zero."""
    half_divisor = shiftright(F.abs(divisor), 1)
    adjusted_dividend = dividend + when(dividend < 0, -half_divisor).otherwise(
        half_divisor
    )
    return when(divisor != 0, call_function("div", adjusted_dividend, divisor))


def long_division(
    dividend: Column, divisor_ticks: Column, num_terms: int
) -> list[Column]:
    """Return a quotient as terms: the integer part, then six decimal places per term. The divisor must be nonzero."""
    terms = []
    for _ in range(num_terms):
        terms.append(call_function("div", dividend, divisor_ticks))
        dividend = dividend % divisor_ticks * 10**_PLACES_PER_STEP
    return terms


def terms_to_decimal(
    integer_part: Column, fractional_terms: Sequence[Column]
) -> Column:
    """Combine up to four :func:`long_division` terms, or their sums, into a decimal. Null fractions count as zero."""

    def scale_term(term: Column, step: int) -> Column:
        unit = Decimal(10) ** (-_PLACES_PER_STEP * step)
        return (coalesce(term, lit(0)).cast("decimal(19,0)") * unit).cast(
            "decimal(32,18)"
        )

    first, *rest = (
        scale_term(term, step) for step, term in enumerate(fractional_terms, 1)
    )
    return integer_part + sum(rest, first)


def percent_change(old_ticks: Column, new_ticks: Column) -> Column:
    """Return the percent change between two prices, to two decimal places; null if the old price is zero."""
    return rounded_quotient((new_ticks - old_ticks) * 10_000, old_ticks) / 100


def mean_price(total_ticks: Column, count: Column, places: int) -> Column:
    """Return the mean of ``count`` prices that sum to ``total_ticks``, to ``places`` decimal places (at most four)."""
    return (
        rounded_quotient(total_ticks, count * (TICKS_PER_UNIT // 10**places))
        / 10**places
    )


def round_with_tolerance(value: Column, places: int = 2) -> Column:
    """Round a double half away from zero, treating a value within floating-point error of a tie as a tie."""
    scaled = value * 10**places
    adjusted = scaled * (1 + _RELATIVE_TOLERANCE) + signum(scaled) * _ABSOLUTE_TOLERANCE
    # Small negative values round to -0.0; adding zero normalizes that to 0.0.
    return rint(adjusted) / 10**places + 0.0


def to_stored_price(column_name: str) -> Column:
    """Round a feed price to the stored price type. Overflow raises an error regardless of ANSI mode."""
    price = col(column_name)
    rounded = price.try_cast(PRICE)
    overflow_error = raise_error(
        format_string(f"{column_name} price %s overflows {PRICE.simpleString()}", price)
    )
    return when(price.isNotNull(), coalesce(rounded, overflow_error))
