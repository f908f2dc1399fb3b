"""Exact monetary arithmetic. Sums never use floating point, and ties round away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import column

AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents.

    High-cardinality aggregations sum cents: a 64-bit sum is over twice as fast as a 20-digit decimal sum
    and shuffles less data. It supports totals of up to 9.2e16.
    """
    return (column(amount) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert cents to a decimal total, preserving nulls."""
    return (column(cents).cast("decimal(19,0)") * F.lit(Decimal("0.01"))).cast(
        TOTAL_TYPE
    )


def total_or_zero(cents: Column | str) -> Column:
    """Convert cents to a decimal total, treating null as 0."""
    return from_cents(F.zeroifnull(cents))


def to_scaled_integer(value: Column | str, scale_factor: int = 1) -> Column:
    """Scale a float by ``scale_factor`` and round to the nearest integer, based on its decimal representation.

    The double 2.675 is slightly below 2.675, but is treated as a tie and rounds to 268 hundredths. Comparing
    with the double nearest the midpoint resolves this exactly, and is much faster than casting through a string.
    Returns null if the value is not finite or would need more than 13 digits.
    """
    value = column(value).cast("double")
    magnitude = F.abs(value)
    scaled_floor = F.floor(magnitude * scale_factor)
    rounded = scaled_floor + (
        magnitude >= (2 * scaled_floor + 1) / (2 * scale_factor)
    ).cast("bigint")
    return F.when(
        magnitude < 1e13 / scale_factor, rounded * F.signum(value).cast("bigint")
    )


def to_amount(value: Column | str) -> Column:
    """Round a float to the nearest cent. Returns null if it is not finite or overflows ``AMOUNT_TYPE``."""
    return (
        to_scaled_integer(value, 100).try_cast("decimal(10,0)") * F.lit(Decimal("0.01"))
    ).cast(AMOUNT_TYPE)


def exact_ratio(
    dividend: Column | str, divisor: Column | str, precision: int, scale: int
) -> Column:
    """Divide two counts or amounts, rounding only once. Returns null if the divisor is 0.

    ``avg`` divides small decimals as doubles, and decimal division already rounds, so either can round
    incorrectly near a tie. This truncates the quotient to ``scale + 1`` decimal places before the final rounding.
    """
    scale_factor = Decimal(10) ** (scale + 1)
    scaled_dividend = column(dividend).cast("decimal(24,2)") * F.lit(scale_factor)
    divisor = F.nullifzero(column(divisor).cast("decimal(21,2)"))
    truncated_quotient = ((scaled_dividend - scaled_dividend % divisor) / divisor).cast(
        "decimal(28,0)"
    )
    return (truncated_quotient * F.lit(1 / scale_factor)).cast(
        f"decimal({precision},{scale})"
    )


def format_currency(amount: Column | str) -> Column:
    """Format an amount as ``$1,234.50`` or ``$-1,234.50``, regardless of locale."""
    return F.concat(F.lit("$"), F.format_number(column(amount).cast(TOTAL_TYPE), 2))
