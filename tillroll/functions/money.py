"""Monetary amounts as whole pence, stored as ``decimal(38,0)``.

Unlike floating-point sums, integer sums are exact and independent of how rows are partitioned.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PENCE_TYPE = "decimal(38,0)"

_PRICE_SCALE_FACTOR = 10_000
_BILLION = 10**9


def line_pence(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times price (at four decimal places) in pence, rounded half away from zero.

    Returns null if either input is null, NaN or infinite. An amount of 10^34 pounds or more is too
    large to sum exactly, and raises an error that includes the quantity and price.
    """
    decimal_pence = (_decimal_amount(quantity, unit_price) * 100).cast(PENCE_TYPE)
    message = F.format_string(
        "The amount of %s units at %s is too large to add up", quantity, unit_price
    )
    is_finite = quantity.isNotNull() & (F.abs(unit_price) < float("inf"))
    on_overflow = F.when(
        is_finite, F.when(quantity == 0, 0).otherwise(F.raise_error(message))
    )
    fast_path = _int64_pence(quantity, unit_price).cast(PENCE_TYPE)
    return F.when(_is_int64_safe(quantity, unit_price), fast_path).otherwise(
        F.coalesce(decimal_pence, on_overflow)
    )


def line_pounds(quantity: Column, unit_price: Column) -> Column:
    """Return the ``line_pence`` amount in pounds as the nearest double, without the size limit."""
    double_amount = F.when(F.abs(unit_price) < float("inf"), quantity * unit_price)
    fallback = F.coalesce(
        _decimal_amount(quantity, unit_price).cast("double"), double_amount
    )
    fast_path = _int64_pence(quantity, unit_price) / 100
    return F.when(_is_int64_safe(quantity, unit_price), fast_path).otherwise(fallback)


def pence_to_pounds(pence: Column) -> Column:
    """Convert pence to pounds, treating null (such as an empty sum) as 0."""
    return (F.coalesce(pence, F.lit(0)) * Decimal("0.01")).cast("double")


def to_digit_groups(pence: Column) -> list[Column]:
    """Split a 36-digit line amount into four nine-digit integers, least significant first.

    Their sums are exact for up to nine billion lines, and much cheaper to shuffle than a decimal sum.
    """
    groups, remaining = [], pence
    for fast_path in (pence, 0, 0, 0):
        groups.append(
            F.when(F.abs(pence) < _BILLION, fast_path)
            .otherwise(remaining % _BILLION)
            .cast("bigint")
        )
        remaining = integer_divide(remaining, _BILLION)
    return groups


def from_digit_groups(sums: Sequence[Column]) -> Column:
    """Recombine the sums of ``to_digit_groups`` columns into an amount in pence."""
    pence = sums[-1].cast(PENCE_TYPE)
    for group_sum in reversed(sums[:-1]):
        pence = pence * _BILLION + group_sum
    return F.when(F.greatest(*map(F.abs, sums[1:])) == 0, sums[0]).otherwise(pence)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts at full double precision; return null if undefined."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def two_place_ratio(hundredths: Column, divisor: Column) -> Column:
    """Return ``hundredths / 100 / divisor``, exactly rounded half-up to two places; 0 if undefined."""
    rounded = integer_divide(hundredths * 2 + divisor, divisor * 2)
    return pence_to_pounds(F.when(divisor > 0, rounded))


def to_decimal_price(price: Column) -> Column:
    """Cast a price to the decimal value originally entered; return null if it does not fit exactly."""
    decimal_price = price.try_cast("decimal(32,20)")
    return F.when(decimal_price.cast("double") == price, decimal_price)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division on decimals, avoiding floating-point error and 64-bit overflow."""
    decimal_dividend = dividend.cast(PENCE_TYPE)
    return ((decimal_dividend - decimal_dividend % divisor) / divisor).cast(PENCE_TYPE)


def _is_int64_safe(quantity: Column, unit_price: Column) -> Column:
    """Check whether int64 arithmetic gives the same amount as the much slower decimal arithmetic."""
    return (F.abs(unit_price) < 1e9) & (F.abs(quantity * unit_price) < 1e13)


def _int64_pence(quantity: Column, unit_price: Column) -> Column:
    abs_quantity = F.abs(quantity.cast("bigint"))
    abs_price = F.abs(unit_price)
    # Compare with the midpoint instead of adding 0.5, so float error cannot round 1.00005 down.
    scaled_floor = F.floor(abs_price * _PRICE_SCALE_FACTOR)
    scaled_price = scaled_floor + (
        abs_price >= (scaled_floor + 0.5) / _PRICE_SCALE_FACTOR
    ).cast("bigint")
    pence = F.call_function("div", abs_quantity * scaled_price + 50, F.lit(100))
    return pence * F.when((quantity < 0) == (unit_price < 0), 1).otherwise(-1)


def _decimal_amount(quantity: Column, unit_price: Column) -> Column:
    return F.round(F.try_multiply(quantity, unit_price.try_cast("decimal(38,4)")), 2)
