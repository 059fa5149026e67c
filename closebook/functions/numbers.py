"""Exact fixed-point price arithmetic and validation of floating-point input."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, when
from pyspark.sql.types import DecimalType

from closebook.schemas import PRICE

TICKS_PER_UNIT = 10**PRICE.scale


def to_ticks(price: Column) -> Column:
    """Convert a stored price to integer ticks of 0.0001. Summing ticks is exact and far cheaper than decimals."""
    return rint(price.cast("double") * TICKS_PER_UNIT).cast("long")


def from_ticks(ticks: Column) -> Column:
    """Convert integer ticks back to the stored decimal price."""
    return (ticks.cast("decimal(12,0)") * lit(1 / Decimal(TICKS_PER_UNIT))).cast(PRICE)


def divide_truncated(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding half away from zero. The divisor must be positive."""
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return divide_truncated(2 * dividend + rounding_offset, 2 * divisor)


def is_finite(value: Column) -> Column:
    """Return whether a value is neither NaN nor infinite. Relies on Spark ordering NaN above every number."""
    return F.abs(value) < float("inf")


def fits_decimal(value: Column, decimal_type: DecimalType) -> Column:
    """Return whether a double fits `decimal_type` after rounding, without an expensive cast. False for NaN."""
    overflow_limit = (
        Decimal(10) ** (decimal_type.precision - decimal_type.scale)
        - Decimal(10) ** -decimal_type.scale / 2
    )
    return F.abs(value) < float(overflow_limit)
