"""Exact rounding of ratios.

Every published average and percentage is a ratio of two integers. Floating-point division can
round values near a midpoint in the wrong direction, so rounding uses integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullifzero, try_divide, try_mod


def exact_sum(column: Column) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow on extreme values."""
    return F.sum(column.cast("decimal(20,0)"))


def rounded_quotient(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the result is undefined."""
    scale = 10 ** (decimals + 1)
    scaled = numerator.cast("decimal(32,0)") * scale
    with_guard_digit = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return F.round(with_guard_digit, -1).cast("double") / scale


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total`` to one decimal, or null if ``total`` is 0."""
    return integer_divide(count * 2000 + total, nullifzero(total) * 2) / 10


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which unlike ``/`` is exact for all 64-bit values."""
    return call_function("div", dividend, lit(divisor))
