"""Exact arithmetic that behaves the same with ANSI mode enabled or disabled."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roster_analytics.functions.text import strip_whitespace


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return F.try_divide(numerator, denominator)


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers and round down, without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_divide(dividend: Column, divisor: int) -> Column:
    """Divide non-negative integers and round up, without casting to double."""
    return floor_divide(dividend, divisor) + (dividend % divisor > 0).cast("long")


def count_distinct_remainders(number: Column, modulus: int) -> Column:
    """Count the distinct values of `number % modulus`, for `number >= 0` and `modulus <= 64`.

    Uses one bit per remainder, so unlike `count_distinct` it combines values before the shuffle.
    """
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (number % modulus).cast("int")
    )
    return F.zeroifnull(F.bit_count(F.bit_or(bit)))


def parse_rounded_int(text: Column) -> Column:
    """Parse a plain decimal as an int, rounding half to even; null if invalid or over 32 bits."""
    stripped = strip_whitespace(text)
    # Rounding depends only on the first decimal digit and on whether any later digit is nonzero.
    two_decimals = F.regexp_replace(stripped, r"(\.[0-9])0*+([1-9]?)[0-9]*", "$1$2")
    rounded = F.bround(two_decimals.try_cast("decimal(12, 2)")).try_cast("int")
    return F.when(stripped.rlike(r"\A[+-]?[0-9]++(\.[0-9]++)?\z"), rounded)
