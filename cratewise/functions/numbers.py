"""Exact arithmetic for monetary amounts and rates."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    greatest,
    least,
    lit,
    try_divide,
    try_mod,
    when,
)


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero, without converting to double."""
    return call_function("div", dividend, lit(divisor))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [low, high]."""
    return greatest(least(value, lit(high)), lit(low))


def total(amount: Column | str, scale: int = 2) -> Column:
    """Return the exact sum of a decimal column as `decimal(38, scale)`, or 0 for empty input."""
    return coalesce(F.sum(amount), lit(0)).cast(f"decimal(38,{scale})")


def subtract_decimals(left: Column, right: Column, scale: int) -> Column:
    """Return `left - right`, casting both totals to precision 37 first so that Spark does not reduce the scale."""
    return left.cast(f"decimal(37,{scale})") - right.cast(f"decimal(37,{scale})")


def ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide counts or monetary amounts, rounding half away from zero; null if the denominator is 0.

    Decimal division already rounds to six places, and double rounding can be off by one in the last digit.
    The quotient is therefore truncated exactly to `scale + 1` places and rounded once.
    """
    multiplier = 10 ** (scale + 1)
    scaled = numerator.cast("decimal(32,2)") * multiplier
    divisor = denominator.cast("decimal(32,2)")
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor)
    return F.round(truncated / multiplier, scale)


def percent(part: Column, whole: Column) -> Column:
    """Return 100 * part / whole to one decimal place, for amounts whose ratio is unbounded."""
    return (ratio(part, whole, 3).cast("decimal(32,3)") * 100).cast("decimal(30,1)")


def percent_of_total(part: Column, whole: Column) -> Column:
    """Return `percent` for a subset of a total count, so the result is between 0.0 and 100.0."""
    return percent(part, whole).cast("decimal(4,1)")


def lookup_rate(key: Column, rates: Mapping[str, Decimal], default: Decimal) -> Column:
    """Look up a rate by exact key match in a small mapping that is inlined in the query plan."""
    return coalesce(
        *(when(key == name, lit(rate)) for name, rate in rates.items()), lit(default)
    )
