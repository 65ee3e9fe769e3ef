"""Parsers for manually entered spreadsheet cells. Invalid values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    rpad,
    sort_array,
    substring_index,
    when,
)

from cratewise.calendars import MONTH_NAMES
from cratewise.schemas import MONEY

# The three date formats used by the accounting system.
ISO_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SLASH_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
LONG_DATE_PATTERN = r"\A[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"

DECIMAL_NUMBER_PATTERN = (
    r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_NUMBER_PARTS_PATTERN = r"\A *[+-]?([0-9]*)\.?([0-9]*)[eE]?([+-]?[0-9]*)"


def parse_date(cell: Column) -> Column:
    """Parse a valid date formatted as `2024-05-09`, `09/05/2024` (day first) or `May 9, 2024` (case-insensitive)."""
    year = right(cell, lit(4))
    long_date_month = array_position(
        lit([name.lower() for name in MONTH_NAMES]),
        lower(substring_index(cell, " ", 1)),
    )
    long_date_day = substring_index(substring_index(cell, ",", 1), " ", -1)
    normalized = (
        when(cell.rlike(ISO_DATE_PATTERN), cell)
        .when(
            cell.rlike(SLASH_DATE_PATTERN),
            concat_ws("-", year, cell.substr(4, 2), cell.substr(1, 2)),
        )
        .when(
            cell.rlike(LONG_DATE_PATTERN),
            concat_ws("-", year, long_date_month.cast("string"), long_date_day),
        )
    )
    # Spark accepts year 0, which is not valid in a source date.
    return when(~cell.contains("0000"), normalized.try_cast("date"))


def canonical_name(name: Column) -> Column:
    """A name's lower-cased runs of a-z0-9 in sorted order, so `Pear - Conference` meets `conference pear`."""
    return array_join(
        sort_array(regexp_extract_all(lower(name), lit("[a-z0-9]+"), 0)), " "
    )


def parse_money(cell: Column) -> Column:
    """Parse an amount, rounded to cents, after stripping everything except digits, dots and minus signs.

    Parentheses and decimal commas get no special handling: `(12.00)` is 12.00 and `1.250,00` is 1.25.
    """
    return regexp_replace(cell, r"[^0-9.\-]+", "").try_cast(MONEY)


def _extract_integer_part(number: Column) -> Column:
    """Return the sign and integer digits of a `DECIMAL_NUMBER_PATTERN` match after applying its exponent.

    This uses string operations because a double would round 0.99999999999999999 to 1. The decimal point shifts
    at most 11 places past the last digit, which is enough to overflow an int.
    """
    integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    shift = least(coalesce(exponent.try_cast("double"), lit(0)), length(fraction) + 11)
    digits = rpad(
        concat(integer_part, fraction),
        greatest(length(integer_part) + shift, lit(0)).cast("int"),
        "0",
    )
    return concat(when(ltrim(number).startswith("-"), "-0").otherwise("0"), digits)


def parse_quantity(cell: Column) -> Column:
    """Parse a decimal number as an int, truncating toward zero; null on overflow."""
    return (
        when(cell.rlike(r"\A[0-9]+\z"), cell)
        .when(cell.rlike(DECIMAL_NUMBER_PATTERN), _extract_integer_part(cell))
        .try_cast("int")
    )


def parse_number(cell: Column) -> Column:
    """Parse a decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    return when(cell.rlike(DECIMAL_NUMBER_PATTERN), cell.try_cast("double"))


def parse_id(cell: Column) -> Column:
    """Parse a cell containing only ASCII digits as a bigint; null on overflow."""
    return when(cell.rlike(r"\A[0-9]+\z"), cell.try_cast("bigint"))
