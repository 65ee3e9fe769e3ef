"""String matching and formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    lpad,
    nullif,
    pmod,
    regexp_extract_all,
    substring_index,
    transform,
    unix_micros,
)
from pyspark.sql.types import DataType, DecimalType, NumericType, TimestampType

from cratewise.functions.times import to_local_time

# Text format for result tables.
CELL_SEPARATOR = " | "
NULL_TEXT = "None"

_NUMBER_PATTERN = r"[0-9][0-9,]*+(?:\.[0-9]+)?"


def contains_ignoring_case(value: Column | str, substring: str) -> Column:
    """Check for a case-insensitive substring match. Unlike in ILIKE, `%` and `_` are matched literally."""
    return lower(value).contains(lower(lit(substring)))


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast a value to a string at full precision, formatting timestamps in UTC with microseconds."""
    if isinstance(data_type, TimestampType):
        datetime_str = substring_index(to_local_time(value).cast("string"), ".", 1)
        micros = pmod(unix_micros(value), lit(1_000_000))
        return concat(datetime_str, lit("."), lpad(micros.cast("string"), 6, "0"))
    return value.cast("string")


def as_display_text(value: Column, data_type: DataType, places: int = 2) -> Column:
    """Format a value like `as_text`, but with exactly `places` decimal places for numbers."""
    if isinstance(data_type, NumericType):
        return coalesce(
            value.try_cast(DecimalType(38, places)).cast("string"), value.cast("string")
        )
    return as_text(value, data_type)


def row_text(cells: Column) -> Column:
    """Join an array of string cells into one line. A null array gives an empty string."""
    return coalesce(array_join(cells, CELL_SEPARATOR, NULL_TEXT), lit(""))


def format_table(column_names: Column, rows: Column) -> Column:
    """Format a table as a header line and a newline, followed by one line per row."""
    return concat(
        row_text(column_names), lit("\n"), array_join(transform(rows, row_text), "\n")
    )


def extract_numbers(text: Column) -> Column:
    """Extract the numbers in a text as strings, keeping commas but excluding signs and trailing periods."""
    return regexp_extract_all(text, lit(_NUMBER_PATTERN), 0)


def product_text(name: Column, category: Column, brand: Column) -> Column:
    """Build the description used to generate a product's embedding."""
    brand_label = coalesce(nullif(brand, lit("")), lit("an unbranded"))
    return concat(name, lit(", a "), lower(category), lit(" product by "), brand_label)
