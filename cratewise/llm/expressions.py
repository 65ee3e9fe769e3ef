"""Column expression helpers for operators that use only Spark's built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

TERM_CHAR_PATTERN = r"[\p{L}\p{N}]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inlined in an array function, it would be recomputed per element."""
    return transform(array(value), lambda x: body(x))[0]


def expand_struct(struct_col: Column) -> Column:
    """Expand an expensive struct into columns. Unlike `.*`, this avoids recomputing it per field or in later filters."""
    return inline(array(struct_col))


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits."""
    return regexp_extract_all(lower(text), lit(f"{TERM_CHAR_PATTERN}+"), 0)
