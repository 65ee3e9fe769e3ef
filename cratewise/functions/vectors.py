"""Arithmetic on `array<float>` columns, in double precision."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    coalesce,
    exists,
    lit,
    sqrt,
    try_divide,
    zip_with,
)

from cratewise.schemas import EMBEDDING_DIM


def dot(left: Column, right: Column) -> Column:
    """Return the dot product, or null if the dimensions differ or an element is null."""
    products = zip_with(left, right, lambda a, b: a.cast("double") * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def length(vector: Column) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def is_well_formed(vector: Column, width: int = EMBEDDING_DIM) -> Column:
    """Check that a vector has exactly `width` elements, all finite. Never returns null.

    Squared floats cannot overflow a double, so the norm is finite if and only if every element is.
    """
    return coalesce(
        (array_size(vector) == width) & (length(vector) < math.inf), lit(False)
    )


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is well formed and non-zero. Never returns null."""
    return is_well_formed(vector) & exists(vector, lambda x: x != 0)


def divide_by_scalar(vector: Column, divisor: Column) -> Column:
    """Divide each element by `divisor`, which is evaluated only once per vector."""
    divisors = array_repeat(divisor, array_size(vector))
    return zip_with(vector, divisors, lambda x, y: try_divide(x, y).cast("float"))


def cosine_distance(left: Column, right: Column) -> Column:
    """Return 1 minus the cosine similarity, in the range [0, 2]; null if either vector is zero."""
    return 1 - try_divide(dot(left, right), length(left) * length(right))
