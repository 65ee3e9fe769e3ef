"""Deterministic pseudo-random values hashed from a row's key, stable across retries and repartitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, when, xxhash64

SEED = 42


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return 64 pseudo-random bits for a key. Different salts give independent values."""
    return xxhash64(lit(seed), lit(salt), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(random_bits(seed, salt, *key_cols), 11) / float(1 << 53)


def uniform_below(bound: int, seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, bound)."""
    return pmod(random_bits(seed, salt, *key_cols), lit(bound))


def random_choice(
    choices: list[Column], seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Select one of `choices` with equal probability. Only the selected expression is evaluated."""
    selected_index = uniform_below(len(choices), seed, salt, *key_cols)
    case_expr = when(selected_index == 0, choices[0])
    for index, choice in enumerate(choices[1:], start=1):
        case_expr = case_expr.when(selected_index == index, choice)
    return case_expr
