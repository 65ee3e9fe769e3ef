"""Seeded sampling and defect injection for inspections, what-if data and import testing.

Random values are hashes of the seed and the row key, so results do not depend on row order or partitioning.
"""

import math
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_number,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    try_element_at,
    upper,
    when,
)

from cratewise.calendars import day_attributes
from cratewise.functions.draws import (
    SEED,
    random_choice,
    random_bits,
    uniform,
    uniform_below,
)
from cratewise.functions.numbers import int_div, lookup_rate
from cratewise.operators.ordering import NumberedRows, number_rows
from cratewise.sources.tables import Tables

# A weekend day is sampled 0.4 times as often as a weekday.
WEEKDAY_WEIGHT, WEEKEND_WEIGHT = 10, 4

# Fraction of deliveries flagged for inspection per region, with a default for unlisted regions.
INSPECTION_RATES = {"South": Decimal("0.12"), "Central": Decimal("0.07")}
DEFAULT_INSPECTION_RATE = Decimal("0.04")

# Fraction of exported quantities set to null, and fraction of prices formatted as currency strings.
NULL_FRACTION = Fraction(3, 100)
CURRENCY_FRACTION = 0.7

_BUCKETS_PER_VALUE = 4
_HISTOGRAM_BITS = 12


def sample_by_weight(
    draws: DataFrame, population: NumberedRows, column: str, seed: int = SEED
) -> DataFrame:
    """Sample one value of `column` per `draw_no`, with replacement and in proportion to its integer `weight`.

    Each value covers an interval of the cumulative weight, and each draw picks a random offset. The range
    join uses equal-width buckets, which avoids skew because a heavily weighted value spans many buckets.
    """
    total_weight = max(population.total, 1)
    bucket_width = max(1, total_weight // max(population.count * _BUCKETS_PER_VALUE, 1))
    start = col("running") - col("weight")
    end = col("running")
    offset = col("ticket")
    intervals = population.rows.filter(col("weight") > 0).withColumn(
        "bucket",
        explode(sequence(int_div(start, bucket_width), int_div(end - 1, bucket_width))),
    )
    draws_with_offset = draws.withColumn(
        "ticket", uniform_below(total_weight, seed, column, "draw_no")
    )
    join_condition = (
        (col("bucket") == int_div(offset, bucket_width))
        & (start <= offset)
        & (offset < end)
    )
    return draws_with_offset.join(intervals, join_condition).select(
        *draws.columns, column
    )


def sample_customer_days(tables: Tables, seed: int = SEED) -> DataFrame:
    """Sample one (customer, day) pair per order with a known customer, weighted by order count and day type."""
    customer_weights = (
        tables["order_headers"]
        .groupBy("customer_id")
        .agg(count("*").alias("weight"))
        .join(tables["customers"], "customer_id", "left_semi")
    )
    day_weights = tables.calendar.table(tables.spark).select(
        col("date").alias("sample_date"),
        when(col("is_weekend"), WEEKEND_WEIGHT)
        .otherwise(WEEKDAY_WEIGHT)
        .alias("weight"),
    )
    numbered_customers = number_rows(customer_weights, ["customer_id"], amount="weight")
    draws = tables.spark.range(1, numbered_customers.total + 1).toDF("draw_no")
    draws = sample_by_weight(draws, numbered_customers, "customer_id", seed)
    return sample_by_weight(
        draws,
        number_rows(day_weights, ["sample_date"], amount="weight"),
        "sample_date",
        seed,
    )


def sample_distinct_per_key(
    df: DataFrame, key: str, value: str, picks: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to `picks` distinct values per key, regardless of how often each occurs.

    Spark applies the rank limit before the shuffle, so each task shuffles at most `picks` rows per key.
    """
    candidates = df.select(key, value).distinct()
    random_order_window = Window.partitionBy(key).orderBy(
        random_bits(seed, "pick", key, value), value
    )
    sampled = candidates.withColumn(
        "pick_no", row_number().over(random_order_window)
    ).filter(col("pick_no") <= picks)
    candidate_counts = candidates.groupBy(key).agg(count("*").alias("candidate_count"))
    return sampled.join(candidate_counts, key).select(
        key, "pick_no", value, "candidate_count"
    )


def flag_by_stratum(
    df: DataFrame,
    key: str,
    stratum: str,
    rates: Mapping[str, Decimal] = INSPECTION_RATES,
    default_rate: Decimal = DEFAULT_INSPECTION_RATE,
    seed: int = SEED,
) -> DataFrame:
    """Add the sampling `rate` of each row's stratum and a `flagged` column that is true with that probability."""
    with_rate = df.withColumn("rate", lookup_rate(col(stratum), rates, default_rate))
    return with_rate.withColumn("flagged", uniform(seed, "flag", key) < col("rate"))


def nullify_exact_fraction(
    df: DataFrame,
    key: str,
    column: str,
    fraction: Fraction = NULL_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Set `column` to null in exactly floor(fraction * n) rows, choosing those with the lowest key hashes.

    A 4,096-bin histogram of the hashes locates the bin that contains the cutoff. Only that bin
    is sorted; the rest of the table is not shuffled.
    """
    key_hash = random_bits(seed, f"blank {column}", key)
    hash_bin = shiftright(key_hash, 64 - _HISTOGRAM_BITS)
    histogram = sorted(df.groupBy(hash_bin).count().collect())
    remaining = math.floor(fraction * sum(bin_count for _, bin_count in histogram))
    cutoff_bin = 0
    for cutoff_bin, bin_count in histogram:
        if remaining <= bin_count:
            break
        remaining -= bin_count
    other_rows = df.filter(hash_bin != cutoff_bin).withColumn(
        column, when(hash_bin > cutoff_bin, col(column))
    )
    cutoff_rows = number_rows(df.filter(hash_bin == cutoff_bin), [key_hash, key]).rows
    cutoff_rows = cutoff_rows.withColumn(
        column, when(col("position") > remaining, col(column))
    )
    return other_rows.unionByName(cutoff_rows.drop("position"))


def _date_format_variants(date_column: str) -> list[Column]:
    iso_date = col(date_column).cast("string")
    year = iso_date.substr(1, 4)
    month = iso_date.substr(6, 2)
    day_of_month = iso_date.substr(9, 2)
    long_date = concat(
        day_attributes(date_column)["month_name"],
        lit(" "),
        day_of_month,
        lit(", "),
        year,
    )
    return [iso_date, concat_ws("/", day_of_month, month, year), long_date]


def _name_variants(name: Column) -> list[Column]:
    words = regexp_extract_all(name, lit(r"\P{IsWhite_Space}+"), 0)
    last_word = coalesce(try_element_at(words, lit(-1)), lit(""))
    leading_words = array_join(
        F.slice(words, 1, greatest(array_size(words) - 1, lit(0))), " "
    )
    return [
        name,
        concat(lower(name), lit(" ")),
        upper(name),
        concat(last_word, lit(" - "), leading_words),
    ]


def with_format_defects(
    lines: DataFrame, key: str = "order_line_id", seed: int = SEED
) -> DataFrame:
    """Simulate manual entry of denormalized order lines, mixing three date, four name and two price formats."""
    price = col("unit_price")
    use_currency_format = uniform(seed, "price style", key) < CURRENCY_FRACTION
    currency_text = concat(lit("RM "), format_number(price, 2))
    return lines.withColumns(
        {
            "order_date": random_choice(
                _date_format_variants("order_date"), seed, "date style", key
            ),
            "product": random_choice(
                _name_variants(col("product")), seed, "name style", key
            ),
            "unit_price": when(use_currency_format, currency_text).otherwise(
                price.cast("string")
            ),
        }
    )
