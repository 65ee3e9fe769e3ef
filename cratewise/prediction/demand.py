"""Daily demand forecasts, in cartons per category.

A forecast is the product of recent weekly volume, the weekday's share of weekly volume, and a seasonal factor
from the same period a year earlier. Days are offsets from the first forecast date, so historical days are negative.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from cratewise.functions.numbers import clamp
from cratewise.operators.relational import sum_counts

_LEVEL_WEEKS = 4
_LEVEL_DAYS = 7 * _LEVEL_WEEKS
_PATTERN_DAYS = 26 * 7
_YEAR_DAYS = 52 * 7

# The prior-year ratio is noisy, so it is damped with a square root and clamped to this factor in either direction.
_MAX_SEASON_CHANGE = 1.2


def _aggregate_history(sales: DataFrame, start: dt.date, days: int) -> DataFrame:
    """Aggregate sales history into one row per category with sales before `start`."""
    day = col("day")
    cartons_sold = greatest("cartons", lit(0))

    def sum_window(
        first_day: int, num_days: int, amount: Column = cartons_sold
    ) -> Column:
        return sum_counts(
            when(day.between(first_day, min(first_day + num_days, 0) - 1), amount)
        )

    recency_weight = _LEVEL_WEEKS + 1 + floor(day / 7)
    weekday_totals = [
        sum_window(-_PATTERN_DAYS, _PATTERN_DAYS, when(pmod(day, 7) == n, cartons_sold))
        for n in range(7)
    ]
    daily_entry = when(day.between(-7, days - 1), struct(day, "cartons"))
    return (
        sales.groupBy("category", datediff("order_date", lit(start)).alias("day"))
        .agg(F.sum("qty_cartons").alias("cartons"))
        .groupBy("category")
        .agg(
            (-F.min(day)).alias("days_known"),
            sum_window(-_LEVEL_DAYS, _LEVEL_DAYS, cartons_sold * recency_weight).alias(
                "recent"
            ),
            (sum_window(-_YEAR_DAYS - _LEVEL_DAYS, _LEVEL_DAYS) / _LEVEL_DAYS).alias(
                "year_ago_before"
            ),
            (sum_window(-_YEAR_DAYS, days) / min(days, _YEAR_DAYS)).alias(
                "year_ago_after"
            ),
            array(*weekday_totals).alias("by_weekday"),
            sum_window(-_PATTERN_DAYS, _PATTERN_DAYS).alias("all_weekdays"),
            map_from_entries(collect_list(daily_entry)).alias("by_day"),
        )
        .filter(col("days_known") > 0)
    )


def _weighted_weekly_volume() -> Column:
    """Return the weighted average of up to four available weeks of volume, weighted 4, 3, 2, 1 from the latest."""
    num_weeks = least(ceil(col("days_known") / 7), lit(_LEVEL_WEEKS))
    return col("recent") / (num_weeks * (2 * _LEVEL_WEEKS + 1 - num_weeks) / 2)


def _seasonal_factor() -> Column:
    has_prior_year = col("days_known") >= _YEAR_DAYS + _LEVEL_DAYS
    damped_ratio = when(
        has_prior_year, sqrt(try_divide("year_ago_after", "year_ago_before"))
    )
    return clamp(
        coalesce(damped_ratio, lit(1.0)), 1 / _MAX_SEASON_CHANGE, _MAX_SEASON_CHANGE
    )


def forecast(sales: DataFrame, start: dt.date, days: int = 28) -> DataFrame:
    """Compute daily `forecast_cartons` per category from `start` onwards, using only earlier sales.

    Also returns `actual_cartons` and `baseline_cartons`, a seasonal naive forecast that repeats the last week.
    """
    day = col("day")
    weekday_share = coalesce(
        try_divide(get("by_weekday", day % 7), "all_weekdays"), lit(0.0)
    )
    return (
        _aggregate_history(sales, start, days)
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .select(
            "category",
            date_add(lit(start), day).alias("forecast_date"),
            coalesce(try_element_at("by_day", day), lit(0)).alias("actual_cartons"),
            (_weighted_weekly_volume() * weekday_share * _seasonal_factor()).alias(
                "forecast_cartons"
            ),
            greatest(try_element_at("by_day", day % 7 - 7), lit(0)).alias(
                "baseline_cartons"
            ),
        )
    )


def compute_forecast_mae(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of the baseline."""
    actual = col("actual_cartons")
    return forecasts.agg(
        count("*").alias("rows"),
        avg(F.abs(col("forecast_cartons") - actual)).alias("model_error"),
        avg(F.abs(col("baseline_cartons") - actual)).alias("baseline_error"),
    )
