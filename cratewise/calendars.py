"""The warehouse date range and date dimension."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    element_at,
    lit,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    year,
)

MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range from `first` to `last`."""

    first: dt.date = dt.date(2024, 1, 1)
    last: dt.date = dt.date(2025, 12, 31)

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(f"the calendar {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first}/{self.last}"

    @classmethod
    def parse(cls, date_range: str) -> "Calendar":
        """Parse a date range such as `2024-01-01/2025-12-31`."""
        first, last = date_range.split("/")
        return cls(dt.date.fromisoformat(first), dt.date.fromisoformat(last))

    def covers(self, column: str) -> Column:
        """Check whether a date is in range. Unlike a date dimension join, this is pushed down to the Parquet scan."""
        return col(column).between(self.first, self.last)

    def table(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension, with one row per day."""
        offsets = spark.range((self.last - self.first).days + 1, numPartitions=1)
        dates = offsets.select(
            date_add(lit(self.first), col("id").cast("int")).alias("date")
        )
        return dates.withColumns(day_attributes("date"))


def day_attributes(date_col: str) -> dict[str, Column]:
    """Return the date dimension's attribute columns. `week` is the ISO week, and Monday is day 1."""
    return {
        "year": year(date_col),
        "quarter": quarter(date_col),
        "month": month(date_col),
        "month_name": element_at(lit(MONTH_NAMES), month(date_col)),
        "week": weekofyear(date_col),
        "day_of_week": weekday(date_col) + 1,
        "day_name": element_at(lit(DAY_NAMES), weekday(date_col) + 1),
        "is_weekend": weekday(date_col) >= 5,
    }


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month").alias("month_start")
