"""Global row numbers and running totals, computed without shuffling a table into a single partition."""

import decimal
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from cratewise.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """Rows with a 1-based `position` and, if an amount column was given, its `running` total."""

    rows: DataFrame
    count: int
    total: int | decimal.Decimal


def number_rows(
    df: DataFrame, order_by: SortOrder, amount: str | None = None
) -> NumberedRows:
    """Add global row numbers and, optionally, a running total of the integer or decimal `amount` column.

    `order_by` must have no ties. Range partitions are sorted, numbered independently and materialized.
    Each partition's offsets are then computed on the driver from per-partition counts and sums;
    there are at most `spark.sql.shuffle.partitions` partitions.
    """
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumns({"_range": spark_partition_id(), "_row": row_index}),
        "ordered",
    )
    value = coalesce(col(amount), lit(0)) if amount else lit(0)
    partition_stats = sorted_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.sum(value).alias("sum")
    )
    partition_stats = partition_stats.toArrow().sort_by("_range")
    with decimal.localcontext(prec=38):
        *row_offsets, count = accumulate(partition_stats["rows"].to_pylist(), initial=0)
        *sum_offsets, total = accumulate(partition_stats["sum"].to_pylist(), initial=0)
    offsets = pa.table(
        {
            "_range": partition_stats["_range"],
            "_rows_before": pa.array(row_offsets, pa.int64()),
            "_sum_before": pa.array(sum_offsets, partition_stats["sum"].type),
        }
    )
    new_cols = {"position": col("_rows_before") + col("_row") + 1}
    if amount:
        running_window = (
            Window.partitionBy("_range")
            .orderBy("_row")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        new_cols["running"] = col("_sum_before") + F.sum(value).over(running_window)
    numbered = sorted_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    ).withColumns(new_cols)
    return NumberedRows(numbered.select(*df.columns, *new_cols), count, total)


def assign_surrogate_keys(
    df: DataFrame, key: str, order_by: SortOrder, after: int = 0
) -> DataFrame:
    """Add consecutive surrogate keys starting at `after + 1`, regardless of input partitioning."""
    return (
        number_rows(df, order_by)
        .rows.withColumn(key, col("position") + after)
        .drop("position")
    )


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of a key column, or 0 if the DataFrame is empty."""
    return df.agg(coalesce(F.max(key), lit(0))).first()[0]


def top_n(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the top `limit` rows with their `rank`. Each task emits only its local top `limit` rows."""
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )
