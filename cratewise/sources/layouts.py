"""Table partitioning, so that a small change reads and rewrites only a few partitions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, expr

MAX_PARTITIONS = 65_536

_RANGE_BITS = range(20, 64, 4)
_MIN_ROWS_PER_PARTITION = 100_000
_SPARE_PARTITIONS = 16


class PartitionSpec(NamedTuple):
    """A non-null SQL partition expression (`part`) and the columns that files are sorted by (`order`)."""

    part: str
    order: tuple[str, ...] = ()

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        partition_rows = (
            df.select(expr(self.part).cast("string"))
            .distinct()
            .orderBy(1)
            .take(MAX_PARTITIONS + 1)
        )
        if len(partition_rows) > MAX_PARTITIONS:
            raise ValueError(
                f"one change may touch at most {MAX_PARTITIONS} parts of a table"
            )
        return {partition for (partition,) in partition_rows}


def partition_by_month(date_col: str, *sort_cols: str) -> PartitionSpec:
    """Partition by the month of a date column, using the first day of the month as the partition value."""
    return PartitionSpec(f"trunc({date_col}, 'month')", sort_cols)


def partition_by_key_range(key_col: str, df: DataFrame) -> PartitionSpec:
    """Partition by key range, so that new keys go to new partitions and leave existing ones untouched.

    Each range spans about a million keys, or more if `df` would otherwise produce too many or too small partitions.
    """
    for bits in _RANGE_BITS:
        partition_expr = f"coalesce(shiftright({key_col}, {bits}), 0)"
        row_count, partition_count = df.agg(
            count("*"), count_distinct(expr(partition_expr))
        ).first()
        if partition_count <= min(
            row_count // _MIN_ROWS_PER_PARTITION + _SPARE_PARTITIONS,
            MAX_PARTITIONS // 4,
        ):
            break
    return PartitionSpec(partition_expr, (key_col,))


def fact_layout(table_name: str, df: DataFrame) -> PartitionSpec:
    """Partition storage costs by month, sorted by product, and other fact tables by their join key, `order_id`."""
    return (
        partition_by_month("cost_date", "product_id")
        if table_name == "storage_costs"
        else partition_by_key_range("order_id", df)
    )
