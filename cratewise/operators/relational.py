"""Generic DataFrame helpers for joins, unions and subtotals."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    grouping_id,
    inline,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

MAX_LOOKUP_BYTES = 32 << 20

# Approximate size of a narrow row in a broadcast hash table, excluding string data.
_LOOKUP_ROW_BYTES = 64


def as_lookup(df: DataFrame) -> DataFrame:
    """Measure a narrow lookup table and hint a broadcast join up to `MAX_LOOKUP_BYTES`, or else a sort-merge join.

    Spark estimates size from compressed files, which underestimates millions of keys and overestimates a name
    column selected from a table of vectors. No hint is added if broadcast joins are disabled for the session.
    """
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return df
    string_bytes = (
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    )
    estimated_bytes = df.agg(
        sum_counts(sum(string_bytes, lit(_LOOKUP_ROW_BYTES)))
    ).first()[0]
    return df.hint("broadcast" if estimated_bytes <= MAX_LOOKUP_BYTES else "merge")


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it on its grouping key to potentially skewed facts.

    Adaptive query execution splits skewed partitions only if both sides of the join read directly from
    a shuffle. An aggregate that is already partitioned on the join key does not, unless it is rebalanced.
    """
    return aggregated_df.hint("rebalance")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def explode_non_null(value: Column) -> Column:
    """Select an expensive expression and drop rows where it is null. A filter would evaluate it twice."""
    return explode(array_compact(array(value)))


def sum_counts(counts: Column | str) -> Column:
    """Sum partial counts, returning 0 for empty input."""
    return coalesce(F.sum(counts), lit(0))


def aggregate_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one output row per mapping of column names to aggregate expressions, in a single pass."""
    structs = [
        struct(*(value.alias(name) for name, value in spec.items()))
        for spec in row_specs
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def aggregate_with_subtotals(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by each grouping set and add a grand total. A null key means all values.

    Unlike a plain cube, this returns the grand total even for empty input. A padding row of nulls
    guarantees it, so the aggregates must ignore nulls.
    """
    keys = list(
        dict.fromkeys(key for grouping_set in grouping_sets for key in grouping_set)
    )
    padding = df.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("_real")
    )
    is_grand_total = grouping_id() == (1 << len(keys)) - 1
    return (
        union_all([df.withColumn("_real", lit(True)), padding])
        .groupingSets([*map(list, grouping_sets), []], *keys)
        .agg(*aggregates, (F.max("_real") | is_grand_total).alias("_keep"))
        .filter("_keep")
        .drop("_keep")
    )


def label_subtotals(**dimensions: Column) -> list[Column]:
    """Return `dimension` and `value` columns for single-key subtotals. The grand total is labelled `all`."""
    name = coalesce(
        *(when(key.isNotNull(), label) for label, key in dimensions.items()), lit("all")
    )
    value = coalesce(*(key.cast("string") for key in dimensions.values()), lit("all"))
    return [name.alias("dimension"), value.alias("value")]


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the most frequent non-null value from per-value counts, breaking ties by ascending code point order."""
    return F.min(
        when(
            col(value_col).isNotNull(),
            struct((-col(count_col)).alias("rarity"), value_col),
        )
    )[value_col]


def filter_equal(df: DataFrame, **filters: Any) -> DataFrame:
    """Return rows that match all the given column values. Equality is null-safe, so None matches nulls."""
    return reduce(
        lambda acc, name: acc.filter(col(name).eqNullSafe(filters[name])), filters, df
    )


def update_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Apply `updates` (one row per key) to matching target rows, leaving other rows and columns unchanged."""
    update_cols = [name for name in updates.columns if name != key]
    new_row = col("_new")
    return (
        target.join(
            updates.select(key, struct(*update_cols).alias("_new")), key, "left"
        )
        .withColumns(
            {
                name: when(new_row.isNotNull(), new_row[name]).otherwise(col(name))
                for name in update_cols
            }
        )
        .select(*target.columns)
    )


def resolve_name_to_key(
    child: DataFrame, parent: DataFrame, name_col: str, key: str
) -> DataFrame:
    """Replace a name with its parent's key by exact match. Duplicate names get the maximum key, unmatched ones null."""
    key_lookup = parent.groupBy(name_col).agg(F.max(key).alias(key))
    return child.join(prepare_for_skew_join(key_lookup), name_col, "left").drop(
        name_col
    )
