"""Validate export files and deduplicate orders across files.

This module uses aggregations and joins instead of window functions, so very large files or orders
benefit from partial aggregation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from cratewise.calendars import Calendar
from cratewise.operators.cleaning import count_canonical_names, is_valid_row
from cratewise.operators.relational import as_lookup

FAULT_COLUMNS = (
    "rows_without_order",
    "rows_without_money",
    "rows_outside_calendar",
    "conflicting_orders",
    "orders_without_customer",
    "name_collisions",
)


def derive_order_headers(df: DataFrame) -> DataFrame:
    """Derive one header per file and order from the valid lines, and flag whether those lines are consistent."""
    header_variants = (
        df.filter(is_valid_row() & col("order_id").isNotNull())
        .groupBy("source_file", "order_id", "customer_id", "order_date")
        .agg(F.min("source_row").alias("first_row"), count("*").alias("line_count"))
    )
    first_row_with_customer = when(col("customer_id").isNotNull(), col("first_row"))
    return (
        header_variants.groupBy("source_file", "order_id")
        .agg(
            min_by("customer_id", first_row_with_customer).alias("customer_id"),
            min_by("order_date", "first_row").alias("order_date"),
            F.sum("line_count").alias("line_count"),
            count_distinct("customer_id").alias("customer_count"),
            count_distinct("order_date").alias("date_count"),
        )
        .withColumn(
            "consistent", (col("customer_count") <= 1) & (col("date_count") <= 1)
        )
    )


def summarize_file_orders(
    df: DataFrame, customers: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one row per file and order id (including null) with the header and violations of its valid rows."""
    is_valid = is_valid_row()
    customer_id = when(is_valid, col("customer_id"))
    order_date = when(is_valid, col("order_date"))
    missing_price_or_cost = col("unit_price").isNull() | col("unit_cost").isNull()
    return (
        df.join(
            as_lookup(customers.select("customer_id", lit(True).alias("known"))),
            "customer_id",
            "left",
        )
        .groupBy("source_file", "order_id")
        .agg(
            F.min(customer_id).alias("customer_id"),
            F.min(order_date).alias("order_date"),
            (
                (F.min(customer_id) != F.max(customer_id))
                | (F.min(order_date) != F.max(order_date))
            ).alias("conflicting"),
            (count_if(is_valid & col("known")) > 0).alias("customer_known"),
            count("*").alias("rows_in"),
            count_if(is_valid).alias("clean_rows"),
            count_if(is_valid & missing_price_or_cost).alias("rows_without_money"),
            count_if(is_valid & ~calendar.covers("order_date")).alias(
                "rows_outside_calendar"
            ),
            F.min("source_row").alias("first_row"),
            F.max("source_row").alias("last_row"),
        )
    )


def _is_valid_order() -> Column:
    return col("order_id").isNotNull() & (col("clean_rows") > 0)


def verdicts(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate `summarize_file_orders` output per file: violation counts, row counts, row range and `accepted`."""
    name_collisions = (
        count_canonical_names(products).agg(count_if(col("product_count") > 1)).scalar()
    )
    is_accepted = reduce(
        lambda left, right: left & right, (col(name) == 0 for name in FAULT_COLUMNS)
    )
    return (
        orders.groupBy("source_file")
        .agg(
            F.sum(when(col("order_id").isNull(), col("clean_rows")).otherwise(0)).alias(
                "rows_without_order"
            ),
            F.sum("rows_without_money").alias("rows_without_money"),
            F.sum("rows_outside_calendar").alias("rows_outside_calendar"),
            count_if(_is_valid_order() & col("conflicting")).alias(
                "conflicting_orders"
            ),
            count_if(_is_valid_order() & ~col("customer_known")).alias(
                "orders_without_customer"
            ),
            F.sum("rows_in").alias("rows_in"),
            F.sum("clean_rows").alias("clean_rows"),
            F.min("first_row").alias("first_row"),
            F.max("last_row").alias("last_row"),
        )
        .withColumn("name_collisions", name_collisions)
        .withColumn("accepted", is_accepted)
    )


def get_latest_orders(orders: DataFrame, accepted_files: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the version and file metadata from the accepted file whose name sorts last."""
    file_cols = accepted_files.drop("source_file").columns
    order_version = struct(
        "source_file", "customer_id", "order_date", "clean_rows", *file_cols
    )
    return (
        orders.filter(_is_valid_order())
        .join(as_lookup(accepted_files), "source_file")
        .groupBy("order_id")
        .agg(F.max(order_version).alias("latest"))
        .select("order_id", "latest.*")
    )
