"""Deterministic sampling and test data generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratewise.operators import orders, sampling, views
from cratewise.sources.warehouse import open_tables


def weighted_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a weighted sample of customers and days, with a sample size equal to the order count."""
    return sampling.sample_customer_days(open_tables(spark, folder))


def sample_products_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Sample up to four distinct products from each customer's orders."""
    tables = open_tables(spark, folder)
    order_lines = tables["order_lines"].join(tables["order_headers"], "order_id")
    return sampling.sample_distinct_per_key(
        order_lines, "customer_id", "product_id", picks=4
    )


def stratified_delivery_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag deliveries for inspection using each region's sampling rate."""
    deliveries = views.delivery_performance(open_tables(spark, folder)).select(
        "delivery_id", "region"
    )
    flags = sampling.flag_by_stratum(deliveries, "delivery_id", "region")
    return flags.withColumn("rate", col("rate").cast("decimal(3,2)"))


def blank_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order lines, with the quantity set to null in exactly 3% of them."""
    lines = open_tables(spark, folder)["order_lines"].select(
        "order_line_id",
        "order_id",
        "product_id",
        col("qty_cartons").alias("original_qty"),
        "qty_cartons",
    )
    return sampling.nullify_exact_fraction(lines, "order_line_id", "qty_cartons")


def inject_format_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Return all order lines with the inconsistent formatting found in the accounting export."""
    return sampling.with_format_defects(
        orders.flatten(open_tables(spark, folder))
    ).select(
        "order_line_id",
        "order_id",
        "customer_id",
        "qty_cartons",
        "order_date",
        "product",
        "unit_price",
    )
