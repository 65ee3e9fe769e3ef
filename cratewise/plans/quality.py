"""Data quality checks for the warehouse and incoming data."""

from pyspark.sql import DataFrame, SparkSession

from cratewise import schemas
from cratewise.operators import cleaning, quality
from cratewise.operators.relational import union_all
from cratewise.sources.warehouse import open_tables


def verify_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build a single-row post-load report of row counts, orphan rows, empty orders, dates and margins."""
    return quality.build_load_report(open_tables(spark, folder))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys and names."""
    return quality.find_unique_key_violations(open_tables(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows that reference a missing parent row or a date outside the calendar range."""
    return quality.find_foreign_key_violations(open_tables(spark, folder))


def check_order_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that have no lines or do not have exactly one delivery."""
    return quality.find_order_coverage_violations(open_tables(spark, folder))


def check_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and invalid values in the export columns and product embeddings."""
    tables = open_tables(spark, folder)
    products = tables["products"]
    return quality.count_column_rule_violations(
        cleaning.clean_rows(tables["accounting_export"], products), products
    )


def reconcile_views(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each view's totals against its base table."""
    return quality.view_reconciliation(open_tables(spark, folder))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each dimension and fact table, and in the audit log if it exists."""
    tables = open_tables(spark, folder)
    table_names = (*schemas.DIMENSIONS, *schemas.FACTS, "query_audit")
    return quality.count_table_rows(
        tables, [name for name in table_names if name in tables]
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the type, populated count and value range of every column in the export, products and fact tables."""
    tables = open_tables(spark, folder)
    return union_all(
        quality.profile_columns(tables[name], name)
        for name in ("accounting_export", "products", *schemas.FACTS)
    )
