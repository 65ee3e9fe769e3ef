"""Plans for the accounting export: parsing, validation, and a dry run of each load mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, lit

from cratewise import schemas
from cratewise.jobs import exports, imports, loads, run_log
from cratewise.operators import cleaning, export_files, orders
from cratewise.operators.relational import as_lookup, union_all
from cratewise.sources.tables import Tables
from cratewise.sources.warehouse import open_tables, create_scratch_warehouse

_LINE_VALUE_COLUMNS = ("product_id", "qty_cartons", "unit_price", "unit_cost")
_STAR_SCHEMA_TABLES = ("products", "customers", "order_headers", "order_lines")


def _clean_export_rows(tables: Tables) -> DataFrame:
    return cleaning.clean_rows(tables["accounting_export"], tables["products"])


def clean_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every export row, adding a reject reason to invalid rows."""
    return _clean_export_rows(open_tables(spark, folder)).select(
        "source_file",
        "source_row",
        "order_id",
        "customer_id",
        "order_date",
        *_LINE_VALUE_COLUMNS,
        "reject_reason"
    )


def check_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each export file's validation errors and whether it is accepted for loading."""
    tables = open_tables(spark, folder)
    file_orders = export_files.summarize_file_orders(
        _clean_export_rows(tables), tables["customers"], tables.calendar
    )
    validation_results = export_files.verdicts(file_orders, tables["products"])
    return validation_results.select(
        "source_file", *export_files.FAULT_COLUMNS, "accepted"
    )


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected rows to CSV for correction and read them back."""
    tables = open_tables(spark, folder)
    return imports.read_rejects(
        imports.quarantine(
            create_scratch_warehouse(tables, "products"), tables["accounting_export"]
        )
    )


def export_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Derive order headers from each export file and report whether their lines are consistent."""
    return export_files.derive_order_headers(
        _clean_export_rows(open_tables(spark, folder))
    )


def product_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """List each product name variant in the export and the product it resolves to."""
    tables = open_tables(spark, folder)
    return cleaning.match_product_spellings(
        tables["accounting_export"], tables["products"]
    )


def import_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each export file's row counts by import outcome."""
    return cleaning.reconcile_files(_clean_export_rows(open_tables(spark, folder)))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows by reason."""
    return cleaning.count_reject_reasons(_clean_export_rows(open_tables(spark, folder)))


def import_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from the export and return the published order lines with their headers."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(tables, "products", "customers")
    return orders.get_imported_lines(
        imports.import_orders(warehouse, tables["accounting_export"])
    )


def import_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Run a full refresh from the export and return its log: date formats, rejects, loaded counts and warnings."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(tables, "products", "customers")
    imports.import_orders(warehouse, tables["accounting_export"])
    return run_log.read_log(warehouse).select("event", "detail", "level", "amount")


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the seven star schema tables and report each row's load status and any foreign key violations."""
    tables = open_tables(spark, folder)
    published = loads.load_star_schema(create_scratch_warehouse(tables), tables)
    return union_all(
        union_all([published[name], published[loads.refused(name)]]).select(
            lit(name).alias("table_name"),
            col(schemas.primary_key(name)).alias("row_id"),
            col("broken_columns").isNull().alias("loaded"),
            array_join("broken_columns", "|").alias("broken_columns"),
        )
        for name in schemas.DIMENSIONS + schemas.FACTS
    )


def upsert_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the export into the existing orders and return every order, labelled inserted, updated or kept."""
    tables = open_tables(spark, folder)
    merged = imports.upsert_orders(
        create_scratch_warehouse(tables, *_STAR_SCHEMA_TABLES),
        tables["accounting_export"],
    )
    action = coalesce("action", lit("kept")).alias("action")
    return (
        orders.with_line_totals(merged)
        .join(as_lookup(merged[imports.MERGE_ACTIONS_TABLE]), "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "source",
            "status",
            action,
            "line_count",
            "revenue",
        )
    )


def append_with_new_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Append the export with new surrogate keys and return the added order lines with their headers."""
    tables = open_tables(spark, folder)
    published = imports.append_with_new_keys(
        create_scratch_warehouse(tables, *_STAR_SCHEMA_TABLES),
        tables["accounting_export"],
    )
    appended_headers = published["order_headers"].filter(
        col("source_order_ref").isNotNull()
    )
    return (
        published["order_lines"]
        .filter(col("source_file").isNotNull())
        .join(appended_headers, "order_id")
        .select(
            "order_line_id",
            "order_id",
            "source_order_ref",
            "customer_id",
            "order_date",
            *_LINE_VALUE_COLUMNS
        )
    )


def write_export_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Write all order lines to monthly workbooks and read them back."""
    warehouse = create_scratch_warehouse(
        open_tables(spark, folder), "products", "order_headers", "order_lines"
    )
    return exports.read_exported_lines(exports.export_workbooks(warehouse))
