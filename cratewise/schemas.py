"""Schemas for all tables. The first column of a warehouse table is its primary key."""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

EMBEDDING_DIM = 384

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
MONEY = DecimalType(12, 2)
TEXT = StringType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(FloatType())


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


def _build_schema(*fields: StructField) -> StructType:
    return StructType(list(fields))


def extend_schema(layout: StructType, **columns: DataType) -> StructType:
    """Return the schema with additional nullable columns, which are read as null from older files."""
    return _build_schema(
        *layout,
        *(
            _optional_field(name, data_type)
            for name, data_type in columns.items()
            if name not in layout.names
        )
    )


SUPPLIERS = _build_schema(
    _required_field("supplier_id", BIGINT),
    _required_field("supplier_name", TEXT),
    _required_field("country", TEXT),
)

PRODUCTS = _build_schema(
    _required_field("product_id", BIGINT),
    _required_field("product_name", TEXT),
    _required_field("category", TEXT),
    _optional_field("brand", TEXT),
    _required_field("supplier_id", BIGINT),
    _required_field("unit", TEXT),
    _required_field("shelf_life_days", INT),
    _required_field("default_unit_cost", MONEY),
    _required_field("default_unit_price", MONEY),
    _optional_field("embedding", VECTOR),
)

CUSTOMERS = _build_schema(
    _required_field("customer_id", BIGINT),
    _required_field("customer_name", TEXT),
    _required_field("channel", TEXT),
    _required_field("region", TEXT),
    _optional_field("city", TEXT),
)

DATES = _build_schema(
    _required_field("date", DATE),
    _required_field("year", INT),
    _required_field("quarter", INT),
    _required_field("month", INT),
    _required_field("month_name", TEXT),
    _required_field("week", INT),
    _required_field("day_of_week", INT),
    _required_field("day_name", TEXT),
    _required_field("is_weekend", BOOLEAN),
)

ORDER_HEADERS = _build_schema(
    _required_field("order_id", BIGINT),
    _required_field("customer_id", BIGINT),
    _required_field("order_date", DATE),
    _required_field("source", TEXT),
    _required_field("status", TEXT),
)

ORDER_LINES = _build_schema(
    _required_field("order_line_id", BIGINT),
    _required_field("order_id", BIGINT),
    _required_field("product_id", BIGINT),
    _required_field("qty_cartons", INT),
    _required_field("unit_price", MONEY),
    _required_field("unit_cost", MONEY),
)

DELIVERIES = _build_schema(
    _required_field("delivery_id", BIGINT),
    _required_field("order_id", BIGINT),
    _required_field("route", TEXT),
    _optional_field("dispatched_at", TIMESTAMP),
    _optional_field("planned_eta", TIMESTAMP),
    _optional_field("delivered_at", TIMESTAMP),
    _required_field("temp_excursion", BOOLEAN),
)

STORAGE_COSTS = _build_schema(
    _required_field("storage_cost_id", BIGINT),
    _required_field("cost_date", DATE),
    _required_field("product_id", BIGINT),
    _required_field("pallets_stored", DecimalType(10, 2)),
    _required_field("cost_per_pallet_day", MONEY),
)

ACCOUNTING_EXPORT = _build_schema(
    _required_field("source_file", TEXT),
    _required_field("source_row", INT),
    _optional_field("order_date", TEXT),
    _optional_field("customer_id", BIGINT),
    _optional_field("product", TEXT),
    _optional_field("qty_cartons", TEXT),
    _optional_field("unit_price", TEXT),
    _optional_field("unit_cost", TEXT),
    _optional_field("order_id", BIGINT),
)

REJECTS = _build_schema(
    _required_field("source_file", TEXT),
    _required_field("source_row", INT),
    _optional_field("order_date", DATE),
    _optional_field("customer_id", BIGINT),
    _optional_field("product", TEXT),
    _optional_field("qty_cartons", INT),
    _optional_field("unit_price", MONEY),
    _optional_field("unit_cost", MONEY),
    _optional_field("order_id", BIGINT),
    _optional_field("canon", TEXT),
    _optional_field("product_id", BIGINT),
    _required_field("reject_reason", TEXT),
    _optional_field("raw_order_date", TEXT),
    _optional_field("raw_qty_cartons", TEXT),
)

EXPORT_WORKBOOKS = _build_schema(
    _required_field("source_file", TEXT),
    _required_field("content", BinaryType()),
)

PRODUCT_SEARCHES = _build_schema(
    _required_field("search_id", BIGINT),
    _required_field("query_text", TEXT),
    _optional_field("embedding", VECTOR),
)

QUESTION_RUNS = _build_schema(
    _required_field("run_id", BIGINT),
    _required_field("asked_at", TIMESTAMP),
    _required_field("question", TEXT),
    _required_field("model", TEXT),
    _required_field("backend", TEXT),
    _optional_field("eval_case", TEXT),
    _optional_field("expected", DoubleType()),
    _optional_field("sql_statuses", ArrayType(INT)),
    _optional_field("sql_reply", TEXT),
    _optional_field("shown_columns", ArrayType(TEXT)),
    _optional_field("shown_rows", ArrayType(ArrayType(TEXT))),
    _optional_field("narration_statuses", ArrayType(INT)),
    _optional_field("narration_reply", TEXT),
)

_AUDIT_BASE_SCHEMA = _build_schema(
    _required_field("id", BIGINT),
    _required_field("asked_at", TIMESTAMP),
    _required_field("question", TEXT),
    _optional_field("generated_sql", TEXT),
)
AUDIT_SCHEMAS = {
    1: extend_schema(_AUDIT_BASE_SCHEMA, row_count=INT, error=TEXT),
    2: extend_schema(_AUDIT_BASE_SCHEMA, error=TEXT, model=TEXT, details=TEXT),
}
AUDIT_MERGED_SCHEMA = extend_schema(AUDIT_SCHEMAS[1], model=TEXT, details=TEXT)

TABLES = {
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "dates": DATES,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
    "deliveries": DELIVERIES,
    "storage_costs": STORAGE_COSTS,
    "accounting_export": ACCOUNTING_EXPORT,
    "export_workbooks": EXPORT_WORKBOOKS,
    "product_searches": PRODUCT_SEARCHES,
    "question_runs": QUESTION_RUNS,
    "query_audit": AUDIT_MERGED_SCHEMA,
}
DIMENSIONS = ("suppliers", "products", "customers")
FACTS = ("order_headers", "order_lines", "deliveries", "storage_costs")

# Export sheet columns, in the order the accounting system writes them.
EXPORT_COLUMNS = (
    "order_date",
    "customer_id",
    "product",
    "qty_cartons",
    "unit_price",
    "unit_cost",
    "order_id",
)

# Source and status assigned to every imported order; the export contains only completed sales.
IMPORT_SOURCE = "accounting_import"
IMPORT_STATUS = "fulfilled"

# Default values, applied only when the whole column is missing from a feed.
DEFAULTS = {
    "products": {"unit": "carton"},
    "order_headers": {"source": "system", "status": "fulfilled"},
    "deliveries": {"temp_excursion": False},
}


class ForeignKey(NamedTuple):
    """A constraint that `table.column` references the primary key of `parent`."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("products", "supplier_id", "suppliers"),
    ForeignKey("order_headers", "customer_id", "customers"),
    ForeignKey("order_headers", "order_date", "dates"),
    ForeignKey("order_lines", "order_id", "order_headers"),
    ForeignKey("order_lines", "product_id", "products"),
    ForeignKey("deliveries", "order_id", "order_headers"),
    ForeignKey("storage_costs", "cost_date", "dates"),
    ForeignKey("storage_costs", "product_id", "products"),
)


def primary_key(table: str) -> str:
    """Return the name of a warehouse table's primary key column."""
    return TABLES[table].names[0]
