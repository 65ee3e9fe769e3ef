"""Order-level operators: source lineage, daily counts and the denormalized export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    format_string,
    lit,
    when,
)

from cratewise import schemas
from cratewise.functions.numbers import int_div
from cratewise.operators.ordering import number_rows
from cratewise.operators.relational import as_lookup
from cratewise.operators.sales import aggregate_sales
from cratewise.operators.views import line_amounts
from cratewise.sources.layouts import partition_by_key_range
from cratewise.sources.scratch import materialize
from cratewise.sources.tables import Tables


def with_region(
    headers: DataFrame, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the customer's region to each order. A left join keeps orders whose customer is unknown."""
    return headers.join(customers.select("customer_id", "region"), "customer_id", how)


def count_by_source_and_region(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order counted by provenance and region, which is null for an unknown customer."""
    return (
        with_region(headers, customers, "left")
        .groupBy("source", "region")
        .agg(
            count("*").alias("order_count"),
            count_if(col("status") == "cancelled").alias("cancelled_count"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
    )


def count_by_day(dates: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the daily order count to the date dimension."""
    counts = headers.groupBy(col("order_date").alias("date")).agg(
        count("*").alias("order_count")
    )
    return dates.join(counts, "date", "left").fillna({"order_count": 0})


def with_line_totals(tables: Tables) -> DataFrame:
    """Add `line_count`, `cartons` and `revenue` totals to each order header, using 0 for orders without lines."""
    line_totals = aggregate_sales(
        tables["order_lines"].withColumns(line_amounts()), "order_id"
    ).drop("margin")
    return (
        tables["order_headers"]
        .join(line_totals, "order_id", "left")
        .fillna(0, ["line_count", "cartons", "revenue"])
    )


def get_imported_lines(tables: Tables) -> DataFrame:
    """Return imported order lines with their header columns, source file and source row."""
    headers = tables["order_headers"].select(*schemas.ORDER_HEADERS.names)
    return (
        tables["order_lines"]
        .join(as_lookup(headers), "order_id")
        .select(
            "source_file",
            "source_row",
            "order_line_id",
            *headers.columns,
            *schemas.ORDER_LINES.names[2:]
        )
    )


def flatten(tables: Tables) -> DataFrame:
    """Denormalize order lines into the accounting export schema, plus `order_line_id`.

    Lines without a matching order or product are dropped.
    """
    return (
        tables["order_lines"]
        .join(
            tables["order_headers"].select("order_id", "customer_id", "order_date"),
            "order_id",
        )
        .join(
            tables["products"].select(
                "product_id", col("product_name").alias("product")
            ),
            "product_id",
        )
        .select("order_line_id", *schemas.EXPORT_COLUMNS)
    )


def _assign_workbook_stems(
    lines: DataFrame, orders: DataFrame, month: Column
) -> DataFrame:
    """Add the workbook filename `stem` and `oversized` flag of each line's order.

    A workbook holds consecutive orders from one month, so a range join on its min and max order id avoids shuffling
    the lines. The id ranges are binned by key range, so each line is compared only with ranges near its order id.
    """
    # Fall back to an equi-join if an order id appears in several months. Such an id maps to several workbooks,
    # and joining on the line's month would match only one of them.
    if not orders.groupBy("order_id").count().filter(col("count") > 1).isEmpty():
        return lines.join(orders.select("order_id", "stem", "oversized"), "order_id")
    key_range = expr(partition_by_key_range("order_id", orders).part)
    join_keys = {"_month": coalesce(month, lit("")), "_key_range": key_range}
    id_ranges = (
        orders.withColumns(join_keys | {"_month": coalesce("month", lit(""))})
        .groupBy(*join_keys, "stem", "oversized")
        .agg(F.min("order_id").alias("_first"), F.max("order_id").alias("_last"))
    )
    return (
        lines.withColumns(join_keys)
        .join(as_lookup(materialize(id_ranges, "workbook-spans")), list(join_keys))
        .filter(col("order_id").between(col("_first"), col("_last")))
        .select(*lines.columns, "stem", "oversized")
    )


def assign_workbooks(lines: DataFrame, capacity: int, target: int) -> DataFrame:
    """Assign each flattened line to a single-month `workbook` of about `target` lines and at most `capacity`.

    Orders are sorted and batched by cumulative line count, splitting at an order boundary about every `target`
    lines. An order larger than `target` gets its own workbook and is split only if it exceeds `capacity`.
    """
    if 2 * target > capacity:
        raise ValueError(
            "a workbook may run to twice the target, which must fit the capacity"
        )
    month = col("order_date").cast("string").substr(1, 7)
    size = col("size")
    is_oversized = col("oversized")
    order_sizes = lines.groupBy(month.alias("month"), "order_id").agg(
        count("*").alias("size")
    )
    orders = number_rows(order_sizes, ["month", "order_id"], "size")
    shared_stem = format_string(
        "orders_%s_%06d", "month", int_div(col("running") - size, target)
    )
    single_order_stem = format_string("orders_%s_order_%d", "month", "order_id")
    stem = when(size <= target, shared_stem).otherwise(single_order_stem)
    assigned = _assign_workbook_stems(
        lines,
        orders.rows.withColumns({"stem": stem, "oversized": size > capacity}),
        month,
    )
    if orders.total > capacity and not orders.rows.filter(size > capacity).isEmpty():
        oversized = number_rows(
            assigned.filter(is_oversized), ["order_id", "order_line_id"]
        ).rows
        chunk_stem = format_string(
            "%s_%06d", "stem", int_div(col("position") - 1, target)
        )
        assigned = assigned.filter(~is_oversized).unionByName(
            oversized.withColumn("stem", chunk_stem).drop("position")
        )
    return assigned.select(
        concat("stem", lit(".xlsx")).alias("workbook"), *lines.columns
    )
