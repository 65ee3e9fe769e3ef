"""Sales, customer and margin reports."""

from pyspark.sql import DataFrame, SparkSession

from cratewise.calendars import Calendar
from cratewise.functions.text import contains_ignoring_case
from cratewise.jobs.loads import load_calendar
from cratewise.operators import orders, sales, views
from cratewise.operators.ordering import number_rows
from cratewise.operators.relational import filter_equal
from cratewise.schemas import IMPORT_SOURCE
from cratewise.sources.warehouse import open_tables, create_scratch_warehouse


def sales_margin_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return `v_sales_margin`: sales joined to their calendar, customer and product attributes."""
    return views.register(open_tables(spark, folder), views.SALES_VIEW)


def top_margin_channel_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten channel and category pairs by all-time margin."""
    return sales.rank_by_margin(views.sales(open_tables(spark, folder), any_date=True))


def sales_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute totals and margin percentage by channel, region and category, including all subtotals."""
    return sales.build_segment_cube(views.sales(open_tables(spark, folder)))


def sales_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compute totals by month, quarter and year, with prior-year revenue for comparison."""
    return sales.compute_period_totals(sales.order_totals(open_tables(spark, folder)))


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's value and margin, which are not stored in the order header."""
    return sales.order_totals(open_tables(spark, folder))


def sales_slice(spark: SparkSession, folder: str, **filters: object) -> DataFrame:
    """Apply equality filters to the sales view. Defaults to wholesale citrus in the South."""
    filters = filters or {
        "channel": "Wholesale",
        "region": "South",
        "category": "Citrus",
    }
    return filter_equal(
        views.sales_margin(open_tables(spark, folder)), **filters
    ).select(
        "order_line_id",
        "order_id",
        "order_date",
        "city",
        "product_name",
        "qty_cartons",
        "revenue",
        "margin",
    )


def search_by_substring(
    spark: SparkSession,
    folder: str,
    product_name: str = "orange",
    brand: str = "ko",
    city: str = "PORT",
    route: str = "circuit",
) -> DataFrame:
    """Find products, brands, cities and routes in the views by case-insensitive substring match."""
    tables = open_tables(spark, folder)
    sales_matches = sales.find_substring_matches(
        views.sales(tables), product_name=product_name, brand=brand, city=city
    )
    return sales_matches.unionByName(
        sales.find_substring_matches(views.delivery_performance(tables), route=route)
    )


def product_names_sold(
    spark: SparkSession, folder: str, text: str = "orange"
) -> DataFrame:
    """Count and list the distinct products sold in each channel whose name contains `text`."""
    tables = open_tables(spark, folder)
    return sales.list_products_by_channel(
        views.sales(tables),
        tables["customers"],
        contains_ignoring_case("product_name", text),
    )


def customer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by revenue and compute the cumulative revenue share."""
    return sales.compute_customer_concentration(open_tables(spark, folder))


def distinct_buyers_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct customer and product counts by category and month, with totals."""
    return sales.estimate_distinct_buyers(views.sales(open_tables(spark, folder)))


def orders_by_source_region(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by source and customer region."""
    tables = open_tables(spark, folder)
    return orders.count_by_source_and_region(
        tables["order_headers"], tables["customers"]
    )


def orders_with_region(
    spark: SparkSession, folder: str, source: str = IMPORT_SOURCE
) -> DataFrame:
    """Return orders from the given source with the customer's region, for shipment planning."""
    tables = open_tables(spark, folder)
    orders_df = orders.with_region(
        filter_equal(tables["order_headers"], source=source), tables["customers"]
    )
    return orders_df.select("order_id", "order_date", "region")


def flat_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize order lines with header fields and product names, matching the accounting system's layout."""
    return orders.flatten(open_tables(spark, folder))


def date_dimension(
    spark: SparkSession, folder: str, calendar: Calendar | None = None
) -> DataFrame:
    """Write the date dimension and read it back with daily order counts. Defaults to the folder's calendar."""
    tables = open_tables(spark, folder)
    published = load_calendar(
        create_scratch_warehouse(tables), calendar or tables.calendar
    )
    return orders.count_by_day(published["dates"], tables["order_headers"])


def product_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Join products to their suppliers and number the rows by product name."""
    tables = open_tables(spark, folder)
    detail_columns = (
        "product_name",
        "category",
        "brand",
        "supplier_id",
        "supplier_name",
        "country",
    )
    catalogue_df = (
        tables["products"]
        .join(tables["suppliers"], "supplier_id")
        .select("product_id", *detail_columns)
    )
    return number_rows(catalogue_df, ["product_name", "product_id"]).rows.select(
        "product_id", "position", *detail_columns
    )
