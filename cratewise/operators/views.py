"""The three reporting views, and the fact table joins shared by the views and reports.

No join uses a broadcast hint, because the customer and product dimensions grow over time. Adaptive query
execution broadcasts a side when runtime statistics show it is small, and otherwise splits skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cratewise import schemas
from cratewise.calendars import day_attributes
from cratewise.functions.times import GRACE_HOURS, delay_hours, is_on_time
from cratewise.sources.tables import Tables

SALES_VIEW = "v_sales_margin"
DELIVERIES_VIEW = "v_delivery_performance"
STORAGE_VIEW = "v_storage_cost"

# Spark preserves the written join order. A customers table above this size will not be broadcast, so it is
# joined to the headers first, which saves one shuffle of the much larger order lines table.
SMALL_DIMENSION_BYTES = 32 << 20

BASE_TABLES = ("customers", "products", *schemas.FACTS)

# Ordered columns of each view. The first column is the primary key.
VIEW_COLUMNS = {
    SALES_VIEW: (
        "order_line_id order_id order_date year quarter month month_name channel region city category "
        "product_name brand qty_cartons unit_price unit_cost revenue cost margin"
    ).split(),
    DELIVERIES_VIEW: (
        "delivery_id order_id order_date region channel route dispatched_at planned_eta delivered_at "
        "delay_hours on_time temp_excursion"
    ).split(),
    STORAGE_VIEW: (
        "storage_cost_id cost_date year month month_name product_id product_name category pallets_stored "
        "cost_per_pallet_day daily_cost"
    ).split(),
}


def line_amounts() -> dict[str, Column]:
    """Return expressions for an order line's unrounded `revenue`, `cost` and `margin`."""
    cartons = col("qty_cartons")
    price = col("unit_price")
    cost = col("unit_cost")
    return {
        "revenue": price * cartons,
        "cost": cost * cartons,
        "margin": (price - cost) * cartons,
    }


def daily_cost() -> Column:
    """Return the expression for a storage row's unrounded cost."""
    return col("pallets_stored") * col("cost_per_pallet_day")


def join_customer_lines(tables: Tables, *header_columns: str) -> DataFrame:
    """Inner join order lines of any date to their header and customer, including any extra `header_columns`."""
    lines = tables["order_lines"].select(*schemas.ORDER_LINES.names)
    headers = tables["order_headers"].select(
        "order_id", "customer_id", "order_date", *header_columns
    )
    customers = tables["customers"].select("customer_id", "channel", "region", "city")
    if tables.stored_bytes("customers") <= SMALL_DIMENSION_BYTES:
        return lines.join(headers, "order_id").join(customers, "customer_id")
    return lines.join(headers.join(customers, "customer_id"), "order_id")


def with_product(facts: DataFrame, tables: Tables) -> DataFrame:
    """Add product attributes to `facts`, dropping rows with no matching product."""
    attributes = ("product_name", "category", "brand", "supplier_id", "shelf_life_days")
    return facts.join(
        tables["products"].select("product_id", *attributes), "product_id"
    )


def sales(tables: Tables, any_date: bool = False) -> DataFrame:
    """Return order lines that have a matching order, customer and product, with their amounts.

    Filters to the calendar range unless `any_date` is set. Includes cancelled orders, returns and duplicate lines.
    """
    lines = with_product(join_customer_lines(tables), tables).withColumns(
        line_amounts()
    )
    return lines if any_date else lines.filter(tables.calendar.covers("order_date"))


def get_lines_in_calendar(tables: Tables, *header_columns: str) -> DataFrame:
    """Return `join_customer_lines` rows in the calendar range with their amounts, including unknown products."""
    lines = join_customer_lines(tables, *header_columns)
    return lines.filter(tables.calendar.covers("order_date")).withColumns(
        line_amounts()
    )


def get_storage_in_calendar(tables: Tables) -> DataFrame:
    """Return storage rows in the calendar range with their `daily_cost`, including unknown products."""
    return (
        tables["storage_costs"]
        .filter(tables.calendar.covers("cost_date"))
        .withColumn("daily_cost", daily_cost())
    )


def storage(tables: Tables) -> DataFrame:
    """Return `get_storage_in_calendar` rows that have a matching product, with its attributes."""
    return with_product(get_storage_in_calendar(tables), tables)


def _as_sales_view(joined: DataFrame) -> DataFrame:
    return joined.withColumns(line_amounts() | day_attributes("order_date")).select(
        *VIEW_COLUMNS[SALES_VIEW]
    )


def _as_delivery_view(joined: DataFrame, grace_hours: float = GRACE_HOURS) -> DataFrame:
    timing_columns = {"delay_hours": delay_hours(), "on_time": is_on_time(grace_hours)}
    return joined.withColumns(timing_columns).select(*VIEW_COLUMNS[DELIVERIES_VIEW])


def _as_storage_view(joined: DataFrame) -> DataFrame:
    return joined.withColumns(
        {"daily_cost": daily_cost(), **day_attributes("cost_date")}
    ).select(*VIEW_COLUMNS[STORAGE_VIEW])


def sales_margin(tables: Tables) -> DataFrame:
    """Build `v_sales_margin`: one row per sales line."""
    return _as_sales_view(sales(tables))


def delivery_performance(tables: Tables, grace_hours: float = GRACE_HOURS) -> DataFrame:
    """`v_delivery_performance`: one row per shipment whose order and customer exist, of any date."""
    joined = (
        tables["deliveries"]
        .join(
            tables["order_headers"].select("order_id", "customer_id", "order_date"),
            "order_id",
        )
        .join(
            tables["customers"].select("customer_id", "channel", "region"),
            "customer_id",
        )
    )
    return _as_delivery_view(joined, grace_hours)


def storage_cost(tables: Tables) -> DataFrame:
    """Build `v_storage_cost`: one row per storage record, normally one per product and day."""
    return _as_storage_view(storage(tables))


VIEW_BUILDERS = {
    SALES_VIEW: sales_margin,
    DELIVERIES_VIEW: delivery_performance,
    STORAGE_VIEW: storage_cost,
}
VIEW_PROJECTIONS = {
    SALES_VIEW: _as_sales_view,
    DELIVERIES_VIEW: _as_delivery_view,
    STORAGE_VIEW: _as_storage_view,
}


def join_view_tables(tables: Tables, name: str) -> DataFrame:
    """Join a view's base tables for materialization, omitting the columns that `VIEW_PROJECTIONS` derives.

    No query filters are pushed into these joins and every side grows over time, so all use sort-merge joins.
    """
    products = (
        tables["products"]
        .select("product_id", "product_name", "category", "brand")
        .hint("merge")
    )
    if name == STORAGE_VIEW:
        return (
            get_storage_in_calendar(tables)
            .select(*schemas.STORAGE_COSTS.names)
            .join(products, "product_id")
            .drop("brand")
        )
    customers = (
        tables["customers"]
        .select("customer_id", "channel", "region", "city")
        .hint("merge")
    )
    headers = tables["order_headers"].select("order_id", "customer_id", "order_date")
    orders = headers.join(customers, "customer_id").drop("customer_id").hint("merge")
    if name == DELIVERIES_VIEW:
        return (
            tables["deliveries"]
            .select(*schemas.DELIVERIES.names)
            .join(orders, "order_id")
            .drop("city")
        )
    lines = (
        tables["order_lines"]
        .select(*schemas.ORDER_LINES.names)
        .join(orders, "order_id")
    )
    return (
        lines.filter(tables.calendar.covers("order_date"))
        .join(products, "product_id")
        .drop("product_id")
    )


def build_all_views(tables: Tables) -> dict[str, DataFrame]:
    """Build all three views, keyed by view name."""
    return {name: builder(tables) for name, builder in VIEW_BUILDERS.items()}


def register(tables: Tables, name: str) -> DataFrame:
    """Build a view and register it as a temp view in the tables' Spark session."""
    view = VIEW_BUILDERS[name](tables)
    view.createOrReplaceTempView(name)
    return view
