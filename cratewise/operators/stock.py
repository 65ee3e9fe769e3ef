"""Stock levels and storage cost.

Product-level reports aggregate storage rows before any join or window, so each product contributes at
most one row per calendar day, regardless of skew in the input.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    first,
    lead,
    lit,
    row_number,
    sequence,
    unix_date,
    when,
)

from cratewise.calendars import month_start
from cratewise.functions.numbers import subtract_decimals, lookup_rate, total
from cratewise.operators import views
from cratewise.operators.relational import (
    sum_counts,
    label_subtotals,
    aggregate_with_subtotals,
)
from cratewise.schemas import MONEY
from cratewise.sources.tables import Tables

# Storage list price per pallet-day by category, with a default for unlisted categories.
RATE_CARD = {
    "Citrus": Decimal("3.20"),
    "Berries": Decimal("5.80"),
    "Pome": Decimal("3.00"),
    "Tropical": Decimal("3.60"),
}
DEFAULT_RATE = Decimal("3.50")


def _storage_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        total("pallets_stored").alias("pallet_days"),
        total("daily_cost", 4).alias("cost"),
    ]


def compute_cost_totals(tables: Tables) -> DataFrame:
    """Compute storage cost overall and by category, product and month, rounding only the final totals."""
    monthly = (
        views.get_storage_in_calendar(tables)
        .groupBy("product_id", month_start("cost_date"))
        .agg(*_storage_aggregates())
    )
    subtotals = aggregate_with_subtotals(
        views.with_product(monthly, tables),
        [("category",), ("product_id",), ("month_start",)],
        sum_counts("row_count").alias("row_count"),
        total("pallet_days").alias("pallet_days"),
        total("cost").alias("total_cost"),
    )
    month = col("month_start").cast("string").substr(1, 7)
    labels = label_subtotals(
        category=col("category"), product=col("product_id"), month=month
    )
    return subtotals.select(*labels, "row_count", "pallet_days", "total_cost")


def compare_to_rate_card(
    storage: DataFrame,
    rates: Mapping[str, Decimal] = RATE_CARD,
    default_rate: Decimal = DEFAULT_RATE,
) -> DataFrame:
    """Compare billed storage cost with the rate card cost for each category and month."""
    card_rate = lookup_rate(col("category"), rates, default_rate).cast(MONEY)
    card_cost = (col("pallet_days") * card_rate).cast("decimal(38,4)")
    return (
        storage.groupBy("category", month_start("cost_date"))
        .agg(*_storage_aggregates())
        .select(
            "category",
            "month_start",
            card_rate.alias("card_rate"),
            "pallet_days",
            col("cost").alias("billed_cost"),
            card_cost.alias("card_cost"),
            subtract_decimals(col("cost"), card_cost, 4).alias("difference"),
        )
    )


def build_daily_series(tables: Tables) -> DataFrame:
    """Build a dense daily series of pallets per product, filling calendar days without stock with 0.

    Each row is exploded into its own date and the missing dates before the next row, so the
    product-by-day grid is generated in the final stage and never shuffled.
    """
    calendar = tables.calendar
    storage = views.get_storage_in_calendar(tables).select(
        "product_id", "cost_date", "pallets_stored"
    )
    first_day_rows = tables["products"].select(
        "product_id", lit(calendar.first).alias("cost_date"), lit(True).alias("known")
    )
    product_window = Window.partitionBy("product_id").orderBy("cost_date")
    fill_end_date = coalesce(
        date_sub(lead("cost_date").over(product_window), 1), lit(calendar.last)
    )
    pallets = when(col("stock_date") == col("cost_date"), col("pallets")).otherwise(0)
    return (
        storage.unionByName(first_day_rows, allowMissingColumns=True)
        .groupBy("product_id", "cost_date")
        .agg(
            total("pallets_stored").cast("decimal(20,2)").alias("pallets"),
            F.max("known").alias("known"),
        )
        .withColumns(
            {"until": fill_end_date, "known": first("known").over(product_window)}
        )
        .filter("known")
        .withColumn(
            "stock_date", explode(sequence(unix_date("cost_date"), unix_date("until")))
        )
        .withColumn("stock_date", date_from_unix_date("stock_date"))
        .select(
            "product_id",
            "stock_date",
            pallets.alias("pallets"),
            (pallets > 0).alias("in_stock"),
        )
    )


def find_runs_past_shelf_life(tables: Tables) -> DataFrame:
    """Find runs of consecutive in-stock days that exceed the product's shelf life."""
    in_stock_days = (
        views.get_storage_in_calendar(tables)
        .groupBy("product_id", "cost_date")
        .agg(*_storage_aggregates())
        .filter(col("pallet_days") > 0)
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    run_id = unix_date("cost_date") - row_number().over(
        Window.partitionBy("product_id").orderBy("cost_date")
    )
    runs = (
        in_stock_days.withColumn("run", run_id)
        .groupBy("product_id", "run")
        .agg(
            F.min("cost_date").alias("first_date"),
            F.max("cost_date").alias("last_date"),
            count("*").cast("int").alias("days"),
            total("cost", 4).alias("total_cost"),
        )
    )
    return (
        views.with_product(runs, tables)
        .filter(col("days") > col("shelf_life_days"))
        .select(
            "product_id",
            "first_date",
            "last_date",
            "days",
            "shelf_life_days",
            "total_cost",
        )
    )
