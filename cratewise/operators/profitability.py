"""Profitability reports that combine fact tables of different grain.

Joining sales directly to storage rows would fan out both sides. The facts are unioned and aggregated
instead, which counts every row once and needs a single shuffle of partial sums.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from cratewise.calendars import month_start
from cratewise.functions.numbers import subtract_decimals, total
from cratewise.functions.times import is_on_time
from cratewise.operators import views
from cratewise.operators.relational import sum_counts, prepare_for_skew_join, union_all
from cratewise.sources.tables import Tables


def compare_margin_and_storage(
    sales: DataFrame, storage: DataFrame, group_col: str = "category"
) -> DataFrame:
    """Compare margin and storage cost for each group in either input, treating a missing side as 0."""
    return (
        union_all(
            [sales.select(group_col, "margin"), storage.select(group_col, "daily_cost")]
        )
        .groupBy(group_col)
        .agg(
            total("margin").alias("total_margin"),
            total("daily_cost").alias("total_storage_cost"),
        )
        .withColumn(
            "net_margin",
            subtract_decimals(col("total_margin"), col("total_storage_cost"), 2),
        )
    )


def join_fanout(
    sales: DataFrame,
    storage: DataFrame,
    join_key: str = "product_name",
    group_col: str = "category",
) -> DataFrame:
    """Measure how much a direct join of the two facts would inflate counts and sums, without running the join."""
    key_totals = (
        union_all(
            [
                sales.select(group_col, join_key, "margin"),
                storage.select(group_col, join_key, "daily_cost"),
            ]
        )
        .groupBy(group_col, join_key)
        .agg(
            count("margin").alias("sales"),
            count("daily_cost").alias("stored"),
            total("margin").alias("margin"),
            total("daily_cost", 4).alias("cost"),
        )
    )
    group_totals = key_totals.groupBy(group_col).agg(
        F.sum("sales").alias("sale_rows"),
        F.sum("stored").alias("storage_rows"),
        F.sum(col("sales") * col("stored")).alias("pair_rows"),
        total("margin").alias("true_margin"),
        total(col("margin") * col("stored")).alias("paired_margin"),
        total("cost", 4).alias("true_storage_cost"),
        total(col("cost") * col("sales"), 4).alias("paired_storage_cost"),
    )
    return group_totals.withColumns(
        {
            factor: try_divide(
                col(f"paired_{measure}").cast("double"),
                col(f"true_{measure}").cast("double"),
            )
            for factor, measure in (
                ("margin_factor", "margin"),
                ("storage_factor", "storage_cost"),
            )
        }
    )


def product_net_margin(tables: Tables) -> DataFrame:
    """Compute each product's monthly margin net of storage cost, with a running total by month."""
    sales = views.get_lines_in_calendar(tables).select(
        "product_id", month_start("order_date"), "qty_cartons", "margin"
    )
    storage = views.get_storage_in_calendar(tables).select(
        "product_id", month_start("cost_date"), "daily_cost"
    )
    running_window = Window.partitionBy("product_id").orderBy("month_start")
    return (
        union_all([sales, storage])
        .groupBy("product_id", "month_start")
        .agg(
            sum_counts("qty_cartons").alias("cartons"),
            total("margin").alias("margin"),
            total("daily_cost", 4).alias("storage_cost"),
        )
        .join(tables["products"].select("product_id"), "product_id")
        .withColumn(
            "net_margin", subtract_decimals(col("margin"), col("storage_cost"), 4)
        )
        .withColumn("running_net_margin", F.sum("net_margin").over(running_window))
    )


def supplier_scorecard(tables: Tables) -> DataFrame:
    """Return each supplier's revenue, margin and storage cost, plus revenue from breached and late orders."""
    is_late = ~is_on_time()
    flagged_orders = (
        tables["deliveries"]
        .filter(col("temp_excursion") | is_late)
        .groupBy("order_id")
        .agg(F.max("temp_excursion").alias("breached"), F.max(is_late).alias("late"))
    )
    headers = prepare_for_skew_join(
        tables["order_headers"].join(flagged_orders, "order_id", "left")
    )
    sales = views.get_lines_in_calendar(
        tables.using(order_headers=headers), "breached", "late"
    )
    facts = [
        tables["products"].select("supplier_id", "product_id"),
        views.with_product(sales, tables).select(
            "supplier_id", "revenue", "margin", "breached", "late"
        ),
        views.storage(tables).select("supplier_id", "daily_cost"),
    ]
    totals = (
        union_all(facts)
        .groupBy("supplier_id")
        .agg(
            count("product_id").alias("product_count"),
            total("revenue").alias("revenue"),
            total("margin").alias("margin"),
            total("daily_cost", 4).alias("storage_cost"),
            total(when(col("breached"), col("revenue"))).alias("breached_revenue"),
            total(when(col("late"), col("revenue"))).alias("late_revenue"),
        )
    )
    return (
        tables["suppliers"]
        .select("supplier_id", "supplier_name")
        .join(totals, "supplier_id", "left")
        .fillna(0)
    )
