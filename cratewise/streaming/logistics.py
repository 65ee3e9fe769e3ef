"""Streaming aggregations over deliveries and storage costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window
from pyspark.sql.streaming import StreamingQuery

from cratewise.functions.numbers import percent_of_total, total
from cratewise.functions.times import is_on_time, utc_date
from cratewise.operators import views
from cratewise.sources.layouts import partition_by_month
from cratewise.sources.warehouse import Transaction, Warehouse
from cratewise.streaming.sink import RunningTotals, fold, start_idempotent_sink

ROUTE_WINDOWS = "route_windows"


def route_windows(
    deliveries: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    window_days: int = 7,
) -> StreamingQuery:
    """Maintain late-delivery and temperature-breach counts per route over sliding windows starting each UTC midnight.

    The state store holds one row per route and day, regardless of the number of deliveries.
    """
    windowed_df = (
        deliveries.groupBy(
            "route", window("dispatched_at", f"{window_days} days", "1 day")
        )
        .agg(
            count("*").alias("delivery_count"),
            count(is_on_time()).alias("timed_count"),
            count_if(~is_on_time()).alias("late_count"),
            count_if("temp_excursion").alias("breach_count"),
        )
        .withColumn("window", utc_date("window.start"))
        .withColumnRenamed("window", "window_start")
        .withColumn(
            "breach_pct", percent_of_total(col("breach_count"), col("delivery_count"))
        )
    )

    def upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return existing_df.join(
            updates_df, ["route", "window_start"], "left_anti"
        ).unionByName(updates_df)

    def stage_batch(txn: Transaction, updates_df: DataFrame) -> None:
        fold(txn, ROUTE_WINDOWS, updates_df, partition_by_month("window_start"), upsert)

    return start_idempotent_sink(
        windowed_df, warehouse, ROUTE_WINDOWS, stage_batch, every
    )


def _merge_stock_levels(levels_df: DataFrame) -> DataFrame:
    """Merge partial stock levels. The window processes at most one row per product and day or batch."""
    is_latest = col("last_date") == F.max("last_date").over(
        Window.partitionBy("product_id")
    )
    return (
        levels_df.withColumn("pallets", when(is_latest, col("pallets")))
        .groupBy("product_id")
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum("pallets").cast("decimal(20,2)").alias("pallets"),
            F.sum("row_count").alias("row_count"),
            total("cost_to_date", 4).alias("cost_to_date"),
        )
    )


STOCK_LEVELS = RunningTotals("stock_levels", _merge_stock_levels)


def stock_levels(
    storage: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each product's pallet count on its latest date and its cumulative storage cost."""

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        daily_df = (
            views.get_storage_in_calendar(txn.using(storage_costs=batch_df))
            .groupBy("product_id", col("cost_date").alias("last_date"))
            .agg(
                F.sum("pallets_stored").alias("pallets"),
                count("*").alias("row_count"),
                F.sum("daily_cost").alias("cost_to_date"),
            )
        )
        STOCK_LEVELS.add(txn, daily_df.join(txn["products"], "product_id", "left_semi"))

    return start_idempotent_sink(
        storage, warehouse, STOCK_LEVELS.name, stage_batch, every
    )
