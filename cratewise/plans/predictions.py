"""Backtests: each model is trained on data before a cutoff and predicts the remaining holdout period."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cratewise.jobs import predictions
from cratewise.sources.warehouse import open_tables, create_scratch_warehouse

TRAINING_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.UTC)


def breach_risk_model(
    spark: SparkSession, folder: str, cutoff: dt.datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the temperature breach probability of each shipment dispatched at or after `cutoff`."""
    warehouse = create_scratch_warehouse(open_tables(spark, folder), "deliveries")
    return predictions.score_breach_risk(warehouse, cutoff)[predictions.BREACH_SCORES]


def delivery_delay_model(
    spark: SparkSession, folder: str, cutoff: dt.datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual delay of each shipment dispatched at or after `cutoff`."""
    warehouse = create_scratch_warehouse(open_tables(spark, folder), "deliveries")
    return predictions.predict_delays(warehouse, cutoff)[predictions.DELAY_SCORES]


def demand_forecast(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Return forecast and actual cartons per category for the last `days` days of the calendar."""
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(
        tables, "order_lines", "order_headers", "customers", "products"
    )
    published = predictions.forecast_demand(
        warehouse, tables.calendar.last - dt.timedelta(days - 1), days
    )
    return published[predictions.DEMAND_FORECAST_TABLE].drop("baseline_cartons")
