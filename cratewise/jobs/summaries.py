"""Incremental refresh of the monthly sales summary."""

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cratewise.calendars import month_start
from cratewise.operators import views
from cratewise.operators.sales import aggregate_sales
from cratewise.sources.layouts import partition_by_month
from cratewise.sources.tables import Tables
from cratewise.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

MONTHLY_SALES_TABLE = "monthly_sales"


def refresh_monthly_sales(
    warehouse: Warehouse, source: Tables, new_sales: DataFrame | None = None
) -> Snapshot:
    """Recompute from `source` each month with an `order_date` in `new_sales`, or all months if it is omitted.

    Other partitions are not rewritten. Affected partitions are overwritten rather than incremented, so the
    refresh is idempotent and also picks up corrected sales.
    """
    txn = warehouse.draft()
    months = None
    if new_sales is not None and MONTHLY_SALES_TABLE in txn:
        months = partition_by_month("order_date").parts_of(new_sales)
        source = _filter_to_months(source, months)
    summary_df = aggregate_sales(
        views.sales(source), month_start("order_date"), "channel", "category"
    )
    txn.declare(MONTHLY_SALES_TABLE, summary_df.schema)
    txn.lay_out(MONTHLY_SALES_TABLE, partition_by_month("month_start"))
    txn.replace(MONTHLY_SALES_TABLE, summary_df, months)
    txn.notes["refreshed_months"] = None if months is None else sorted(months)
    log.info(
        "monthly sales refreshed for %s months",
        "all" if months is None else len(months),
    )
    return txn.publish()


def _filter_to_months(source: Tables, months: set[str]) -> Tables:
    """Filter orders to the given months. The date and id range filters are redundant but enable file skipping."""
    month_starts = [dt.date.fromisoformat(month) for month in months]
    recent_df = source["order_headers"].filter(
        col("order_date") >= min(month_starts, default=dt.date.max)
    )
    headers_df = recent_df.filter(month_start("order_date").isin(month_starts))
    in_id_range = col("order_id").between(
        *headers_df.agg(F.min("order_id"), F.max("order_id")).first()
    )
    return source.using(
        order_headers=headers_df, order_lines=source["order_lines"].filter(in_id_range)
    )


def read_monthly_sales(snapshot: Snapshot) -> DataFrame:
    """Read the monthly summary, adding a `refreshed` flag for the months written by the latest refresh."""
    months = snapshot.notes["refreshed_months"]
    is_refreshed = (
        lit(True) if months is None else col("month_start").cast("string").isin(months)
    )
    return snapshot[MONTHLY_SALES_TABLE].withColumn("refreshed", is_refreshed)
