"""Delivery performance, cold storage and net margin reports."""

from pyspark.sql import DataFrame, SparkSession

from cratewise.operators import deliveries, profitability, stock, views
from cratewise.sources.warehouse import open_tables


def delivery_performance_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every shipment with its delay, punctuality and breach; also registered as `v_delivery_performance`."""
    return views.register(open_tables(spark, folder), views.DELIVERIES_VIEW)


def delivery_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean delay, on-time rate and breach rate, overall and by region, channel and route."""
    return deliveries.compute_kpis(
        views.delivery_performance(open_tables(spark, folder))
    )


def breach_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rank regions by temperature breach rate."""
    return deliveries.rank_by_breach_rate(
        views.delivery_performance(open_tables(spark, folder))
    )


def on_time_by_grace(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the on-time rate for grace periods of 0, 1, 2 and 4 hours."""
    return deliveries.compute_on_time_by_grace(
        views.delivery_performance(open_tables(spark, folder))
    )


def delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of delivery delay, by route and overall."""
    return deliveries.delay_percentiles(
        views.delivery_performance(open_tables(spark, folder))
    )


def storage_cost_view(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return `v_storage_cost`: storage cost per product and day."""
    return views.register(open_tables(spark, folder), views.STORAGE_VIEW)


def storage_cost_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute storage cost overall and by category, product and month."""
    return stock.compute_cost_totals(open_tables(spark, folder))


def product_day_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stock level of every product on every calendar day."""
    return stock.build_daily_series(open_tables(spark, folder))


def storage_at_rate_card(spark: SparkSession, folder: str) -> DataFrame:
    """Compare billed storage cost with the rate card, by category and month."""
    return stock.compare_to_rate_card(views.storage(open_tables(spark, folder)))


def stock_past_shelf_life(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive in-stock days that exceed the product's shelf life."""
    return stock.find_runs_past_shelf_life(open_tables(spark, folder))


def margin_and_storage_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compare margin with storage cost for each category."""
    tables = open_tables(spark, folder)
    return profitability.compare_margin_and_storage(
        views.sales(tables), views.storage(tables)
    )


def join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much fan-out would distort totals if sales were joined directly to storage on product name."""
    tables = open_tables(spark, folder)
    return profitability.join_fanout(views.sales(tables), views.storage(tables))


def product_net_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each product's monthly margin covers its storage cost."""
    return profitability.product_net_margin(open_tables(spark, folder))


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report each supplier's revenue, margin, storage cost and revenue affected by delivery issues."""
    return profitability.supplier_scorecard(open_tables(spark, folder))
