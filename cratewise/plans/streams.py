"""Plans that replay full tables through the streaming jobs until all available input is processed."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cratewise.operators.orders import with_line_totals
from cratewise.sources.warehouse import Snapshot, open_tables, create_scratch_warehouse
from cratewise.streaming import logistics, orders, questions
from cratewise.streaming.sink import replay_table


def _run_stream_to_completion(
    spark: SparkSession,
    folder: str,
    job: Callable[..., StreamingQuery],
    *stream_tables: str,
    static: Sequence[str] = ()
) -> Snapshot:
    tables = open_tables(spark, folder)
    warehouse = create_scratch_warehouse(tables, *static)
    job(
        *(replay_table(tables, name) for name in stream_tables), warehouse
    ).awaitTermination()
    return warehouse.snapshot()


def stream_import_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming import and return the resulting orders with their line totals."""
    snapshot = _run_stream_to_completion(
        spark,
        folder,
        orders.import_orders,
        "accounting_export",
        static=["products", "customers"],
    )
    return with_line_totals(snapshot).select(
        "order_id",
        "source_file",
        "customer_id",
        "order_date",
        "line_count",
        "cartons",
        "revenue",
    )


def stream_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and rejected export rows per customer."""
    snapshot = _run_stream_to_completion(
        spark, folder, orders.count_rejects, "accounting_export", static=["products"]
    )
    return orders.REJECT_COUNTS.read(snapshot)


def stream_daily_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue and margin by day, channel and category."""
    static = ["order_headers", "customers", "products"]
    return _run_stream_to_completion(
        spark, folder, orders.daily_margin, "order_lines", static=static
    )[orders.DAILY_MARGIN]


def stream_unshipped_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that were not dispatched within two days."""
    return _run_stream_to_completion(
        spark, folder, orders.unshipped_orders, "order_headers", "deliveries"
    )[orders.UNSHIPPED_ORDERS]


def stream_delivery_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lateness and temperature breach metrics per route over seven-day sliding windows."""
    return _run_stream_to_completion(
        spark, folder, logistics.route_windows, "deliveries"
    )[logistics.ROUTE_WINDOWS]


def stream_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's latest stock level and cumulative storage cost."""
    snapshot = _run_stream_to_completion(
        spark, folder, logistics.stock_levels, "storage_costs", static=["products"]
    )
    return logistics.STOCK_LEVELS.read(snapshot)


def stream_screen_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per question run, accepted or refused, with its screening verdict."""
    snapshot = _run_stream_to_completion(
        spark, folder, questions.screen_questions, "question_runs"
    )
    return snapshot[questions.ACCEPTED_RUNS].unionByName(
        snapshot[questions.REFUSED_RUNS]
    )


def stream_audit_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Group each model's failures into episodes to identify outages."""
    return _run_stream_to_completion(
        spark, folder, questions.failure_episodes, "query_audit"
    )[questions.FAILURE_EPISODES]
