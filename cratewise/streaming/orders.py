"""Streaming jobs over export files, order lines and orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    lit,
)
from pyspark.sql.streaming import StreamingQuery

from cratewise.functions.times import utc_date, utc_midnight
from cratewise.jobs import imports
from cratewise.operators import cleaning, views
from cratewise.operators.relational import union_all
from cratewise.operators.sales import rollup_aggregates, aggregate_sales
from cratewise.sources.layouts import partition_by_key_range, partition_by_month
from cratewise.sources.scratch import materialize
from cratewise.sources.warehouse import Transaction, Warehouse
from cratewise.streaming.sink import RunningTotals, fold, start_idempotent_sink

QUARANTINE = "quarantine"
DAILY_MARGIN = "daily_margin"
UNSHIPPED_ORDERS = "unshipped_orders"
DISPATCH_DAYS = "dispatch_days"

DISPATCH_WITHIN_DAYS = 2


def import_orders(
    export: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert orders from complete export files. The greatest file name takes precedence, regardless of arrival order."""

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        incoming = imports.receive(batch_df, txn)
        txn.append_all(
            {
                QUARANTINE: cleaning.get_rejected_rows(incoming.rows),
                imports.FILE_VERDICTS_TABLE: incoming.verdicts,
            }
        )
        imports.prepare_order_tables(txn, incoming)
        partitions = txn.parts_for("order_headers", incoming.orders)
        existing_df = txn.read("order_headers", partitions).select(
            "order_id", col("source_file").alias("stored_file")
        )
        is_superseded = (col("stored_file") > col("source_file")).eqNullSafe(True)
        updates_df = incoming.orders.join(existing_df, "order_id", "left").filter(
            ~is_superseded
        )
        imports.stage_upsert(
            txn, incoming, materialize(updates_df, "orders"), partitions
        )

    return start_idempotent_sink(export, warehouse, "import_orders", stage_batch, every)


def _merge_reject_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id", "outcome").agg(
        F.sum("row_count").alias("row_count"), F.max("last_file").alias("last_file")
    )


REJECT_COUNTS = RunningTotals("reject_counts", _merge_reject_counts)


def count_rejects(
    export: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain running counts of each customer's export rows by outcome: `clean` or the reject reason."""

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        outcome = coalesce("reject_reason", lit("clean")).alias("outcome")
        file_counts_df = (
            cleaning.clean_rows(batch_df, txn["products"])
            .groupBy("customer_id", outcome, col("source_file").alias("last_file"))
            .agg(count("*").alias("row_count"))
        )
        REJECT_COUNTS.add(txn, file_counts_df)

    return start_idempotent_sink(
        export, warehouse, REJECT_COUNTS.name, stage_batch, every
    )


def daily_margin(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update revenue and margin by day, channel and category as order lines arrive.

    Each micro-batch is joined as a static DataFrame, because a stateful query would lose adaptive skew joins.
    Only the headers near the batch's order IDs are read.
    """
    group_keys = ("order_date", "channel", "category")

    def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(new_df)
            .groupBy(*group_keys)
            .agg(*rollup_aggregates())
        )

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        headers_df = txn.read_near("order_headers", batch_df, "order_id")
        totals_df = aggregate_sales(
            views.sales(txn.using(order_lines=batch_df, order_headers=headers_df)),
            *group_keys
        )
        fold(
            txn, DAILY_MARGIN, totals_df, partition_by_month("order_date"), merge_totals
        )

    return start_idempotent_sink(lines, warehouse, DAILY_MARGIN, stage_batch, every)


def unshipped_orders(
    headers: DataFrame,
    deliveries: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of orders with no dispatch between the start of their order date and their `deadline`.

    An order is inserted on arrival and deleted once a matching dispatch arrives. Dispatch dates are
    also persisted, since a delivery may arrive before its order.
    """
    deadline = utc_midnight(date_add("order_date", DISPATCH_WITHIN_DAYS)).alias(
        "deadline"
    )
    orders_df = headers.filter(col("status") != "cancelled").select(
        "order_id", "customer_id", "order_date", deadline
    )
    dispatches_df = deliveries.filter(col("dispatched_at").isNotNull()).select(
        "order_id", utc_date("dispatched_at").alias("dispatch_day")
    )

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        events_df = materialize(batch_df, "batch")
        is_order = col("dispatch_day").isNull()
        txn.declare(DISPATCH_DAYS, dispatches_df.schema)
        txn.declare(UNSHIPPED_ORDERS, orders_df.schema)
        partition_spec = txn.stored[UNSHIPPED_ORDERS].layout or partition_by_key_range(
            "order_id", events_df
        )
        for table_name in (DISPATCH_DAYS, UNSHIPPED_ORDERS):
            txn.lay_out(table_name, partition_spec)
        partitions = partition_spec.parts_of(events_df)
        dispatch_days_df = txn.read(DISPATCH_DAYS, partitions).unionByName(
            events_df.filter(~is_order).select(*dispatches_df.columns)
        )
        txn.replace(DISPATCH_DAYS, dispatch_days_df.distinct(), partitions)
        on_time_order_dates = array(
            *(
                date_sub("dispatch_day", offset)
                for offset in range(DISPATCH_WITHIN_DAYS)
            )
        )
        shipped_df = txn.read(DISPATCH_DAYS, partitions).withColumn(
            "order_date", explode(on_time_order_dates)
        )
        pending_df = txn.read(UNSHIPPED_ORDERS, partitions).unionByName(
            events_df.filter(is_order).select(*orders_df.columns)
        )
        txn.replace(
            UNSHIPPED_ORDERS,
            pending_df.join(shipped_df, ["order_id", "order_date"], "left_anti"),
            partitions,
        )

    return start_idempotent_sink(
        union_all([orders_df, dispatches_df]),
        warehouse,
        UNSHIPPED_ORDERS,
        stage_batch,
        every,
    )
