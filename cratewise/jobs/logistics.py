"""Append batches of deliveries and storage costs with new surrogate keys."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, count_if, lit, when

from cratewise import schemas
from cratewise.concurrency import run_concurrently
from cratewise.operators.ordering import assign_surrogate_keys, get_max_key
from cratewise.operators.quality import enforce_constraints, flag_broken_foreign_keys
from cratewise.operators.relational import union_all
from cratewise.sources.layouts import fact_layout
from cratewise.sources.scratch import materialize, scratch_scope
from cratewise.sources.warehouse import (
    Transaction,
    Snapshot,
    Warehouse,
    conform_to_schema,
)

log = logging.getLogger(__name__)

# Reject reason for each violated foreign key column. The first match takes precedence.
REJECT_REASONS = {
    "order_id": "unknown_order",
    "product_id": "unknown_product",
    "cost_date": "outside_calendar",
}


def quarantine_table_name(name: str) -> str:
    """Return the name of the table holding rejected `deliveries` or `storage_costs` rows and their `reason`."""
    return f"quarantined_{name}"


def _reject_reason() -> Column:
    return coalesce(
        *(
            when(array_contains("broken_columns", column), reason)
            for column, reason in REJECT_REASONS.items()
        )
    )


def _filter_new_rows(txn: Transaction, name: str, rows: DataFrame) -> DataFrame:
    """Return rows whose `source_id` has not been loaded or quarantined yet. The ID range filter enables file skipping."""
    existing_ids = union_all(
        txn[table].select("source_id")
        for table in (name, quarantine_table_name(name))
        if table in txn
    )
    in_id_range = col("source_id").between(
        *rows.agg(F.min("source_id"), F.max("source_id")).first()
    )
    return rows.join(existing_ids.filter(in_id_range), "source_id", "left_anti")


def _stage_batch(txn: Transaction, name: str, feed: DataFrame, batch: int) -> DataFrame:
    """Stage a feed's new rows in the target or quarantine table, and return them with their reject `reason`."""
    key = schemas.primary_key(name)
    feed = conform_to_schema(feed, schemas.TABLES[name], schemas.DEFAULTS.get(name, {}))
    enforce_constraints(txn.using(**{name: feed}), name)
    txn.add_columns(name, source_id=schemas.BIGINT, batch=schemas.INT)
    new_rows = _filter_new_rows(
        txn,
        name,
        feed.withColumnRenamed(key, "source_id").withColumn("batch", lit(batch)),
    )
    flagged_rows = materialize(
        flag_broken_foreign_keys(new_rows, name, txn).withColumn(
            "reason", _reject_reason()
        ),
        "judged",
    )
    flagged_rows = flagged_rows.drop("broken_columns")
    is_valid = col("reason").isNull()
    if not txn.stored[name].layout:
        txn.lay_out(name, fact_layout(name, union_all([txn[name], flagged_rows])))
    valid_rows = assign_surrogate_keys(
        flagged_rows.filter(is_valid),
        key,
        ["source_id"],
        after=get_max_key(txn[name], key),
    )
    txn.append_all(
        {name: valid_rows, quarantine_table_name(name): flagged_rows.filter(~is_valid)}
    )
    return flagged_rows


@scratch_scope()
def append_logistics(
    warehouse: Warehouse,
    deliveries: DataFrame,
    storage: DataFrame,
    batch: int | None = None,
) -> Snapshot:
    """Append one batch of deliveries and storage costs, quarantining rows with an unknown order, product or date.

    Each row keeps its original ID as `source_id` and is tagged with `batch` (default: the next batch number). Surrogate
    keys continue without gaps in `source_id` order. Previously processed IDs are skipped, so the load is idempotent.
    """
    txn = warehouse.draft()
    previous_batch = txn.notes.get("logistics_batch", 0)
    txn.notes["logistics_batch"] = batch = batch or previous_batch + 1
    feeds = {"deliveries": deliveries, "storage_costs": storage}
    flagged_feeds = run_concurrently(
        txn.spark, *(partial(_stage_batch, txn, *feed, batch) for feed in feeds.items())
    )
    is_loaded = col("reason").isNull()
    is_delivery = col("order_id").isNotNull()
    count_conditions = (
        is_loaded & is_delivery,
        is_loaded & col("temp_excursion"),
        is_loaded & ~is_delivery,
        ~is_loaded,
    )
    counts = union_all(flagged_feeds).agg(*map(count_if, count_conditions)).first()
    log.info(
        "%d deliveries with %d breaches and %d storage rows loaded; %d rows refused",
        *counts,
    )
    return (
        txn.publish()
        if any(counts) or not previous_batch
        else warehouse.snapshot(txn.version)
    )
