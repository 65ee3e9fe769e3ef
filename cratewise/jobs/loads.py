"""Full-table jobs: registering existing tables, full refreshes and compaction."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, size

from cratewise import schemas
from cratewise.calendars import Calendar
from cratewise.concurrency import run_concurrently
from cratewise.jobs.imports import record_next_ids
from cratewise.operators.ordering import assign_surrogate_keys
from cratewise.operators.quality import enforce_constraints, flag_broken_foreign_keys
from cratewise.operators.relational import resolve_name_to_key
from cratewise.sources.layouts import fact_layout
from cratewise.sources.scratch import materialize, scratch_scope
from cratewise.sources.tables import Tables
from cratewise.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

# Dependency order: each group has foreign keys only to earlier groups.
_TABLE_LOAD_ORDER = (
    ("suppliers", "customers"),
    ("products", "order_headers"),
    ("order_lines", "deliveries", "storage_costs"),
)


def register_tables(warehouse: Warehouse, source: Tables, *names: str) -> Snapshot:
    """Register existing tables as they are, preserving their keys and without copying data files."""
    txn = warehouse.draft()
    txn.clone(source, *names)
    # The next import recomputes these from the registered tables.
    txn.notes.update(next_order_id=None, next_line_id=None)
    return txn.publish()


def _stage_calendar(txn: Transaction, calendar: Calendar) -> None:
    txn.replace("dates", calendar.table(txn.spark))
    txn.notes["calendar"] = str(calendar)


def load_calendar(warehouse: Warehouse, calendar: Calendar) -> Snapshot:
    """Publish the date dimension, which sets the date range for this warehouse's views, reports and imports."""
    txn = warehouse.draft()
    _stage_calendar(txn, calendar)
    return txn.publish()


def _stage_dimension(txn: Transaction, name: str, feed: DataFrame) -> None:
    key = schemas.primary_key(name)
    txn.clear(name, schemas.extend_schema(schemas.TABLES[name], feed_id=schemas.BIGINT))
    txn.append(
        name,
        assign_surrogate_keys(
            feed.withColumn("feed_id", col(key).cast("bigint")), key, ["feed_id"]
        ),
    )


@scratch_scope()
def load_dimensions(
    warehouse: Warehouse,
    suppliers: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    calendar: Calendar | None = None,
) -> Snapshot:
    """Rebuild the dimensions from three feeds, truncate the fact tables and restart surrogate keys at 1.

    Keys are assigned in source ID order, and the source ID is kept as `feed_id`. Products reference their
    supplier by `supplier_name`. An unmatched name leaves a required foreign key null, which fails the load
    like any other not-null violation.
    """
    txn = warehouse.draft()
    run_concurrently(
        txn.spark,
        lambda: _stage_dimension(txn, "suppliers", suppliers),
        lambda: _stage_dimension(txn, "customers", customers),
        lambda: _stage_calendar(txn, calendar or txn.calendar),
    )
    _stage_dimension(
        txn,
        "products",
        resolve_name_to_key(products, txn["suppliers"], "supplier_name", "supplier_id"),
    )
    for name in schemas.FACTS:
        txn.clear(name)
    txn.notes.update(next_order_id=1, next_line_id=1)
    enforce_constraints(txn, *schemas.DIMENSIONS)
    log.info("dimensions rebuilt for %s", txn.calendar)
    return txn.publish()


def _truncate_table(txn: Transaction, name: str, incoming_rows: DataFrame) -> None:
    """Truncate a table. For a fact table, also set a partition spec suited to the incoming rows."""
    txn.clear(name)
    if name in schemas.FACTS:
        txn.lay_out(name, fact_layout(name, incoming_rows))


def reload_facts(warehouse: Warehouse, source: Tables) -> Snapshot:
    """Atomically replace all four fact tables. A duplicate key or a missing required value fails the load."""
    txn = warehouse.draft()

    def reload_table(name: str) -> None:
        _truncate_table(txn, name, source[name])
        txn.append(name, source[name])

    run_concurrently(
        txn.spark, *(partial(reload_table, name) for name in schemas.FACTS)
    )
    enforce_constraints(txn, *schemas.FACTS)
    record_next_ids(txn)
    log.info("facts reloaded")
    return txn.publish()


def refused(name: str) -> str:
    """Return the name of the quarantine table that `load_star_schema` uses for the given table."""
    return f"refused_{name}"


def _validate_and_stage(txn: Transaction, name: str, rows: DataFrame) -> None:
    flagged_rows = materialize(
        flag_broken_foreign_keys(rows.select(*schemas.TABLES[name].names), name, txn),
        "checked",
    )
    is_valid = size("broken_columns") == 0
    _truncate_table(txn, name, flagged_rows)
    txn.clear(refused(name), flagged_rows.schema)
    txn.append_all(
        {
            name: flagged_rows.filter(is_valid),
            refused(name): flagged_rows.filter(~is_valid),
        }
    )
    counts = flagged_rows.agg(
        count("*"), count_if(is_valid), count_if(~is_valid)
    ).first()
    log.info("%s: %d rows in, %d loaded, %d refused", name, *counts)


@scratch_scope()
def load_star_schema(warehouse: Warehouse, source: Tables) -> Snapshot:
    """Atomically replace the calendar and all seven tables, preserving IDs and enforcing referential integrity.

    A row is loaded only if the rows it references are. All other rows go unchanged to the quarantine table,
    `refused(name)`, with their `broken_columns`. A duplicate key or a missing required value fails the load.
    """
    txn = warehouse.draft()
    _stage_calendar(txn, source.calendar)
    for names in _TABLE_LOAD_ORDER:
        run_concurrently(
            txn.spark,
            *(partial(_validate_and_stage, txn, name, source[name]) for name in names),
        )
    enforce_constraints(txn, *schemas.DIMENSIONS, *schemas.FACTS, vectors=False)
    record_next_ids(txn)
    return txn.publish()


def compact(warehouse: Warehouse, *names: str) -> Snapshot:
    """Compact tables into well-sized files. Partition specs are kept, and unpartitioned fact tables get the default one."""
    txn = warehouse.draft()
    for name in names:
        if name in schemas.FACTS and not txn.stored[name].layout:
            txn.lay_out(name, fact_layout(name, txn[name]))
        txn.replace(
            name, txn[name] if txn.stored[name].layout else txn[name].hint("rebalance")
        )
    return txn.publish()
