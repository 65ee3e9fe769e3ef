"""Load the accounting export as a full refresh, an upsert, or an append with new surrogate keys."""

import logging
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from cratewise import schemas
from cratewise.concurrency import run_concurrently
from cratewise.jobs.run_log import RunLog, logged_run
from cratewise.operators import cleaning, export_files
from cratewise.operators.ordering import assign_surrogate_keys, number_rows, get_max_key
from cratewise.operators.relational import as_lookup, sum_counts, union_all
from cratewise.sources import workbooks
from cratewise.sources.csv_files import read_csv, write_csv
from cratewise.sources.layouts import partition_by_key_range
from cratewise.sources.scratch import materialize, scratch_scope
from cratewise.sources.tables import Tables
from cratewise.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

REJECTS = "rejects"
FILE_VERDICTS_TABLE = "file_verdicts"
FAULTY_WORKBOOKS_TABLE = "faulty_workbooks"
MERGE_ACTIONS_TABLE = "merge_actions"

_MAX_UNMATCHED_NAMES_SHOWN = 10
_FILE_ORDER_KEY = ["order_id", "source_file"]
_LINEAGE_COLUMNS = {
    "order_headers": {"source_file": schemas.TEXT},
    "order_lines": {"source_file": schemas.TEXT, "source_row": schemas.INT},
}


@dataclass(frozen=True)
class ValidatedExport:
    """A cleaned and validated export: its tagged rows, per-file validation results and loadable orders."""

    rows: DataFrame
    verdicts: DataFrame
    orders: DataFrame
    last_line_no: int

    def lines(self, orders: DataFrame, *extra_columns: str) -> DataFrame:
        """Return the lines of `orders`, with their `extra_columns` and a `line_no` ordered by file and sheet row."""
        valid_rows = self.rows.filter(cleaning.is_valid_row())
        if extra_columns:
            order_rows = valid_rows.join(
                as_lookup(
                    orders.select(*_FILE_ORDER_KEY, "line_offset", *extra_columns)
                ),
                _FILE_ORDER_KEY,
            )
        else:
            order_rows = self._rows_of(orders, valid_rows)
        line_no = (col("line_offset") + col("source_row")).alias("line_no")
        return order_rows.select(
            line_no,
            *schemas.ORDER_LINES.names[1:],
            "source_file",
            "source_row",
            *extra_columns,
        )

    def _rows_of(self, orders: DataFrame, valid_rows: DataFrame) -> DataFrame:
        """Select the rows of `orders` by source file. Only partially selected files need an order-level semi join."""
        selected_counts = orders.groupBy("source_file", "line_offset").agg(
            F.sum("clean_rows").alias("taken")
        )
        is_fully_selected = (col("taken") == col("clean_rows")).alias("whole")
        files = selected_counts.join(self.verdicts.hint("merge"), "source_file").select(
            "source_file", "line_offset", is_fully_selected
        )
        files = as_lookup(materialize(files, "files"))
        rows = valid_rows.join(files, "source_file")
        partial_file_orders = (
            orders.join(files, "source_file")
            .filter(~col("whole"))
            .select(*_FILE_ORDER_KEY)
            .hint("merge")
        )
        return rows.filter("whole").unionByName(
            rows.filter(~col("whole")).join(
                partial_file_orders, _FILE_ORDER_KEY, "left_semi"
            )
        )


def receive(export: DataFrame, tables: Tables) -> ValidatedExport:
    """Parse an export once, validate its files against the dimensions, and select the latest file for each order.

    Each file is allocated a block of line numbers the size of its sheet row range, so only the file list
    needs a global sort, not the lines.
    """
    tagged_rows = cleaning.clean_rows(export, tables["products"])
    tagged_rows = tagged_rows.select(
        *schemas.REJECTS.names, cleaning.date_shape().alias("date_shape")
    )
    reject_only_columns = ("product", "canon", "raw_order_date", "raw_qty_cartons")
    rows = materialize(
        tagged_rows.withColumns(
            {
                name: when(~cleaning.is_valid_row(), col(name))
                for name in reject_only_columns
            }
        ),
        "export-rows",
    )
    file_orders = materialize(
        export_files.summarize_file_orders(rows, tables["customers"], tables.calendar),
        "file-orders",
    )
    row_span = col("last_row").cast("bigint") - col("first_row") + 1
    verdicts = export_files.verdicts(file_orders, tables["products"])
    numbered_files = number_rows(
        verdicts.withColumn("span", row_span), ["source_file"], amount="span"
    )
    accepted_files = numbered_files.rows.filter("accepted").select(
        "source_file", (col("running") - col("last_row")).alias("line_offset")
    )
    orders = materialize(
        export_files.get_latest_orders(file_orders, accepted_files), "orders"
    ).withColumns(
        {"source": lit(schemas.IMPORT_SOURCE), "status": lit(schemas.IMPORT_STATUS)}
    )
    return ValidatedExport(
        rows,
        numbered_files.rows.select(*verdicts.columns),
        orders,
        numbered_files.total,
    )


def log_summary(validated: ValidatedExport) -> dict[str, int]:
    """Log and return summary counts of the input rows and the loadable orders and lines."""
    file_stats = validated.verdicts.select("rows_in", "clean_rows", "accepted")
    order_stats = validated.orders.select("order_id", col("clean_rows").alias("lines"))
    summary = (
        union_all([file_stats, order_stats])
        .agg(
            sum_counts("rows_in").alias("rows_in"),
            sum_counts(col("rows_in") - col("clean_rows")).alias("quarantined"),
            sum_counts("clean_rows").alias("clean"),
            count_if(~col("accepted")).alias("refused_files"),
            count("order_id").alias("orders"),
            sum_counts("lines").alias("lines"),
            coalesce(F.max("order_id"), lit(0)).alias("largest_order_id"),
        )
        .first()
        .asDict()
    )
    log.info(
        "%(rows_in)d rows in: %(quarantined)d quarantined, %(clean)d clean; %(orders)d orders, %(lines)d lines out",
        summary,
    )
    if summary["refused_files"]:
        log.warning(
            "%d files were refused; the table %s says why",
            summary["refused_files"],
            FILE_VERDICTS_TABLE,
        )
    return summary


def _log_row_counts(run_log: RunLog, rows: DataFrame) -> None:
    """Log row counts by date format and reject reason. Both are low-cardinality, so the counts are safe to collect."""
    null_checks = {
        "unparsed_dates": col("order_date").isNull(),
        "unmatched_rows": col("product_id").isNull(),
    }
    group_counts = (
        rows.withColumns(null_checks)
        .groupBy("date_shape", "reject_reason", *null_checks)
        .count()
    )
    event_counts, reason_counts = Counter(), Counter()
    for group in group_counts.collect():
        status = "quarantined" if group.reject_reason else "clean_rows"
        events = [
            "rows_in",
            f"{group.date_shape}_dates",
            status,
            *(event for event in null_checks if group[event]),
        ]
        event_counts.update(dict.fromkeys(events, group["count"]))
        reason_counts[group.reject_reason] += group["count"]
    for event in (
        "rows_in",
        "iso_dates",
        "slash_dates",
        "other_dates",
        "quarantined",
        "clean_rows",
    ):
        run_log.add(event, event_counts[event])
    for event in null_checks:
        run_log.warn_of(event, event_counts[event])
    for reason in sorted(filter(None, reason_counts)):
        run_log.add("reject_reason", reason_counts[reason], reason)
    if event_counts["unmatched_rows"]:
        unmatched_names = (
            rows.filter(null_checks["unmatched_rows"])
            .groupBy("product")
            .count()
            .orderBy(desc("count"), "product")
        )
        log.warning(
            "the commonest unmatched product names: %s",
            dict(unmatched_names.take(_MAX_UNMATCHED_NAMES_SHOWN)),
        )


def stage_rejects(txn: Transaction, rows: DataFrame) -> None:
    """Filter tagged rows to the rejects and stage them as CSV, replacing those of the previous run."""
    write_csv(cleaning.get_rejected_rows(rows), txn.replace_folder(REJECTS))


def read_rejects(snapshot: Snapshot) -> DataFrame:
    """Read the rows quarantined by the most recent import."""
    return read_csv(snapshot.spark, snapshot.folder(REJECTS), schemas.REJECTS)


def quarantine(warehouse: Warehouse, export: DataFrame) -> Snapshot:
    """Publish an export's invalid rows for correction, without loading any orders."""
    txn = warehouse.draft()
    stage_rejects(txn, cleaning.clean_rows(export, txn["products"]))
    return txn.publish()


def prepare_order_tables(txn: Transaction, validated: ValidatedExport) -> None:
    """Add lineage columns and a shared partition spec to the order tables, and record the next available order ID."""
    for name, columns in _LINEAGE_COLUMNS.items():
        txn.add_columns(name, **columns)
    all_orders = union_all([txn["order_headers"], validated.orders])
    partition_spec = txn.stored["order_headers"].layout or partition_by_key_range(
        "order_id", all_orders
    )
    for name in _LINEAGE_COLUMNS:
        txn.lay_out(name, partition_spec)
    summary = log_summary(validated)
    txn.notes["last_import"] = summary
    txn.notes["next_order_id"] = max(
        _get_next_order_id(txn), summary["largest_order_id"] + 1
    )


def _get_next_order_id(txn: Transaction) -> int:
    return (
        txn.notes.get("next_order_id")
        or get_max_key(txn["order_headers"], "order_id") + 1
    )


def _ingest_export(
    txn: Transaction, export: DataFrame, run_log: RunLog
) -> ValidatedExport:
    validated = receive(export, txn)
    run_concurrently(
        txn.spark,
        lambda: stage_rejects(txn, validated.rows),
        lambda: txn.replace(FILE_VERDICTS_TABLE, validated.verdicts),
        lambda: prepare_order_tables(txn, validated),
        lambda: _log_row_counts(run_log, validated.rows),
    )
    run_log.warn_of("refused_files", txn.notes["last_import"]["refused_files"])
    return validated


def _rebuild_order_tables(
    txn: Transaction, export: DataFrame, run_log: RunLog
) -> Snapshot:
    for name in _LINEAGE_COLUMNS:
        txn.clear(name)
    txn.notes["next_order_id"] = 1
    validated = _ingest_export(txn, export, run_log)
    lines = validated.lines(validated.orders).withColumnRenamed(
        "line_no", "order_line_id"
    )
    txn.append_all({"order_headers": validated.orders, "order_lines": lines})
    txn.notes["next_line_id"] = validated.last_line_no + 1
    snapshot = txn.publish()
    run_log.add("orders_loaded", snapshot.notes["last_import"]["orders"])
    run_log.add("lines_loaded", snapshot.notes["last_import"]["lines"])
    return snapshot


@scratch_scope()
def import_orders(
    warehouse: Warehouse, export: DataFrame, log_level: int = logging.INFO
) -> Snapshot:
    """Rebuild the order header and line tables from an export. Each file's valid rows are accepted or rejected together.

    As in every import mode, log entries at or above `log_level` are appended to the warehouse's `run_log` table.
    """
    with logged_run(warehouse, log_level) as run_log:
        return _rebuild_order_tables(warehouse.draft(), export, run_log)


@scratch_scope()
def import_workbooks(
    warehouse: Warehouse,
    folder: str,
    pattern: str = "*.xlsx",
    allow_empty: bool = False,
    log_level: int = logging.INFO,
) -> Snapshot:
    """Rebuild the order tables from a folder of workbooks, like `import_orders`. Unreadable ones are reported and skipped.

    A folder with no readable rows would truncate the order tables, so it raises an error unless `allow_empty` is set.
    """
    with logged_run(warehouse, log_level) as run_log:
        txn = warehouse.draft()
        cells = materialize(
            workbooks.read_workbooks(warehouse.spark, folder, pattern=pattern), "cells"
        )
        export = workbooks.to_accounting_export(cells)
        if not allow_empty and export.isEmpty():
            raise FileNotFoundError(
                f"no readable workbook with orders matches {pattern} under {folder}"
            )
        txn.replace(FAULTY_WORKBOOKS_TABLE, workbooks.get_workbook_errors(cells))
        if error_count := txn[FAULTY_WORKBOOKS_TABLE].count():
            log.warning(
                "%d workbooks could not be read; the table %s says why",
                error_count,
                FAULTY_WORKBOOKS_TABLE,
            )
        return _rebuild_order_tables(txn, export, run_log)


def stage_upsert(
    txn: Transaction,
    validated: ValidatedExport,
    orders: DataFrame,
    partitions: set[str],
) -> None:
    """Stage an upsert of `orders` and their lines, rewriting only the given `partitions`.

    A line re-imported from the same file and sheet row keeps its ID, which makes the upsert idempotent.
    """
    headers = txn.read("order_headers", partitions)
    lines = txn.read("order_lines", partitions)
    next_line_id = (
        txn.notes.get("next_line_id")
        or get_max_key(txn["order_lines"], "order_line_id") + 1
    )
    line_key = ["order_id", "source_file", "source_row"]
    reimported_lines = lines.join(
        as_lookup(validated.verdicts.select("source_file")), "source_file", "left_semi"
    )
    new_lines = (
        validated.lines(orders)
        .join(
            as_lookup(reimported_lines.select(*line_key, "order_line_id")),
            line_key,
            "left",
        )
        .withColumn(
            "order_line_id",
            coalesce("order_line_id", col("line_no") + (next_line_id - 1)),
        )
    )
    upserted_order_ids = as_lookup(orders.select("order_id"))

    def upsert(name: str, existing_rows: DataFrame, new_rows: DataFrame) -> None:
        unchanged_rows = existing_rows.join(upserted_order_ids, "order_id", "left_anti")
        txn.replace(name, union_all([unchanged_rows, new_rows]), partitions)

    run_concurrently(
        txn.spark,
        lambda: upsert("order_headers", headers, orders),
        lambda: upsert("order_lines", lines, new_lines),
    )
    txn.notes["next_line_id"] = next_line_id + validated.last_line_no


@scratch_scope()
def upsert_orders(
    warehouse: Warehouse, export: DataFrame, log_level: int = logging.INFO
) -> Snapshot:
    """Upsert an export into the order tables. A matching order is replaced along with all of its lines."""
    with logged_run(warehouse, log_level) as run_log:
        txn = warehouse.draft()
        validated = _ingest_export(txn, export, run_log)
        partitions = txn.parts_for("order_headers", validated.orders)
        existing_orders = as_lookup(
            txn.read("order_headers", partitions).select(
                "order_id", lit("updated").alias("action")
            )
        )
        actions = (
            validated.orders.select("order_id")
            .join(existing_orders, "order_id", "left")
            .fillna({"action": "inserted"})
        )
        txn.replace(MERGE_ACTIONS_TABLE, actions)
        stage_upsert(txn, validated, validated.orders, partitions)
        return txn.publish()


def _stage_with_new_keys(txn: Transaction, validated: ValidatedExport) -> None:
    max_order_id = get_max_key(txn["order_headers"], "order_id")
    max_line_id = get_max_key(txn["order_lines"], "order_line_id")
    txn.add_columns("order_headers", source_order_ref=schemas.BIGINT)
    existing_refs = txn["order_headers"].select(
        col("source_order_ref").alias("order_id")
    )
    headers = assign_surrogate_keys(
        validated.orders.join(existing_refs, "order_id", "left_anti"),
        "new_id",
        ["order_id"],
        after=max_order_id,
    )
    lines = assign_surrogate_keys(
        validated.lines(headers, "new_id"),
        "order_line_id",
        ["line_no"],
        after=max_line_id,
    )
    key_columns = {"source_order_ref": col("order_id"), "order_id": col("new_id")}
    txn.append_all(
        {
            "order_headers": headers.withColumns(key_columns),
            "order_lines": lines.withColumns(key_columns),
        }
    )
    record_next_ids(txn)


@scratch_scope()
def append_with_new_keys(
    warehouse: Warehouse, export: DataFrame, log_level: int = logging.INFO
) -> Snapshot:
    """Append an export's orders with new surrogate keys, keeping the source order IDs as `source_order_ref`.

    Orders whose source ID has already been appended are skipped.
    """
    with logged_run(warehouse, log_level) as run_log:
        txn = warehouse.draft()
        _stage_with_new_keys(txn, _ingest_export(txn, export, run_log))
        return txn.publish()


def record_next_ids(txn: Transaction) -> None:
    """Record the next available order ID and line ID, each one above the staged maximum.

    The maximum rarely decreases, so the scan starts at the previous high-water mark, letting Parquet skip older rows.
    """
    for metadata_key, name in (
        ("next_order_id", "order_headers"),
        ("next_line_id", "order_lines"),
    ):
        rows = txn[name]
        key = schemas.primary_key(name)
        previous_next_id = txn.notes.get(metadata_key)
        max_id = (
            get_max_key(rows.filter(col(key) >= previous_next_id - 1), key)
            if previous_next_id
            else 0
        )
        txn.notes[metadata_key] = (max_id or get_max_key(rows, key)) + 1
