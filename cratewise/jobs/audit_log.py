"""Jobs that append to the audit log and migrate its schema."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from cratewise import schemas
from cratewise.operators.ordering import assign_surrogate_keys, get_max_key
from cratewise.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

AUDIT_LOG_TABLE = "query_audit"
AUDITED_RUNS_TABLE = "audited_runs"
CURRENT_SCHEMA_VERSION = max(schemas.AUDIT_SCHEMAS)


def _stage_current_schema(txn: Transaction) -> None:
    txn.declare(AUDIT_LOG_TABLE, schemas.AUDIT_SCHEMAS[CURRENT_SCHEMA_VERSION])
    txn.notes["audit_layout"] = CURRENT_SCHEMA_VERSION


def migrate(warehouse: Warehouse) -> Snapshot:
    """Add `model` and `details` to the audit log schema and drop `row_count`. No-op if already migrated.

    This is a metadata-only change: Parquet resolves columns by name, so no data files are rewritten.
    """
    txn = warehouse.draft()
    if txn.notes.get("audit_layout") == CURRENT_SCHEMA_VERSION:
        log.info("the audit log already has layout %d", CURRENT_SCHEMA_VERSION)
        return warehouse.snapshot(txn.version)
    _stage_current_schema(txn)
    return txn.publish()


def roll_back(warehouse: Warehouse) -> Snapshot:
    """Revert `migrate`. The log is rewritten so that dropped values cannot reappear from older files."""
    txn = warehouse.draft()
    if txn.notes.get("audit_layout") != CURRENT_SCHEMA_VERSION:
        log.info("the audit log has not been migrated")
        return warehouse.snapshot(txn.version)
    records = txn[AUDIT_LOG_TABLE]
    txn.clear(AUDIT_LOG_TABLE, schemas.AUDIT_SCHEMAS[1])
    txn.append(AUDIT_LOG_TABLE, records)
    txn.notes["audit_layout"] = 1
    return txn.publish()


def stage_records(txn: Transaction, answers: DataFrame) -> None:
    """Stage an audit record for each unaudited run, containing its statement and column names, or its error.

    Result values are never stored. The table of audited runs is updated in the same transaction as the log.
    """
    _stage_current_schema(txn)
    if AUDITED_RUNS_TABLE in txn:
        answers = answers.join(txn[AUDITED_RUNS_TABLE], "run_id", "left_anti")
    is_answered = col("error").isNull()
    details = to_json(struct(lit("sql").alias("kind"), "columns"))
    records = answers.select(
        "run_id",
        "asked_at",
        "question",
        "model",
        "error",
        when(is_answered, col("statement")).alias("generated_sql"),
        when(is_answered, details).alias("details"),
    )
    keyed_records = assign_surrogate_keys(
        records,
        "id",
        ["asked_at", "run_id"],
        after=get_max_key(txn[AUDIT_LOG_TABLE], "id"),
    )
    txn.append_all(
        {
            AUDIT_LOG_TABLE: keyed_records,
            AUDITED_RUNS_TABLE: keyed_records.select(
                "run_id", col("id").alias("audit_id")
            ),
        }
    )
