"""Export warehouse orders as Excel workbooks in the accounting format."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cratewise import schemas
from cratewise.operators.orders import assign_workbooks, flatten
from cratewise.sources import workbooks
from cratewise.sources.scratch import materialize, scratch_scope
from cratewise.sources.warehouse import Snapshot, Warehouse

WORKBOOKS = "workbooks"
WORKBOOK_LIST_TABLE = "workbook_list"


@scratch_scope()
def export_workbooks(
    warehouse: Warehouse,
    target_lines: int = 50_000,
    render: Callable[[DataFrame], DataFrame] | None = None,
) -> Snapshot:
    """Publish all order lines as a folder of workbooks, replacing the previous export.

    `render` optionally reformats the cells first; pass `sampling.with_format_defects` to generate import test data.
    """
    txn = warehouse.draft()
    flat_lines = materialize(flatten(txn), "flat-lines")
    lines = assign_workbooks(flat_lines, workbooks.MAX_LINES, target_lines)
    if render:
        lines = render(lines)
    manifest = workbooks.write_workbooks(
        lines, txn.replace_folder(WORKBOOKS), ["order_id", "order_line_id"]
    )
    txn.replace(WORKBOOK_LIST_TABLE, manifest)
    return txn.publish()


def read_exported_lines(snapshot: Snapshot) -> DataFrame:
    """Read the order lines from the published workbooks, cast to their warehouse types."""
    typed_columns = [
        col(name).cast(schemas.REJECTS[name].dataType)
        for name in schemas.EXPORT_COLUMNS
    ]
    cells = workbooks.read_workbooks(snapshot.spark, snapshot.folder(WORKBOOKS))
    # Product names are never null, so a blank cell represents an empty string.
    return cells.select(col("source_file").alias("workbook"), *typed_columns).fillna(
        {"product": ""}
    )
