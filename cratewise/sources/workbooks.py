"""Parallel reading and writing of spreadsheet export folders. Each workbook is a unit of work."""

import fnmatch
from collections.abc import Iterator, Sequence
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from cratewise.functions.parsing import parse_id
from cratewise.schemas import EXPORT_COLUMNS
from cratewise.sources import xlsx
from cratewise.sources.files import Folder, resolve_arrow_path, put_file

# Accounting export format: a sheet with this name and two banner rows above the header.
DEFAULT_SHEET = "Orders"
HEADER_ROW = 3
BANNER = ("Sales export", "One row per order line")
MAX_LINES = xlsx.MAX_SHEET_ROWS - HEADER_ROW

_CELLS_SCHEMA = pa.schema(
    [
        ("source_file", pa.string()),
        ("source_row", pa.int32()),
        *((name, pa.string()) for name in EXPORT_COLUMNS),
        ("error", pa.string()),
    ]
)
_BYTES_PER_TASK = 16 << 20
_ROWS_PER_BATCH = 10_000


def read_workbooks(
    spark: SparkSession,
    folder: str,
    sheet_name: str = DEFAULT_SHEET,
    pattern: str = "*.xlsx",
) -> DataFrame:
    """Read the export columns of every workbook under `folder` as strings, with relative path and row number.

    An invalid workbook produces a single row whose `error` is `unreadable`, `no_sheet` or `missing_column`.
    Tasks open the files directly, because Spark's `binaryFile` source silently skips empty files and
    names that start with an underscore, and both must be accounted for.
    """
    uri = Folder(spark, folder).uri
    filesystem, path = resolve_arrow_path(uri)
    files = [
        file
        for file in filesystem.get_file_info(
            arrow_fs.FileSelector(path, recursive=True)
        )
        if file.is_file and fnmatch.fnmatchcase(file.base_name.lower(), pattern.lower())
    ]
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        sum(file.size for file in files) // _BYTES_PER_TASK,
    )
    relative_paths = [file.path.removeprefix(f"{path}/") for file in files]
    files_df = spark.createDataFrame(
        pa.table({"name": pa.array(relative_paths, pa.string())})
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_filesystem, task_path = resolve_arrow_path(uri)
        for file_name in chain.from_iterable(
            batch["name"].to_pylist() for batch in batches
        ):
            with task_filesystem.open_input_file(f"{task_path}/{file_name}") as stream:
                content = stream.read()
            yield from _parse_workbook(file_name, content, sheet_name)

    num_partitions = max(1, min(len(files), target_partitions))
    return files_df.repartition(num_partitions, "name").mapInArrow(
        read_partition, from_arrow_schema(_CELLS_SCHEMA)
    )


def _parse_workbook(
    file_name: str, content: bytes, sheet_name: str
) -> list[pa.RecordBatch]:
    """Return a workbook's rows or a single error row. Rows are buffered, since corruption may only show at the end."""
    try:
        rows = xlsx.read_sheet(content, sheet_name)
        header = next(
            (cells for row_number, cells in rows if row_number == HEADER_ROW), {}
        )
        first_index_by_title = {
            title: column_index
            for column_index, title in sorted(header.items(), reverse=True)
        }
        column_indices = [first_index_by_title.get(title) for title in EXPORT_COLUMNS]
        records = (
            (file_name, row_number, *map(cells.get, column_indices), None)
            for row_number, cells in rows
            if not cells.keys().isdisjoint(column_indices)
        )
        batches = [
            _to_record_batch(chunk)
            for chunk in iter(lambda: list(islice(records, _ROWS_PER_BATCH)), [])
        ]
        error = "missing_column" if None in column_indices else None
    except xlsx.SheetNotFoundError:
        error = "no_sheet"
    except MemoryError:
        raise
    except Exception:
        # Corrupt files raise many different exception types from the zip, zlib and XML layers.
        error = "unreadable"
    return (
        [_to_record_batch([(file_name, None, *[None] * len(EXPORT_COLUMNS), error)])]
        if error
        else batches
    )


def _to_record_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=_CELLS_SCHEMA
    )


def to_accounting_export(cells_df: DataFrame) -> DataFrame:
    """Convert the rows of valid workbooks to the accounting export schema."""
    parsed_ids = {name: parse_id(col(name)) for name in ("customer_id", "order_id")}
    return cells_df.where(col("error").isNull()).drop("error").withColumns(parsed_ids)


def get_workbook_errors(cells_df: DataFrame) -> DataFrame:
    """Return the file name and error for each workbook that could not be read."""
    return cells_df.where(col("error").isNotNull()).select("source_file", "error")


def write_workbooks(
    lines_df: DataFrame,
    folder: str,
    sort_cols: Sequence[str],
    sheet_name: str = DEFAULT_SHEET,
    banner: tuple[str, str] = BANNER,
) -> DataFrame:
    """Write one file per `workbook` value. Each workbook must have at most `MAX_LINES` lines.

    Writing is lazy: files are created when the returned DataFrame of `workbook` and `line_count` is evaluated.
    """
    uri = Folder(lines_df.sparkSession, folder).create().uri

    def write_group(group: pa.Table) -> pa.Table:
        file_name = group["workbook"][0].as_py()
        sorted_group = group.sort_by(
            [(column, "ascending") for column in sort_cols]
        ).select(EXPORT_COLUMNS)
        row_batches = (
            zip(*batch.to_pydict().values())
            for batch in sorted_group.to_batches(_ROWS_PER_BATCH)
        )
        header_rows = [*([text] for text in banner), EXPORT_COLUMNS]
        put_file(
            uri,
            file_name,
            xlsx.write_sheet(
                sheet_name, chain(header_rows, chain.from_iterable(row_batches))
            ),
        )
        return pa.table({"workbook": [file_name], "line_count": [group.num_rows]})

    return (
        lines_df.withColumn("order_date", col("order_date").cast("string"))
        .select(*dict.fromkeys(["workbook", *sort_cols, *EXPORT_COLUMNS]))
        .groupBy("workbook")
        .applyInArrow(write_group, "workbook string, line_count bigint")
    )
