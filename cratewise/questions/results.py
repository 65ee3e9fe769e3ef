"""Write and read query results, preserving column types and row order.

Each result is stored at `<folder>/<schema hash>/result_id=<id>`. Columns are renamed to `cell_0`, `cell_1` and so on,
since the original names may contain duplicates. Results with the same column types can therefore be read in one scan.

An *outcome* is a result's metadata: its `result_folder`, `columns`, `column_types`, `result_schema` and `row_count`.
"""

import hashlib
import json
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    CalendarIntervalType,
    DataType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from cratewise.functions.text import as_display_text, as_text, row_text
from cratewise.operators.relational import prepare_for_skew_join, union_all
from cratewise.sources.tables import create_empty_df

CellRenderer = Callable[[Column, DataType], Column]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33
_TEXT_ROW_SCHEMA = "result_folder string, place bigint, cells array<string>"


def write_result(result: DataFrame, folder: str, result_id: str) -> dict:
    """Write a result and return its outcome, including `figure`: the first cell of a single-row result, if numeric."""
    # Parquet does not support calendar intervals, so they are the only type cast to string.
    data_types = [
        StringType() if f.dataType == CalendarIntervalType() else f.dataType
        for f in result.schema
    ]
    schema = StructType(
        [StructField(f"cell_{i}", data_type) for i, data_type in enumerate(data_types)]
    )
    path = f"{folder}/{hashlib.sha256(schema.json().encode()).hexdigest()[:16]}/result_id={result_id}"
    numeric_value = (
        col("cell_0")
        if data_types and isinstance(data_types[0], NumericType)
        else lit(None)
    )
    observation = Observation()
    (
        result.toDF(*schema.names)
        .select(
            *(col(f.name).cast(f.dataType) for f in schema),
            monotonically_increasing_id().alias("place"),
        )
        .observe(
            observation,
            count("*").alias("rows"),
            F.max(numeric_value.cast("double")).alias("number"),
        )
        .write.parquet(path)
    )
    metrics = observation.get
    return {
        "result_folder": path,
        "columns": result.columns,
        "column_types": [
            re.sub(r"\([0-9,]+\)", "", dtype) for _, dtype in result.dtypes
        ],
        "result_schema": schema.json(),
        "row_count": metrics["rows"],
        "figure": metrics["number"] if metrics["rows"] == 1 else None,
    }


def _scan_result(
    spark: SparkSession, folder: str, result_schema: str, *partition_cols: str
) -> tuple[DataFrame, StructType]:
    cell_schema = StructType.fromJson(json.loads(result_schema))
    extra_fields = [
        StructField("place", LongType()),
        *(StructField(name, StringType()) for name in partition_cols),
    ]
    return (
        spark.read.schema(StructType([*cell_schema, *extra_fields])).parquet(folder),
        cell_schema,
    )


def read_result(spark: SparkSession, outcome: Row) -> DataFrame:
    """Read a stored result with its original column names, types and row order."""
    rows, cell_schema = _scan_result(
        spark, outcome["result_folder"], outcome["result_schema"]
    )
    return rows.orderBy("place").select(*cell_schema.names).toDF(*outcome["columns"])


def read_text_rows(outcomes: DataFrame, render: CellRenderer = as_text) -> DataFrame:
    """Read the outcomes' results, including sibling partitions, as `result_folder`, `place` and string `cells`."""
    spark = outcomes.sparkSession

    def scan_as_text(folder: str, result_schema: str) -> DataFrame:
        rows, cell_schema = _scan_result(spark, folder, result_schema, "result_id")
        text_cols = [
            make_valid_utf8(render(col(field.name), field.dataType))
            for field in cell_schema
        ]
        return rows.select(
            concat(lit(f"{folder}/result_id="), "result_id").alias("result_folder"),
            "place",
            array(*text_cols).cast("array<string>").alias("cells"),
        )

    non_empty = outcomes.filter(col("row_count") > 0)
    sources = non_empty.select(
        regexp_replace("result_folder", "/[^/]*$", ""), "result_schema"
    ).distinct()
    scans = [scan_as_text(*source) for source in sources.toLocalIterator()]
    return union_all(
        [create_empty_df(spark, StructType.fromDDL(_TEXT_ROW_SCHEMA)), *scans]
    )


def with_positions(rows: DataFrame) -> DataFrame:
    """Add a consecutive, 1-based `position` per result to `read_text_rows` output, using row counts per write task."""
    rows = rows.withColumn("task", shiftright("place", _ROW_BITS))
    preceding_tasks = (
        Window.partitionBy("result_folder")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = rows.groupBy("result_folder", "task").count()
    offsets = counts.select(
        "result_folder",
        "task",
        zeroifnull(F.sum("count").over(preceding_tasks)).alias("before"),
    )
    position = col("before") + col("place").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    numbered = rows.join(
        prepare_for_skew_join(offsets), ["result_folder", "task"]
    ).withColumn("position", position)
    return numbered.drop("task", "before", "place")


def _join_outcomes(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join rows to outcomes, retaining outcomes with no rows. Unlike an outer join, this can split a skewed result."""
    has_rows = (col("row_count") > 0).eqNullSafe(True)
    return union_all(
        [
            rows.join(outcomes.filter(has_rows), "result_folder"),
            outcomes.filter(~has_rows),
        ]
    )


def list_result_rows(outcomes: DataFrame) -> DataFrame:
    """Return each result row as a line of text with its statement, plus one row per empty or failed statement."""
    succeeded = col("error").isNull()
    return _join_outcomes(read_text_rows(outcomes, as_display_text), outcomes).select(
        "statement",
        when(~succeeded, "failed")
        .when(col("row_count") == 0, "empty")
        .otherwise("rows")
        .alias("outcome"),
        when(succeeded, row_text(col("columns"))).alias("header"),
        when(col("row_count") > 0, row_text(col("cells"))).alias("row_text"),
    )


def _format_four_decimals(value: Column, data_type: DataType) -> Column:
    return as_display_text(
        value, data_type, 0 if isinstance(data_type, IntegralType) else 4
    )


def get_rows_by_statement(answers: DataFrame) -> DataFrame:
    """Return the rows of each distinct stored result in `answers`, with the number of runs that used it.

    Non-integral numbers have four decimal places. An empty result yields one row, with position 0 and no cells.
    """
    group_cols = (
        "statement",
        "result_folder",
        "columns",
        "column_types",
        "result_schema",
        "row_count",
    )
    outcomes = (
        answers.filter(col("row_count").isNotNull())
        .groupBy(*group_cols)
        .agg(count("*").alias("run_count"))
    )
    rows = with_positions(read_text_rows(outcomes, _format_four_decimals))
    return _join_outcomes(rows, outcomes).select(
        "statement",
        "run_count",
        zeroifnull("position").alias("position"),
        col("columns").alias("column_names"),
        "column_types",
        coalesce("cells", array()).alias("cells"),
    )
