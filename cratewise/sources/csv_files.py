"""Spreadsheet-compatible CSV that round-trips losslessly."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Cells may contain line breaks, so files are not splittable; this limit keeps each read task small.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new folder. Nulls are written as empty cells and empty strings as a pair of quotes."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, failing on any row that does not match the schema."""
    # With the default `nullValue` (the empty string), quoted empty cells would also be read as null.
    null_sentinel = uuid.uuid4().hex
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "nullValue": null_sentinel,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)
