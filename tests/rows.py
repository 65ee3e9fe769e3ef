"""Test row factories, with defaults for any fields a test does not specify."""

import datetime as dt
import json
from collections.abc import Callable, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from cratewise import schemas


def instant(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def make_vector(*leading_values: float | None) -> list[float | None]:
    return [*leading_values, *[0.0] * (schemas.EMBEDDING_DIM - len(leading_values))]


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if not isinstance(value, str):
        return value
    if pa.types.is_decimal(data_type):
        return Decimal(value)
    if pa.types.is_date(data_type):
        return dt.date.fromisoformat(value)
    return instant(value) if pa.types.is_timestamp(data_type) else value


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Decimals, dates and timestamps may be given as strings."""
    schema = pa.schema(
        field.with_nullable(True)
        for field in to_arrow_schema(schemas.TABLES[table_name])
    )
    return pa.table(
        [[_coerce_value(row.get(f.name), f.type) for row in rows] for f in schema],
        schema=schema,
    )


def make_df(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    for table_name in schemas.TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def apply_column_function(
    spark: SparkSession, function: Callable[..., Column], *columns: Sequence | pa.Array
) -> list:
    """Apply a column function and return its results in input order. Plain lists are treated as string columns."""
    arrays = {
        f"c{i}": c if isinstance(c, pa.Array) else pa.array(c, pa.string())
        for i, c in enumerate(columns)
    }
    input_df = spark.createDataFrame(
        pa.table({**arrays, "position": range(len(columns[0]))})
    ).repartition(1)
    result_df = input_df.select("position", function(*map(col, arrays)).alias("value"))
    return result_df.toArrow().sort_by("position")["value"].to_pylist()


def supplier_row(supplier_id: int, name: str = "Orchard") -> dict:
    return {"supplier_id": supplier_id, "supplier_name": name, "country": "Chile"}


def product_row(
    product_id: int,
    name: str | None = None,
    category: str = "Citrus",
    **overrides: object,
) -> dict:
    return {
        "product_id": product_id,
        "product_name": f"Fruit {product_id}" if name is None else name,
        "category": category,
        "supplier_id": 1,
        "unit": "tray",
        "shelf_life_days": 2,
        "default_unit_cost": "30.00",
        "default_unit_price": "40.00",
    } | overrides


def customer_row(
    customer_id: int,
    channel: str = "Wholesale",
    region: str = "South",
    city: str | None = None,
) -> dict:
    return {
        "customer_id": customer_id,
        "customer_name": "Shop",
        "channel": channel,
        "region": region,
        "city": city,
    }


def order_header_row(
    order_id: int, customer_id: int = 1, day: str = "2024-03-15", **overrides: object
) -> dict:
    defaults = {"source": "system", "status": "fulfilled"}
    return (
        {"order_id": order_id, "customer_id": customer_id, "order_date": day}
        | defaults
        | overrides
    )


def order_line_row(
    line_id: int,
    order_id: int = 1,
    product_id: int = 1,
    qty: int = 34,
    price: str = "40.00",
    cost: str = "30.00",
) -> dict:
    return dict(
        zip(
            schemas.ORDER_LINES.names, (line_id, order_id, product_id, qty, price, cost)
        )
    )


def delivery_row(
    delivery_id: int,
    order_id: int = 1,
    late: dt.timedelta | None = dt.timedelta(),
    **overrides: object,
) -> dict:
    row = {
        "delivery_id": delivery_id,
        "order_id": order_id,
        "route": "Harbour Circuit",
        "dispatched_at": instant("2024-03-15 06:00"),
        "planned_eta": instant("2024-03-15 12:00"),
        "temp_excursion": False,
    } | overrides
    return {
        "delivered_at": (
            None
            if late is None or not row["planned_eta"]
            else row["planned_eta"] + late
        )
    } | row


def stored(
    row_id: int,
    day: str,
    product_id: int = 1,
    pallets: str = "12.00",
    rate: str = "5.80",
) -> dict:
    return dict(
        zip(schemas.STORAGE_COSTS.names, (row_id, day, product_id, pallets, rate))
    )


def export_row(
    source_file: str, source_row: int, order_id: int | None = 100, **overrides: object
) -> dict:
    return {
        "source_file": source_file,
        "source_row": source_row,
        "order_id": order_id,
        "order_date": "2024-03-15",
        "customer_id": 1,
        "product": "Blood Orange",
        "qty_cartons": "10",
        "unit_price": "RM 63.76",
        "unit_cost": "40",
    } | overrides


def run(run_id: int, sql: str | None = None, **overrides: object) -> dict:
    """Build a question_runs row with a synthetic question and a synthetic recorded model response."""
    return {
        "run_id": run_id,
        "asked_at": "2025-01-31 23:30",
        "question": f"Question {run_id}?",
        "model": "large",
        "backend": "hosted",
        "sql_statuses": [200],
        "sql_reply": None if sql is None else json.dumps({"sql": sql}),
    } | overrides


def audit_record(
    record_id: int, asked_at: str = "2025-03-09 05:30", **overrides: object
) -> dict:
    return {"id": record_id, "asked_at": asked_at, "question": "How much?"} | overrides
