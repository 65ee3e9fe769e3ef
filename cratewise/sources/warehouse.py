"""Atomic commits across multiple Parquet tables.

Every write goes to a new folder under `data/<table>/`. It becomes visible only when a numbered
manifest under `versions/` references it, so a job that fails midway does not affect readers. Nothing is
overwritten or deleted. A warehouse supports one writer at a time.
"""

import datetime as dt
import json
import threading
import uuid
from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DataType, StructType

from cratewise import schemas
from cratewise.concurrency import run_concurrently
from cratewise.sources.files import Folder
from cratewise.sources.layouts import PartitionSpec
from cratewise.sources.scratch import create_scratch_folder
from cratewise.sources.tables import Segment, StoredTable, Tables

_PARTITION_COLUMN = "table_part"
_PUBLISH_LOCK = threading.Lock()


class Snapshot(Tables):
    """The warehouse tables as of a specific version."""

    def __init__(
        self,
        warehouse: "Warehouse",
        version: int,
        stored: Mapping[str, StoredTable],
        notes: Mapping[str, Any],
    ):
        super().__init__(warehouse.spark, stored, notes)
        self.warehouse = warehouse
        self.version = version

    def folder(self, name: str) -> str:
        """Return this version's path for a set of non-Parquet files, such as the rejected rows."""
        return f"{self.warehouse.root}/{self.notes[f'folder:{name}']}"


class Transaction(Snapshot):
    """The uncommitted next version. It reads its own staged writes, so they can be validated before publishing."""

    def __init__(self, base: Snapshot):
        super().__init__(base.warehouse, base.version, base.stored, base.notes)

    def declare(self, name: str, schema: StructType) -> None:
        """Set a table's schema. Existing files are not rewritten, and columns they lack are read as null."""
        self.stored[name] = (
            replace(self.stored[name], schema=schema)
            if name in self
            else StoredTable(schema)
        )

    def lay_out(self, name: str, partition_spec: PartitionSpec) -> None:
        """Set the partition spec for future writes. Existing segments match every partition until rewritten."""
        table = self.stored[name]
        if table.layout != partition_spec:
            self.stored[name] = StoredTable(
                table.schema,
                tuple(Segment(segment.path) for segment in table.segments),
                partition_spec,
            )

    def add_columns(self, name: str, **columns: DataType) -> None:
        """Add nullable columns to a table, skipping existing ones. A missing table is created empty."""
        schema = self.stored[name].schema if name in self else schemas.TABLES[name]
        self.declare(name, schemas.extend_schema(schema, **columns))

    def clear(self, name: str, schema: StructType | None = None) -> None:
        """Reset a table to empty and unpartitioned, with the given schema or else its standard one."""
        self.stored[name] = StoredTable(schema or schemas.TABLES[name])

    def clone(self, source: Tables, *table_names: str) -> None:
        """Shallow-clone tables from `source`. The clones share its data files, which are immutable."""
        self.stored.update({name: source.stored[name] for name in table_names})

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows, matching columns by name and applying the table's partition spec."""
        if name not in self:
            self.declare(name, schemas.TABLES.get(name, df.schema))
        table = self.stored[name]
        new_segments = self._write(
            name,
            conform_to_schema(df, table.schema, schemas.DEFAULTS.get(name, {})),
            table.layout,
        )
        self.stored[name] = replace(table, segments=table.segments + new_segments)

    def append_all(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.append, name, df) for name, df in dfs_by_table.items()),
        )

    def replace(
        self, name: str, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the rows that `read(name, partitions)` returns with `df`. Other partitions are untouched."""
        if name in self:
            retained_segments = tuple(
                segment
                for segment in self.stored[name].segments
                if not segment.may_hold(partitions)
            )
            self.stored[name] = replace(self.stored[name], segments=retained_segments)
        self.append(name, df)

    def replace_folder(self, name: str) -> str:
        """Return a new path whose files replace the previous file set of this name on publish."""
        path = self.warehouse.new_folder(name)
        self.notes[f"folder:{name}"] = path.removeprefix(f"{self.warehouse.root}/")
        return path

    def publish(self) -> Snapshot:
        """Atomically commit all staged changes. Raises FileExistsError if the base snapshot is stale."""
        published = Snapshot(self.warehouse, self.version + 1, self.stored, self.notes)
        # A local rename overwrites its target, so lock to stop two threads from claiming the same version.
        with _PUBLISH_LOCK:
            self.warehouse.record(published)
        return published

    def _write(
        self, name: str, df: DataFrame, partition_spec: PartitionSpec | None
    ) -> tuple[Segment, ...]:
        path = self.warehouse.new_folder(name)
        if partition_spec is None:
            df.write.parquet(path)
            return (Segment(path),)
        # Unlike a repartition, a rebalance can split an oversized partition across several tasks.
        rebalanced_df = df.withColumn(
            _PARTITION_COLUMN, expr(partition_spec.part)
        ).hint("rebalance", _PARTITION_COLUMN)
        rebalanced_df.sortWithinPartitions(
            _PARTITION_COLUMN, *partition_spec.order
        ).write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return tuple(
            Segment(
                f"{path}/{entry}", unquote(entry.removeprefix(f"{_PARTITION_COLUMN}="))
            )
            for entry in Folder(self.spark, path).names()
            if entry.startswith(f"{_PARTITION_COLUMN}=")
        )


class Warehouse:
    """A folder of published versions. A folder that does not exist yet is treated as an empty warehouse."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._versions = Folder(spark, f"{root}/versions")
        self.root = self._versions.uri.removesuffix("/versions")

    def current_version(self) -> int:
        """Return the latest version number, or 0 if there is none.

        Versions are contiguous, so a binary search finds it without listing a long history.
        """
        low, high = 0, 1
        while self._versions.holds(_manifest_name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._versions.holds(_manifest_name(mid)):
                low = mid
            else:
                high = mid
        return low

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the tables as of `version`, by default the latest. The snapshot is isolated from later commits."""
        version = self.current_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self._versions.read_text(_manifest_name(version)))
        stored = {
            name: StoredTable(
                StructType.fromJson(table["schema"]),
                tuple(
                    Segment(self._absolute(path), partition)
                    for path, partition in table["segments"]
                ),
                (
                    PartitionSpec(spec[0], tuple(spec[1]))
                    if (spec := table.get("layout"))
                    else None
                ),
            )
            for name, table in manifest["tables"].items()
        }
        return Snapshot(self, version, stored, manifest["notes"])

    def draft(self) -> Transaction:
        """Start a transaction from the latest version."""
        return Transaction(self.snapshot())

    def new_folder(self, name: str) -> str:
        """Return a unique path for a single write to a table or file set."""
        return f"{self.root}/data/{name}/{dt.datetime.now(dt.UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:12]}"

    def record(self, snapshot: Snapshot) -> None:
        """Write a snapshot's manifest. Raises FileExistsError if another job published that version first."""
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                "segments": [
                    [s.path.removeprefix(f"{self.root}/"), s.part]
                    for s in table.segments
                ],
                "layout": table.layout,
            }
            for name, table in snapshot.stored.items()
        }
        manifest = json.dumps({"notes": snapshot.notes, "tables": tables})
        self._versions.create_text(_manifest_name(snapshot.version), manifest)

    def _absolute(self, path: str) -> str:
        return f"{self.root}/{path}" if path.startswith("data/") else path


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Any]
) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns get their default or null; nulls stay null."""
    existing_cols = set(df.columns)
    return df.select(
        *(
            (col(f.name) if f.name in existing_cols else lit(defaults.get(f.name)))
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        )
    )


def open_tables(spark: SparkSession, path: str) -> Tables:
    """Open the latest snapshot if `path` is a warehouse, otherwise its plain Parquet tables."""
    snapshot = Warehouse(spark, path).snapshot()
    return snapshot if snapshot.version else Tables.in_folder(spark, path)


def create_scratch_warehouse(source: Tables, *table_names: str) -> Warehouse:
    """Create a temporary warehouse with clones of `source` tables, for jobs that must not modify the originals."""
    warehouse = Warehouse(
        source.spark, create_scratch_folder(source.spark, "warehouse")
    )
    transaction = warehouse.draft()
    transaction.clone(source, *table_names)
    transaction.notes["calendar"] = str(source.calendar)
    transaction.publish()
    return warehouse
