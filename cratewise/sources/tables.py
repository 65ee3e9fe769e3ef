"""A fixed set of named tables, each a list of folders read with a declared schema."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cratewise import schemas
from cratewise.calendars import Calendar
from cratewise.sources.files import Folder
from cratewise.sources.layouts import PartitionSpec


@dataclass(frozen=True)
class Segment:
    """An immutable Parquet folder. If `part` is None, it may contain rows from any partition of its table."""

    path: str
    part: str | None = None

    def may_hold(self, partitions: Collection[str] | None) -> bool:
        """Return whether this segment may contain rows from `partitions`. None means the whole table."""
        return partitions is None or self.part is None or self.part in partitions


@dataclass(frozen=True)
class StoredTable:
    """A table's read schema, its data segments, and the partition spec for new rows."""

    schema: StructType
    segments: tuple[Segment, ...] = ()
    layout: PartitionSpec | None = None


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


class Tables:
    """Named tables and their associated metadata (`notes`). `tables["products"]` returns a table scan."""

    def __init__(
        self,
        spark: SparkSession,
        stored: Mapping[str, StoredTable] | None = None,
        notes: Mapping[str, Any] | None = None,
    ):
        self.spark = spark
        self.stored = dict(stored or {})
        self.notes = dict(notes or {})
        self._frames: dict[str, DataFrame] = {}

    @staticmethod
    def in_folder(spark: SparkSession, path: str) -> "Tables":
        """Open the declared tables in a plain folder, each stored as a file or subfolder named `<table>.parquet`."""
        root = Folder(spark, path).uri
        return Tables(
            spark,
            {
                name: StoredTable(schema, (Segment(f"{root}/{name}.parquet"),))
                for name, schema in schemas.TABLES.items()
            },
        )

    @property
    def calendar(self) -> Calendar:
        """The calendar of valid dates for fact rows."""
        return (
            Calendar.parse(self.notes["calendar"])
            if "calendar" in self.notes
            else Calendar()
        )

    def using(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with some tables overridden by DataFrames, such as a batch of new order lines."""
        tables = Tables(self.spark, self.stored, self.notes)
        tables._frames = {**self._frames, **overrides}
        return tables

    def stored_bytes(self, name: str) -> int:
        """Return a table's size in bytes, or 0 if it is not stored."""
        segments = self.stored[name].segments if name in self.stored else ()
        return sum(Folder(self.spark, segment.path).size() for segment in segments)

    def parts_for(self, name: str, df: DataFrame) -> set[str] | None:
        """Return the table partitions that `df` maps to, or None (the whole table) if it is unpartitioned."""
        partition_spec = self.stored[name].layout
        return partition_spec.parts_of(df) if partition_spec else None

    def read_near(self, name: str, df: DataFrame, key_col: str) -> DataFrame:
        """Read the rows that could match `df` on `key_col`, pruning by partition and by key range."""
        min_key, max_key = df.agg(F.min(key_col), F.max(key_col)).first()
        return self.read(name, self.parts_for(name, df)).filter(
            col(key_col).between(min_key, max_key)
        )

    def __contains__(self, name: str) -> bool:
        return name in self.stored or name in self._frames

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Scan a table, or only the segments that may contain the given partitions."""
        if name in self._frames:
            return self._frames[name]
        if name not in self.stored:
            raise KeyError(f"no table named {name!r}; there are {sorted(self.stored)}")
        table = self.stored[name]
        paths = [
            segment.path for segment in table.segments if segment.may_hold(partitions)
        ]
        if not paths:
            return create_empty_df(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)
