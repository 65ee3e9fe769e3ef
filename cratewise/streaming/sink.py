"""File stream sources and a sink that commits each micro-batch to a warehouse exactly once."""

import json
import threading
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cratewise import schemas
from cratewise.operators.relational import union_all
from cratewise.sources.files import Folder
from cratewise.sources.layouts import PartitionSpec
from cratewise.sources.scratch import materialize, scratch_scope
from cratewise.sources.tables import Tables
from cratewise.sources.warehouse import Transaction, Warehouse

_CHANGES_KEPT_APART = 100

# A warehouse supports one writer at a time, so an application's streams serialize their writes with a lock.
_WRITE_LOCKS: dict[str, threading.Lock] = {}


class CheckpointError(RuntimeError):
    """Raised when a stream's checkpoint differs from the one used to build its tables."""


def read_file_stream(
    spark: SparkSession, table: str, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the table's declared schema."""
    reader = spark.readStream.schema(schemas.TABLES[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def replay_table(tables: Tables, table: str) -> DataFrame:
    """Read a stored table as a stream, for backfills."""
    # The file source requires a directory or a glob, so a single-file table is passed as a glob.
    split_paths = (
        segment.path.rpartition("/") for segment in tables.stored[table].segments
    )
    return union_all(
        read_file_stream(tables.spark, table, f"{parent}/{{{name}}}")
        for parent, _, name in split_paths
    )


def start_idempotent_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    stage_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that stages each micro-batch and commits it together with its batch ID.

    After a restart Spark replays the last batch, and the ID shows whether it was already committed. Batch IDs
    are specific to a checkpoint, so a stream whose checkpoint was replaced raises `CheckpointError`.
    `every` is a trigger interval such as `"1 minute"`; without it the query stops after processing the available data.
    """
    batch_id_key = f"stream:{name}"
    query_id_key = f"stream_id:{name}"
    checkpoint_dir = f"{warehouse.root}/streams/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        txn = warehouse.draft()
        query_id = json.loads(
            Folder(warehouse.spark, checkpoint_dir).read_text("metadata")
        )["id"]
        if txn.notes.setdefault(query_id_key, query_id) != query_id:
            raise CheckpointError(
                f"the checkpoint {checkpoint_dir} was replaced; restore it, or start a new warehouse"
            )
        if batch_id <= txn.notes.get(batch_id_key, -1):
            # Force evaluation: a stateful query saves its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            stage_batch(txn, batch_df)
        txn.notes[batch_id_key] = batch_id
        txn.publish()

    def commit_batch_with_lock(batch_df: DataFrame, batch_id: int) -> None:
        with _WRITE_LOCKS.setdefault(warehouse.root, threading.Lock()):
            commit_batch(batch_df, batch_id)

    return (
        stream_df.writeStream.foreachBatch(commit_batch_with_lock)
        .outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def fold(
    txn: Transaction,
    name: str,
    new_df: DataFrame,
    layout: PartitionSpec,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the table partitions affected by `new_df` with `merge_fn(existing rows, new rows)`."""
    new_df = materialize(new_df, "batch")
    if name not in txn:
        txn.declare(name, new_df.schema)
    txn.lay_out(name, layout)
    partitions = layout.parts_of(new_df)
    txn.replace(name, merge_fn(txn.read(name, partitions), new_df), partitions)


class RunningTotals(NamedTuple):
    """A merge-on-read table of totals, for keys such as customer where every batch spans the whole key range.

    Each batch only appends its partial totals, and `combine` aggregates them by key at read time. The table is
    compacted after 100 batches.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]

    def add(self, txn: Transaction, delta_df: DataFrame) -> None:
        """Stage one batch's totals, compacting the table if it has too many segments."""
        txn.append(self.name, self.combine(delta_df))
        if len(txn.stored[self.name].segments) > _CHANGES_KEPT_APART:
            txn.replace(self.name, self.read(txn))

    def read(self, tables: Tables) -> DataFrame:
        """Return the current totals, one row per key."""
        return self.combine(tables[self.name])
