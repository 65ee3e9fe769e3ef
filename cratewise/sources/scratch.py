"""Intermediate tables on shared storage, where they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cratewise.sources.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@cache
def _get_local_root() -> str:
    """Return a per-process temp folder for local sessions with no checkpoint directory. Their config is unchanged."""
    return f"file:{tempfile.mkdtemp(prefix='cratewise-')}"


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application or scope."""
    folder = TemporaryFolder(spark, _get_shared_root(spark), prefix)
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in a block or function on exit, invalidating DataFrames that read them."""
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    Parquet is used rather than `checkpoint()` because downstream steps then benefit from column
    pruning, and Spark picks their join strategies from the actual size instead of an estimate.
    """
    path = f"{create_scratch_folder(df.sparkSession, prefix)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
