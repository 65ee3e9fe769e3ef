"""The tables of a text corpus, and the one rule by which every operator reads them."""

from collections.abc import Callable
from functools import wraps
from typing import Concatenate, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from cratewise.sources.scratch import create_scratch_folder, scratch_scope

Options = ParamSpec("Options")

MAX_BROADCAST_BYTES = 64 << 20

_ID_ROW_BYTES = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan `<name>.parquet` in a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Leave out rows without an id; of the rows that share an id, keep one with the greatest content.

    The ids are first checked by themselves, so that the usual table without repeats is never shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return rows
    whole = struct("*")
    chosen = max_by(whole, struct(content, to_json(whole)))
    return rows.groupBy(key).agg(chosen.alias("chosen")).select("chosen.*")


def to_valid_utf8(text: Column | str) -> Column:
    """A text with null taken as empty, and with U+FFFD for any bytes that are not UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_document_texts(documents: DataFrame) -> DataFrame:
    """One `doc_id` and `readable` `text` per document, chosen by `one_row_per_id`. Other columns are ignored."""
    rows = deduplicate_by_id(documents.select(col("doc_id").cast("long"), "text"))
    return rows.select("doc_id", to_valid_utf8("text").alias("text"))


def is_held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is in the fold that no model learns from, by the CRC-32 of its id as text."""
    return crc32(doc_id.cast("string").cast("binary")) % folds == fold


def broadcast_if_small(
    stored: DataFrame, row_bytes: Column | int = _ID_ROW_BYTES
) -> DataFrame:
    """Prepare a thin stored table for a join with texts, which then stay in place if it measures small enough.

    A table beyond `MAX_BROADCAST_BYTES` is left to an ordinary shuffle join.
    """
    size = stored.agg(F.sum(lit(row_bytes))).first()[0] or 0
    return broadcast(stored) if size <= MAX_BROADCAST_BYTES else stored


def settled(
    step: Callable[Concatenate[DataFrame, Options], DataFrame],
) -> Callable[Concatenate[DataFrame, Options], DataFrame]:
    """Make a step run at once and return a table on shared storage, freeing its scratch tables and shuffle files.

    For steps whose result is much smaller than what they move: later steps then need no disk for it,
    and a lost executor never sends them back to it.
    """

    @wraps(step)
    def run(
        frame: DataFrame, *args: Options.args, **kwargs: Options.kwargs
    ) -> DataFrame:
        spark = frame.sparkSession
        path = f"{create_scratch_folder(spark, step.__name__.strip('_'))}/rows"
        before = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            with scratch_scope():
                result = step(frame, *args, **kwargs)
                result.write.parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)
        return spark.read.schema(result.schema).parquet(path)

    return run
