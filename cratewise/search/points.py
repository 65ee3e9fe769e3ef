"""Conversion of embeddings to points, the vector representation used by the search jobs.

A point has an `id`, a `vector` packed as float32 bytes (far cheaper than an array to shuffle and
transfer through Arrow), and a `fingerprint` that is equal for vectors with the same direction.
"""

import hashlib
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, col
from pyspark.sql.types import BinaryType

from cratewise.schemas import EMBEDDING_DIM, extend_schema

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

# A batch of this size takes 1.5 MB in double precision.
VECTORS_PER_BATCH = 512


def slice_batches(batches: Iterable[Rows]) -> Iterator[Rows]:
    """Yield slices of up to `VECTORS_PER_BATCH` rows, so task memory is independent of Spark's batch size."""
    for batch in batches:
        for start in range(0, len(batch), VECTORS_PER_BATCH):
            yield batch.slice(start, VECTORS_PER_BATCH)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length, in double precision."""
    matrix_f64 = matrix.astype(np.float64)
    return matrix_f64 / np.sqrt((matrix_f64 * matrix_f64).sum(axis=1, keepdims=True))


def to_unit_vectors(points: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Unpack points into a matrix with one unit vector per row."""
    packed = b"".join(points["vector"].to_pylist())
    return l2_normalize(np.frombuffer(packed, np.float32).reshape(-1, EMBEDDING_DIM))


def to_points(
    df: DataFrame, id_col: str, *extra_cols: str, vector_col: str = "embedding"
) -> DataFrame:
    """Convert rows to points, keeping only finite, non-zero vectors of the expected dimension."""
    vectors_df = df.filter(array_size(vector_col) == EMBEDDING_DIM).select(
        col(id_col).alias("id"), *extra_cols, vector_col
    )

    def pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            values = batch[vector_col].flatten().to_numpy(zero_copy_only=False)
            matrix = values.astype(np.float32, copy=False).reshape(-1, EMBEDDING_DIM)
            is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
            # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
            digests = [
                hashlib.blake2b(row, digest_size=16).digest()
                for row in l2_normalize(matrix[is_valid]) + 0.0
            ]
            yield (
                batch.drop_columns(vector_col)
                .filter(is_valid)
                .append_column(
                    "vector",
                    pa.array([row.tobytes() for row in matrix[is_valid]], pa.binary()),
                )
                .append_column("fingerprint", pa.array(digests, pa.binary()))
            )

    return vectors_df.mapInArrow(
        pack_vectors,
        extend_schema(
            vectors_df.drop(vector_col).schema,
            vector=BinaryType(),
            fingerprint=BinaryType(),
        ),
    )


def sample_points(points_df: DataFrame, sample_size: int) -> pa.Table:
    """Sample up to `sample_size` points with distinct directions. The sample depends only on the vectors."""
    fingerprints_df = (
        points_df.select("fingerprint")
        .distinct()
        .orderBy("fingerprint")
        .limit(sample_size)
    )
    return (
        points_df.join(broadcast(fingerprints_df), "fingerprint")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("id"), F.min("vector").alias("vector"))
        .toArrow()
        .sort_by("fingerprint")
    )
