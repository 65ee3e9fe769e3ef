"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", NeurIPS 2024).

A document of n tokens is split into maximum-length pieces, followed by one piece per set bit of the remainder,
longest first. Each piece is a separate training sequence, and pieces of equal length form a bucket.
Each batch is drawn from a single bucket, so no padding is needed and no sequence spans two documents.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    expr,
    greatest,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from cratewise.llm.blocks import (
    binary_array,
    counts_to_offsets,
    counts_to_group_ids,
    split_batches,
)
from cratewise.llm.corpus import select_document_texts
from cratewise.llm.tokens import load_encoder
from cratewise.sources.scratch import materialize

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_TEXT_BYTES_PER_BATCH = 6 << 20


def _decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, in document order."""
    powers = max_length >> np.arange(max_length.bit_length())
    piece_counts = doc_lengths[:, None] // powers
    piece_counts[:, 1:] &= 1
    return counts_to_group_ids(piece_counts.sum(axis=1)), np.repeat(
        np.tile(powers, len(doc_lengths)), piece_counts.ravel()
    )


def _tokenize_and_split(
    tokenizer_json: str, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encode = None
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        encode = encode or load_encoder(tokenizer_json)
        token_ids, token_counts = encode(batch["text"])
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
            _TOKEN_ID_DTYPE, copy=False
        )
        doc_lengths = token_counts + 1
        doc_indices, piece_lengths = _decompose_lengths(doc_lengths, max_length)
        piece_offsets = counts_to_offsets(piece_lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": piece_offsets[:-1]
                - counts_to_offsets(doc_lengths)[doc_indices],
                "length": piece_lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "token_ids": binary_array(
                    token_ids, piece_offsets * _TOKEN_ID_DTYPE.itemsize
                ),
            }
        )


def split_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into pieces whose lengths are powers of two.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens` and `token_ids`
    (little-endian uint32). Every token belongs to exactly one piece. A null or empty text yields one piece containing
    only `end_id`. Input rows are read with `select_document_texts`. Only the driver needs `tokenizer_file`.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return select_document_texts(documents).mapInArrow(
        partial(_tokenize_and_split, tokenizer_json, max_length, end_id), _PIECES_SCHEMA
    )


def bucket_pieces(
    pieces: DataFrame, batch_tokens: int = 1 << 16, seed: int = 0
) -> DataFrame:
    """Bucket pieces by length and shuffle each bucket's sequences into batches of `batch_tokens` tokens.

    Adds `sequence_id` (consecutive from 0, longest bucket first), `bucket` (log2 of the length) and `batch`
    (zero-based within its bucket; only a bucket's last batch may be partial). The order depends only on the seed.
    To avoid skew, each bucket is numbered in hash slices whose count scales with the number of shuffle partitions.
    """
    spark = pieces.sparkSession
    slice_bits = int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()
    shuffle_key = xxhash64(lit(seed), "doc_id", "start")
    sliced_pieces = materialize(pieces, "pieces").withColumn(
        "_slice", shiftright(shuffle_key, 64 - slice_bits)
    )
    slice_sizes = sliced_pieces.groupBy("length", "_slice").count().toArrow()
    slice_sizes = slice_sizes.sort_by(
        [("length", "descending"), ("_slice", "ascending")]
    )
    lengths = slice_sizes["length"].to_numpy()
    slice_offsets = counts_to_offsets(slice_sizes["count"].to_numpy())[:-1]
    offset_table = slice_sizes.select(["length", "_slice"]).append_column(
        "_slice_start", pa.array(slice_offsets)
    )
    offset_table = offset_table.append_column(
        "_bucket_start", pa.array(slice_offsets[np.searchsorted(-lengths, -lengths)])
    )
    index_in_slice = (
        row_number().over(
            Window.partitionBy("length", "_slice").orderBy(
                shuffle_key, "doc_id", "start"
            )
        )
        - 1
    )
    sequences_per_batch = greatest(expr(f"{batch_tokens} div length"), lit(1))
    return (
        sliced_pieces.withColumn("sequence_id", index_in_slice)
        .join(broadcast(spark.createDataFrame(offset_table)), ["length", "_slice"])
        .withColumn("sequence_id", col("_slice_start") + col("sequence_id"))
        .withColumn("bucket", bit_count(col("length") - 1))
        .withColumn(
            "batch",
            call_function(
                "div", col("sequence_id") - col("_bucket_start"), sequences_per_batch
            ),
        )
        .select(*dict.fromkeys([*pieces.columns, "sequence_id", "bucket", "batch"]))
    )


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences to a new directory as Parquet, partitioned by bucket and in batch order within each file."""
    sequences.sortWithinPartitions("bucket", "sequence_id").write.partitionBy(
        "bucket"
    ).parquet(output_dir)
