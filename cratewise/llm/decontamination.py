"""Detect benchmark contamination in a corpus using word-level Wu-Manber search.

The search tables are shipped to the executors, so document text is not shuffled. The benchmark is split into
shards of bounded size, and each shard requires one pass over the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    flatten,
    octet_length,
    size,
    sort_array,
)

from cratewise.llm.blocks import (
    Texts,
    distinct,
    list_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    split_batches,
    split_words,
)
from cratewise.llm.corpus import (
    broadcast_if_small,
    select_document_texts,
    deduplicate_by_id,
    to_valid_utf8,
    settled,
)
from cratewise.llm.wu_manber import PatternSet
from cratewise.operators.ordering import number_rows
from cratewise.sources.scratch import materialize

# All non-alphanumeric ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_HITS_SCHEMA = "doc_id long, n_words long, hit_words array<long>, items array<string>"


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(distinct((first << 32) | second), 1 << 32)


class _Windows(NamedTuple):
    """Inverted index of distinct windows of one length; window `w` occurs in `items[bounds[w]:bounds[w + 1]]`."""

    patterns: PatternSet
    items: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(
        token_ids: np.ndarray, starts: np.ndarray, item_indices: np.ndarray, length: int
    ) -> "_Windows":
        """Build the index, deduplicating windows so that text shared by many items is compared only once."""
        window_keys = (
            sliding_window_view(token_ids, length)[starts]
            .view(f"V{length * token_ids.itemsize}")
            .ravel()
        )
        _, first_indices, window_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        window_ids, item_indices = _distinct_pairs(window_ids, item_indices)
        return _Windows(
            PatternSet.of(token_ids, starts[first_indices], length),
            item_indices,
            counts_to_offsets(np.bincount(window_ids)),
        )


@dataclass(frozen=True)
class _Shard:
    """Search index for a subset of benchmark items. A word's token id is its 1-based position in `vocabulary`."""

    item_ids: pa.Array
    vocabulary: pa.Array
    windows: list[_Windows]

    @staticmethod
    def of(items: pa.Table, window_words: int) -> "_Shard":
        """Build separate tables per window length, so a one-word item does not reduce the others' shift distances."""
        words, counts = split_words(
            Texts.of(items["text"].combine_chunks()), _SEPARATORS
        )
        words = words.dictionary_encode()
        token_ids = words.indices.to_numpy().astype(np.uint32) + 1
        lengths = np.minimum(counts, window_words)
        window_counts = np.where(counts > 0, counts - lengths + 1, 0)
        starts = concat_ranges(counts_to_offsets(counts)[:-1], window_counts)
        item_indices = counts_to_group_ids(window_counts)
        masks_by_length = {
            length: lengths[item_indices] == length
            for length in distinct(lengths[item_indices]).tolist()
        }
        windows = [
            _Windows.of(token_ids, starts[mask], item_indices[mask], length)
            for length, mask in masks_by_length.items()
        ]
        return _Shard(items["item_id"].combine_chunks(), words.dictionary, windows)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the matches in each document. Token id 0 marks both out-of-vocabulary words and document boundaries."""
        for batch in split_batches(batches, 2 << 20):
            words, counts = split_words(Texts.of(batch["text"]), _SEPARATORS)
            token_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
            sequence = np.insert(token_ids, np.cumsum(counts), 0).astype(np.uint32)
            doc_offsets = counts_to_offsets(counts + 1)
            is_hit = np.zeros(len(sequence), bool)
            matched_docs = [doc_offsets[:0]]
            matched_items = [doc_offsets[:0]]
            for patterns, window_items, bounds in self.windows:
                positions, window_ids = patterns.find(sequence)
                is_hit[positions[:, None] + np.arange(patterns.length)] = True
                doc_indices, window_ids = _distinct_pairs(
                    np.searchsorted(doc_offsets, positions, "right") - 1, window_ids
                )
                item_counts = bounds[window_ids + 1] - bounds[window_ids]
                matched_docs.append(np.repeat(doc_indices, item_counts))
                matched_items.append(
                    window_items[concat_ranges(bounds[window_ids], item_counts)]
                )
            doc_indices, item_indices = _distinct_pairs(
                np.concatenate(matched_docs), np.concatenate(matched_items)
            )
            hit_positions = np.flatnonzero(is_hit)
            hit_counts = np.diff(np.searchsorted(hit_positions, doc_offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": counts,
                    "hit_words": list_array(
                        hit_positions - np.repeat(doc_offsets[:-1], hit_counts),
                        hit_counts,
                    ),
                    "items": list_array(
                        self.item_ids.take(item_indices),
                        np.bincount(doc_indices, minlength=len(batch)),
                    ),
                }
            )


def _shard_benchmark(
    benchmark: DataFrame, window_words: int, shard_bytes: int
) -> Iterator[_Shard]:
    """Split the benchmark into one or more shards, each at most `shard_bytes` excluding its first item."""
    items_df = benchmark.select(
        col("item_id").cast("string"), to_valid_utf8("text").alias("text")
    ).distinct()
    sized_df = items_df.withColumn(
        "bytes", octet_length(concat_ws(" ", "item_id", "text")).cast("long")
    )
    numbered = number_rows(sized_df, ["item_id", "text"], "bytes")
    for offset in range(0, numbered.total + 1, shard_bytes):
        shard_df = numbered.rows.filter(
            col("running").between(offset, offset + shard_bytes - 1)
        )
        yield _Shard.of(shard_df.select("item_id", "text").toArrow(), window_words)


@settled
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` (0-based positions) and `items` (string ids) for each document.

    Both arrays are sorted. Text is split on non-alphanumeric ASCII characters, and ASCII letters are lowercased.
    A word is a hit if it is part of a match of `window_words` consecutive words from a benchmark item, or of an
    entire shorter item. Null texts in either input have no words. Items that share an id are listed once; items
    with a null id produce hits but are not listed. Documents are normalized by `select_document_texts`.
    """
    texts_df = select_document_texts(documents)
    shard_results = [
        materialize(texts_df.mapInArrow(shard.search, _HITS_SCHEMA), "hits")
        for shard in _shard_benchmark(benchmark, window_words, shard_bytes)
    ]
    agg_exprs = (
        sort_array(array_compact(array_distinct(flatten(collect_list(name))))).alias(
            name
        )
        for name in ("hit_words", "items")
    )
    return (
        reduce(DataFrame.union, shard_results)
        .groupBy("doc_id", "n_words")
        .agg(*agg_exprs)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the documents with no benchmark matches, preserving all columns."""
    contaminated_ids = (
        find_contamination(documents, benchmark, window_words)
        .filter(size("hit_words") > 0)
        .select("doc_id")
    )
    return (
        deduplicate_by_id(documents)
        .join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")
        .to(documents.schema)
    )
