"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

Map tasks sort their suffixes into one run per bucket and shuffle the runs front-coded. Reducers merge them with
loser trees, and the resulting longest common prefix (LCP) lengths identify the duplicates. Each chunk is split into
at most `fan_out` runs: a larger corpus adds merge levels instead, each of which refines the bucket assignment.

Frequent text does not cause task skew. Every sort and merge forwards only the first occurrence of a key, and a
hot anchor (one that occurs in many distinct contexts) has its windows distributed across the buckets individually.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    make_valid_utf8,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cratewise.llm import suffixes
from cratewise.llm.blocks import (
    Texts,
    binary_array,
    group_sums,
    list_array,
    counts_to_offsets,
    split_batches,
)
from cratewise.llm.corpus import select_document_texts, settled
from cratewise.llm.suffixes import AnchorConfig, Run, Spans, Suffixes

# Each row shuffled between merge levels contains either an encoded run or the duplicate spans found so far.
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"group": pa.int64(), "run": pa.list_(pa.binary()), "spans": pa.binary()}
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"

_HOT_ANCHOR_MIN_SAMPLED_KEYS = 64
_MAX_HOT_ANCHORS = 1 << 20


@dataclass(frozen=True)
class PassageDedupConfig:
    """Minimum duplicate length and tuning parameters for the sort. Only `min_bytes` affects the result.

    Longer anchors produce more suffixes but fewer coincidental matches. A task holds about `bucket_keys` suffixes
    at a time, and an anchor is considered hot once it has `bucket_keys / 16` distinct keys.
    """

    min_bytes: int = 50
    anchor_bytes: int = 20
    bucket_keys: int = 320_000
    fan_out: int = 512


@dataclass(frozen=True)
class _ShufflePlan:
    """A multi-level sort into `fan ** levels` buckets. Each level resolves one more base-`fan` digit of the bucket id."""

    anchoring: AnchorConfig
    chunk_keys: int
    fan: int
    levels: int

    def deal(
        self, keys: np.ndarray, level: int, sender_id: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Partition keys into (group, row indices) pairs for a level. `sender_id` supplies the unresolved digits."""
        stride = self.fan ** (self.levels - level)
        groups = (
            self.anchoring.buckets(keys, self.fan**self.levels) // stride * stride
            + sender_id % stride
        )
        order = np.argsort(groups, kind="stable")
        target_groups, group_starts = np.unique(groups[order], return_index=True)
        return zip(target_groups.tolist(), np.split(order, group_starts[1:]))

    def parcels(
        self,
        runs: dict[int, list[bytes]],
        duplicate_spans: Iterable[Spans],
        sender_id: int,
    ) -> pa.Table:
        """Build one shuffle block per encoded run, plus a block of duplicate spans routed by `sender_id` alone."""
        rows = [{"group": group, "run": run} for group, run in runs.items()]
        rows.append(
            {
                "group": sender_id % self.fan**self.levels,
                "spans": np.stack(Spans.united(duplicate_spans)).tobytes(),
            }
        )
        return pa.Table.from_pylist(rows, _SHUFFLE_BLOCK_SCHEMA)

    def sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes of the input texts and yield the shuffle blocks for the first level."""
        chunks = _iter_suffix_chunks(self.anchoring, self.chunk_keys, batches)
        for chunk_index, chunk in enumerate(chunks):
            sender_id = hash((TaskContext.get().partitionId(), chunk_index))
            runs = {}
            duplicate_spans = []
            for group, indices in self.deal(chunk.keys, 1, sender_id):
                run, new_spans = suffixes.sort_suffixes(
                    Suffixes(*(column[indices] for column in chunk))
                )
                runs[group] = run.encode()
                duplicate_spans.append(new_spans)
            yield from self.parcels(runs, duplicate_spans, sender_id).to_batches()

    def merge(self, blocks: pa.Table) -> tuple[Run | None, list[Spans]]:
        """Return a group's merged run (None if it has no runs) and all duplicate spans, received or newly found."""
        duplicate_spans = [
            Spans(*np.frombuffer(spans, np.int64).reshape(3, -1))
            for spans in _iter_non_null(blocks["spans"])
        ]
        if blocks["run"].null_count == len(blocks):
            return None, duplicate_spans
        run, new_spans = suffixes.merge_encoded_runs(
            _iter_non_null(blocks["run"]), self.anchoring.width
        )
        return run, [*duplicate_spans, new_spans]

    def forward(self, next_level: int, blocks: pa.Table) -> pa.Table:
        """Merge a group's shuffle blocks and repartition the result for `next_level`."""
        (run, duplicate_spans), sender_id = (
            self.merge(blocks),
            blocks["group"][0].as_py(),
        )
        partitions = () if run is None else self.deal(run.keys, next_level, sender_id)
        return self.parcels(
            {group: run.take(indices).encode() for group, indices in partitions},
            duplicate_spans,
            sender_id,
        )

    def finish(self, blocks: pa.Table) -> pa.Table:
        """Merge a bucket's shuffle blocks into its part of the suffix array and return the duplicate spans."""
        run, duplicate_spans = self.merge(blocks)
        duplicate_spans.extend(
            () if run is None else suffixes.find_partial_repeats(run, self.anchoring)
        )
        return pa.table(Spans.united(duplicate_spans)._asdict())


def _iter_non_null(column: pa.ChunkedArray) -> Iterator:
    return (value.as_py() for value in column if value.is_valid)


def _iter_suffix_chunks(
    anchor_config: AnchorConfig, keys_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Suffixes]:
    """Yield the suffixes of a task's texts in chunks of about `keys_per_chunk`."""
    pending, num_keys = [], 0
    for batch in split_batches(batches):
        for new_suffixes in anchor_config.suffixes(
            batch["doc_id"].to_numpy(), Texts.of(batch["text"])
        ):
            pending.append(new_suffixes)
            num_keys += len(new_suffixes.keys)
            if num_keys >= keys_per_chunk:
                chunk = Suffixes(*map(np.concatenate, zip(*pending)))
                pending = []
                num_keys = 0
                yield chunk
    if num_keys:
        yield Suffixes(*map(np.concatenate, zip(*pending)))


def _count_anchors(
    anchor_config: AnchorConfig, keys_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for chunk in _iter_suffix_chunks(anchor_config, keys_per_chunk, batches):
        anchors, key_counts = np.unique(
            anchor_config.anchor_hashes(np.unique(chunk.keys)), return_counts=True
        )
        yield pa.record_batch({"anchor": anchors.view(np.int64), "keys": key_counts})


def _find_hot_anchors(
    texts: DataFrame, anchor_config: AnchorConfig, keys_per_bucket: int
) -> np.ndarray:
    """Estimate from a sample which anchors have many distinct keys. The result affects only partitioning."""
    hot_threshold = keys_per_bucket / 16
    sample_fraction = min(1.0, _HOT_ANCHOR_MIN_SAMPLED_KEYS / hot_threshold)
    sampled = texts.sample(sample_fraction, seed=0)
    counts = sampled.mapInArrow(
        partial(_count_anchors, anchor_config, keys_per_bucket),
        "anchor long, keys long",
    )
    hot_anchors = (
        counts.groupBy("anchor")
        .agg(F.sum("keys").alias("keys"))
        .where(col("keys") >= hot_threshold * sample_fraction)
    )
    hot_anchors = hot_anchors.orderBy(desc("keys"), "anchor").limit(_MAX_HOT_ANCHORS)
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy()).astype(np.uint64)


def _plan_shuffle(texts: DataFrame, config: PassageDedupConfig) -> _ShufflePlan:
    anchor_config = AnchorConfig(
        config.min_bytes, min(config.anchor_bytes, config.min_bytes)
    )
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    estimated_keys = text_bytes * 2 / (anchor_config.length - anchor_config.gram + 2)
    parallelism = min(
        texts.sparkSession.sparkContext.defaultParallelism, config.fan_out
    )
    num_buckets = max(estimated_keys / config.bucket_keys, parallelism, 2)
    num_levels = math.ceil(math.log(num_buckets, config.fan_out))
    anchor_config = replace(
        anchor_config,
        crowded=_find_hot_anchors(texts, anchor_config, config.bucket_keys),
    )
    return _ShufflePlan(
        anchor_config,
        config.bucket_keys,
        math.ceil(num_buckets ** (1 / num_levels)),
        num_levels,
    )


def _apply_per_group(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return blocks.groupBy("group").applyInArrow(lambda group: func(group), schema)


@settled
def _repeated_spans(texts: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return (`doc_id`, `start`, `end`) spans whose union is exactly the duplicated bytes. Spans may overlap."""
    plan = _plan_shuffle(texts, config)
    # Sort for determinism, so a retried task produces the same chunks and shuffle blocks.
    blocks = texts.sortWithinPartitions("doc_id").mapInArrow(
        plan.sort, from_arrow_schema(_SHUFFLE_BLOCK_SCHEMA)
    )
    for level in range(2, plan.levels + 1):
        blocks = _apply_per_group(
            blocks, partial(plan.forward, level), blocks.schema.toDDL()
        )
    return _apply_per_group(blocks, plan.finish, "doc_id long, start long, end long")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        texts, span_lists = Texts.of(batch["text"]), batch["spans"]
        starts, ends = (column.to_numpy() for column in span_lists.flatten().flatten())
        row_indices, starts, ends = Spans.united(
            [Spans(span_lists.value_parent_indices().to_numpy(), starts, ends)]
        )
        span_counts = np.bincount(row_indices, minlength=len(batch))
        text_lengths = np.diff(texts.offsets)
        removed_bytes = group_sums(ends - starts, span_counts, np.int64)
        boundaries = (np.stack([starts, ends]) + texts.offsets[row_indices]).T.ravel()
        keep_mask = np.repeat(
            np.arange(len(boundaries) + 1) % 2 == 0,
            np.diff(boundaries, prepend=0, append=len(texts.data)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": text_lengths,
                "n_removed": removed_bytes,
                "spans": list_array(
                    pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                    span_counts,
                ),
                "kept": binary_array(
                    texts.data[keep_mask],
                    counts_to_offsets(text_lengths - removed_bytes),
                ),
            }
        )


def remove_repeated_passages(
    documents: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove every window of `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns one row per document: `doc_id`, `n_bytes`, `n_removed`, `spans` (the maximal removed byte ranges), `kept`
    (the remaining bytes) and `text` (`kept` as a string, with U+FFFD where a removal split a character).
    Windows are matched against the original input and never cross documents; repeats within one document are ignored.
    Nothing is removed from null, empty or short texts. Input rows are read with `select_document_texts`.
    """
    texts = select_document_texts(documents)
    spans = _repeated_spans(texts, config)
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    deduplicated = texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans, _RESULT_SCHEMA
    )
    return deduplicated.withColumn("text", make_valid_utf8(col("kept").cast("string")))
