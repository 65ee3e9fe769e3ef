"""Near-duplicate detection using similarity sketches, LSH banding, exact verification and connected components.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Representatives whose sketches match in a band share a bucket. The smallest id in a bucket is its *anchor*,
   and all buckets with the same anchor form a *candidate group*.
3. Each candidate group is verified in tiles of bounded size, each holding the anchor and some members. A tile
   emits a spanning forest of its similarity graph rather than every matching pair.
4. Only if a group spans several tiles and is still disconnected are its *outliers*, the members outside its
   largest component, compared with the other members, again in tiles. Counting the shingles unique to each
   document prunes most of those pairs beforehand.

Every candidate pair is therefore compared, transitively connected or provably dissimilar. The cost is linear both
for a large group of near duplicates and for one whose documents share a template but have too much unique text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cratewise.llm import sketches
from cratewise.llm.blocks import Texts, list_array, split_batches
from cratewise.llm.corpus import (
    broadcast_if_small,
    select_document_texts,
    deduplicate_by_id,
    settled,
)
from cratewise.operators.components import connected_components
from cratewise.operators.relational import prepare_for_skew_join
from cratewise.sources.scratch import materialize

_SIGNATURES_SCHEMA = (
    "doc_id long, n_shingles long, set_digest binary, weight double, bands array<long>"
)

# Tiers (the `standing` column): 0 = outlier, 1 = distant outlier, 2 = in the largest component, 3 = distant and in it.
# Entry i lists the tiers to compare with tier i. Pairs within that component and pairs of distant members are skipped.
_TIERS_TO_COMPARE = [[0, 1, 2, 3], [0, 2], [0, 1], [0]]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and tuning parameters for near-duplicate detection.

    Two documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`. Enough bands of `band_rows` values are used to keep the false negative rate at the threshold
    within `miss_chance`. Each block of a tile holds about `block_documents` or `block_bytes`, whichever is less.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 7
    miss_chance: float = 1e-6
    block_documents: int = 200
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 100 percent"
            )
        if self.bands * self.band_rows > sketches.MAX_BINS:
            raise ValueError(
                f"a threshold of {self.percent} percent needs fewer band_rows"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands needed to satisfy `miss_chance`."""
        band_miss_probability = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_probability))
            if band_miss_probability
            else 1
        )


def _compute_signatures(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's shingle count, set digest, band keys and `weight` (the fraction of a block it fills)."""
    for batch in split_batches(batches, 1 << 19):
        shingle_sets = sketches.shingle_sets(batch["text"], similarity.shingle_words)
        band_keys = sketches.compute_band_keys(
            shingle_sets, similarity.bands, similarity.band_rows
        )
        block_fraction = (
            np.diff(Texts.of(batch["text"]).offsets) / similarity.block_bytes
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": list(map(len, shingle_sets)),
                "set_digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "weight": np.clip(block_fraction, 1 / similarity.block_documents, 1),
                "bands": list_array(
                    band_keys.ravel(), np.full(len(shingle_sets), similarity.bands)
                ),
            }
        )


def _find_spanning_edges(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Compare a tile's documents by exact Jaccard similarity and link each to the first document in its component."""
    intersections = sketches.count_shared_shingles(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    set_sizes = intersections.diagonal()
    adjacency = 100 * intersections >= similarity.percent * (
        set_sizes[:, None] + set_sizes - intersections
    )
    roots = np.arange(len(set_sizes))
    while not np.array_equal(
        next_roots := np.where(adjacency, roots, len(roots)).min(axis=1), roots
    ):
        roots = next_roots[next_roots]
    doc_ids = tile["doc_id"].to_numpy()
    is_non_root = doc_ids != doc_ids[roots]
    return pa.table({"node": doc_ids[is_non_root], "root": doc_ids[roots][is_non_root]})


def _verify(
    tile_assignments: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges that connect all similar documents assigned to the same tile."""
    tiles = tile_assignments.join(texts.select("doc_id", "text"), "doc_id").groupBy(
        "anchor", "row", "column"
    )
    return tiles.applyInArrow(
        lambda tile: _find_spanning_edges(similarity, tile), "node long, root long"
    )


def _blocks(weight: Column) -> Column:
    """Return the number of blocks a group's documents fill. Decimals make the sum independent of row order."""
    return coalesce(ceil(F.sum(weight.cast("decimal(8,7)"))).cast("long"), lit(0))


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks)


def _find_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Return `anchor`, `doc_id` and `weight` for each document that shares a bucket with a smaller id."""
    bucket_entries = representatives.select("doc_id", explode("bands").alias("bucket"))
    anchors = bucket_entries.groupBy("bucket").agg(
        F.min("doc_id").alias("anchor"), count("*").alias("entries")
    )
    collisions = bucket_entries.join(
        prepare_for_skew_join(anchors.filter(col("entries") > 1)), "bucket"
    )
    members = (
        collisions.filter(col("doc_id") != col("anchor"))
        .select("anchor", "doc_id")
        .distinct()
    )
    return members.join(representatives.select("doc_id", "weight"), "doc_id")


def _assign_anchor_tiles(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    member_tiles = members.join(block_counts, "anchor").select(
        "anchor", "doc_id", _assign_block("blocks").alias("row")
    )
    anchor_tiles = block_counts.select(
        "anchor", "anchor", explode(sequence(lit(0), col("blocks") - 1))
    )
    return member_tiles.union(anchor_tiles).withColumn("column", col("row"))


def _filter_unconnected_groups(members: DataFrame) -> DataFrame:
    """Return the members of candidate groups that contain more than one `component`."""
    unconnected_groups = (
        members.groupBy("anchor")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    return members.join(
        prepare_for_skew_join(unconnected_groups), "anchor", "left_semi"
    )


def _explode_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = sketches.shingle_sets(batch["text"], width)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), list(map(len, shingle_sets)))
        yield pa.record_batch(
            {"doc_id": doc_ids, "shingle": np.concatenate(shingle_sets).view(np.int64)}
        )


def _prune_candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the documents that could match another document in `texts`, each with a `distant` flag.

    A shingle unique to one document adds to every union but to no intersection. The threshold gives each pair a
    budget of unique shingles proportional to its shared ones. A document that exceeds the budget on its own cannot
    match any other. One that uses more than half is distant, and two distant documents can never match.
    """
    shingles = texts.mapInArrow(
        partial(_explode_shingles, similarity.shingle_words),
        "doc_id long, shingle long",
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter(col("holders") == 1).groupBy("doc_id").count()
    )
    n_unique = zeroifnull("count")
    cost = similarity.percent * n_unique
    budget = (100 - similarity.percent) * (col("n_shingles") - n_unique)
    shingle_stats = texts.select("doc_id", "n_shingles").join(
        unique_counts, "doc_id", "left"
    )
    return shingle_stats.filter(cost <= budget).select(
        "doc_id", (2 * cost > budget).alias("distant")
    )


def _assign_outlier_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so that each member outside its group's largest component is compared with all possible matches.

    Each tier is partitioned into its own blocks, and a tile pairs two blocks according to `_TIERS_TO_COMPARE`.
    """
    members = materialize(members, "linkable-members")
    component_sizes = members.groupBy("anchor", "component").count()
    largest_components = component_sizes.groupBy("anchor").agg(
        F.max(struct("count", "component"))["component"].alias("largest")
    )
    tier = 2 * (col("component") == col("largest")).cast("int") + col("distant").cast(
        "int"
    )
    members = materialize(
        members.join(prepare_for_skew_join(largest_components), "anchor").withColumn(
            "standing", tier
        ),
        "strays",
    )
    n_tiers = len(_TIERS_TO_COMPARE)
    blocks_per_tier = array(
        *(_blocks(when(col("standing") == i, col("weight"))) for i in range(n_tiers))
    )
    block_counts = members.groupBy("anchor").agg(blocks_per_tier.alias("blocks"))
    member_tier = col("standing")
    other_tier = col("other")
    return (
        members.join(prepare_for_skew_join(block_counts), "anchor")
        .withColumn(
            "own", _assign_block(col("blocks")[member_tier]) * n_tiers + member_tier
        )
        .withColumn("other", explode(lit(_TIERS_TO_COMPARE)[member_tier]))
        .filter(col("blocks")[other_tier] > 0)
        .withColumn(
            "met",
            explode(
                sequence(
                    other_tier, col("blocks")[other_tier] * n_tiers - 1, lit(n_tiers)
                )
            ),
        )
        .select(
            "anchor",
            "doc_id",
            least("own", "met").alias("row"),
            greatest("own", "met").alias("column"),
        )
    )


def _find_duplicate_components(
    representatives: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Map each matched representative (`node`) to the smallest id in its connected component (`root`)."""
    members = materialize(_find_candidate_groups(representatives), "neighbourhoods")
    block_counts = materialize(
        members.groupBy("anchor").agg(_blocks(col("weight")).alias("blocks")), "sizes"
    )
    candidates = representatives.join(
        members.select("doc_id").union(block_counts.select("anchor")),
        "doc_id",
        "left_semi",
    )
    candidates = materialize(candidates.select("doc_id", "n_shingles"), "involved")
    texts = materialize(
        texts.join(broadcast_if_small(candidates), "doc_id"), "candidates"
    )
    roots = connected_components(
        _verify(_assign_anchor_tiles(members, block_counts), texts, similarity)
    )

    large_groups = members.join(
        block_counts.filter(col("blocks") > 1), "anchor", "left_semi"
    )
    large_groups = large_groups.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    large_groups = materialize(
        _filter_unconnected_groups(
            large_groups.withColumn("component", coalesce("root", "doc_id"))
        ),
        "crowds",
    )
    if large_groups.isEmpty():
        return roots
    remaining_candidates = _prune_candidates(
        texts.join(large_groups, "doc_id", "left_semi"), similarity
    )
    tile_assignments = _assign_outlier_tiles(
        large_groups.join(remaining_candidates, "doc_id")
    )
    return connected_components(
        roots.union(_verify(tile_assignments, texts, similarity))
    )


@settled
def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and `kept` for each document.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than one shingle uses its whole
    word sequence as its only shingle. A text that is null or has no words has no shingles and matches
    nothing. Input rows are read with `select_document_texts`.
    """
    texts = select_document_texts(documents)
    signatures = materialize(
        texts.mapInArrow(partial(_compute_signatures, similarity), _SIGNATURES_SCHEMA),
        "signatures",
    )
    representative_ids = (
        signatures.filter(col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("node"))
    )
    representative_ids = materialize(representative_ids, "sets")
    representatives = signatures.join(
        representative_ids.select(col("node").alias("doc_id")), "doc_id", "left_semi"
    )
    roots = _find_duplicate_components(
        materialize(representatives.drop("set_digest"), "representatives"),
        texts,
        similarity,
    )
    groups = representative_ids.join(roots, "node", "left")
    component_id = coalesce("root", "node", "doc_id")
    return signatures.join(groups, "set_digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    duplicate_ids = (
        near_duplicate_groups(documents, similarity)
        .filter(~col("kept"))
        .select("doc_id")
    )
    return (
        deduplicate_by_id(documents)
        .join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
        .to(documents.schema)
    )
